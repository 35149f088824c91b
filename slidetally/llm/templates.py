"""Extract the main text of web pages by inferring each host's page template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
A page's *tokens* are its elements and text blocks, distinguished by their position in the DOM tree.
Tokens with the same occurrence count on every page of a host form an equivalence class. Nested
classes that contain markup make up the template, and the positions where text varies are its
*slots*. The main text is the slot content of the template subtree with the most prose.

Each occurrence vector is reduced to a sum of hashes, so classes come from a plain aggregation over
all pages. The template remains a table with one row per token, and each page is joined to the rows
for its own tokens. No task collects an entire host, so a host can have any number of layouts,
however rare.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from slidetally.llm.frames import (
    PassthroughColumns,
    iter_chunks,
    named,
    with_computed_columns,
)
from slidetally.llm.html_blocks import HEADINGS, Block, Element, PageReader
from slidetally.llm.urls import split_url
from slidetally.operators.skew import broadcast_if_small, split_join
from slidetally.sources.scratch import Workspace, materialize

_TOKENS_SCHEMA = "tokens array<struct<token long, parent long, is_text boolean, count long, prose long>>"
_TOKEN_FIELDS = ("token", "parent", "is_text", "count", "prose")
_CLASS_KEY_COLUMNS = ("host", "pages", "occurrences", "vector")

_PRIME = 2**31 - 1
# Minimum page count for text that shares a slot with variable text to be treated as boilerplate.
_PAGES_FOR_SHARED_SLOT = 8
# Text-content elements, as opposed to layout containers.
_TEXT_TAGS = {"blockquote", "dl", "figure", "ol", "p", "pre", "ul", *HEADINGS}
# Weight of prose in repeated records, such as comments and teasers, when scoring the main element.
_RECORD_WEIGHT = 0.1


class _TokenStats(NamedTuple):
    """A token's equivalence class, page count, mean variable prose per page and repetition flag."""

    class_id: int
    pages: int
    varying: float
    repeated: bool


@dataclass(frozen=True)
class _Template:
    """A page's ``fixed`` text tokens, mean variable ``prose`` by role, and ``repeated`` roles."""

    fixed: frozenset[int]
    prose: dict[int, float]
    repeated: frozenset[int]


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. A token is part of a template only if it appears on at least
    ``min_pages`` of its host's pages, regardless of host size. Scripts, styles and elements marked
    up as boilerplate (menus, footers, ads, forms, comments) are always removed, so a page with no
    host, or whose host has too few pages, is still extracted from its own structure.

    Pages are parsed in full, even if long or malformed. Null or empty HTML yields empty text. If
    two sections of a page tie, both are kept. Duplicate rows count as separate pages and each get
    a result; a page that is entirely template, as happens with duplicates, keeps its text. Empty
    input yields empty output. Other columns pass through unless an output column has the same name.
    """
    passthrough, (host, _) = PassthroughColumns(pages, "text", "n_chars"), split_url(
        named(url_col)
    )
    host_hash = when(host != "", xxhash64(host))
    rows = passthrough.beside(host=host_hash, html=named(html_col).cast("string"))
    rows = rows.withColumn("page", xxhash64("host", "html"))

    templates = infer_templates(rows.select("host", "page", "html").dropna(), min_pages)
    inputs = {name: col(name) for name in ("known", "html")}
    rows = split_join(rows, broadcast_if_small(templates), ["host", "page"], "left")
    extracted = with_computed_columns(
        rows, _extract_text_batches, "text string", **inputs
    )
    with_length = extracted.withColumn("n_chars", length("text").cast("long"))
    return passthrough.restore(with_length, "text", "n_chars")


def infer_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return statistics for the tokens in ``html`` as ``known``, keyed by ``host`` and ``page``.

    Pages with the same key share one row, in which each looks up only its own tokens.
    """
    with Workspace(pages.sparkSession, "page-templates") as workspace:
        tokenized = with_computed_columns(
            pages, _read_tokens, _TOKENS_SCHEMA, html=col("html")
        ).drop("html")
        page_tokens = workspace.store(tokenized).select(
            "host", "page", inline("tokens")
        )
        tokens = page_tokens.groupBy("host", "token", "parent", "is_text").agg(
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum(col("count") * pmod("page", lit(_PRIME)) % _PRIME).alias("vector"),
            F.sum("prose").alias("prose"),
        )
        token_stats = workspace.store(
            _classify_tokens(workspace.store(tokens.filter(col("pages") >= min_pages)))
        )
        matched = split_join(
            page_tokens.select("host", "page", "token"),
            broadcast_if_small(token_stats),
            ["host", "token"],
        )
        stats_agg = collect_set(struct("token", *_TokenStats._fields)).alias("known")
        return materialize(
            matched.groupBy("host", "page").agg(stats_agg), "page-templates"
        )


def _read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each page's distinct tokens with their occurrence counts and prose totals."""
    reader = PageReader()
    for chunk in iter_chunks(batches, "html"):
        token_rows, offsets = [], [0]
        for page in chunk["html"].to_pylist():
            elements, blocks = reader.read(page)
            tokens = [
                (element.role, (element.parent or element).role, False)
                for element in elements
            ]
            prose = Counter()
            for block in blocks:
                tokens.append((token := block.token, block.element.role, True))
                prose[token] += block.prose
                prose[block.element.role] += block.prose
            token_rows += [
                (*key, count, prose[key[0]]) for key, count in Counter(tokens).items()
            ]
            offsets.append(len(token_rows))
        token_structs = pa.StructArray.from_arrays(
            list(map(pa.array, zip(*token_rows))), _TOKEN_FIELDS
        )
        yield [pa.ListArray.from_arrays(offsets, token_structs)]


def _classify_tokens(tokens: DataFrame) -> DataFrame:
    """Return ``host``, ``token`` and the ``_TokenStats`` fields for classes that contain markup."""
    # Text that always co-occurs with the same markup comes from the template. Without such markup,
    # it is content that several pages happen to share.
    markup_classes = tokens.filter("NOT is_text").select(*_CLASS_KEY_COLUMNS).distinct()
    members = split_join(tokens, markup_classes, _CLASS_KEY_COLUMNS, "left_semi")
    by_slot = members.filter("is_text").groupBy("host", col("parent").alias("token"))
    fixed_prose = by_slot.agg(F.sum("prose").alias("fixed_prose"))
    variable_prose = when(col("is_text"), 0).otherwise(
        col("prose") - zeroifnull("fixed_prose")
    )
    return split_join(members, fixed_prose, ["host", "token"], "left").select(
        "host",
        "token",
        xxhash64(*_CLASS_KEY_COLUMNS).alias("class_id"),
        "pages",
        (variable_prose / col("pages")).alias("varying"),
        (col("occurrences") > 1.5 * col("pages")).alias("repeated"),
    )


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    reader = PageReader()
    for chunk in iter_chunks(batches, "html"):
        texts = []
        for page, page_stats in zip(chunk["html"].to_pylist(), chunk["known"]):
            elements, blocks = reader.read(page)
            template = _build_page_template(
                elements, blocks, _index_stats_by_token(page_stats)
            )
            texts.append("\n".join(_extract_main_blocks(elements, blocks, template)))
        yield [pa.array(texts, pa.string())]


def _index_stats_by_token(page_stats: pa.ListScalar) -> dict[int, _TokenStats]:
    """Index a page's joined statistics by token. The result is empty if its host has no template."""
    if not page_stats.is_valid:
        return {}
    tokens, *fields = (
        field.to_numpy(False).tolist() for field in page_stats.values.flatten()
    )
    return dict(zip(tokens, map(_TokenStats, *fields)))


def _build_page_template(
    elements: list[Element], blocks: list[Block], stats: dict
) -> _Template:
    """Build a page's template by nesting its valid equivalence classes from the root down.

    A page contains every token of each of its classes.
    """
    slots = {
        token: block.element.role for block in blocks if (token := block.token) in stats
    }
    shared_slot_tokens = {token for token, role in slots.items() if stats[role].varying}
    # A class that overlaps a slot on a minority of the pages with that slot is a duplicated
    # article with its own markup, unless it is a separate layout.
    minority_tokens = (
        token
        for token in shared_slot_tokens
        if 2 * stats[token].pages <= stats[slots[token]].pages
    )
    duplicate_classes = {
        stats[token].class_id for token in minority_tokens
    } - _find_layout_classes(elements, stats)

    root = elements[0].role
    template_roles = {root}
    for element in elements[1:]:
        if element.parent.role in template_roles and element.role in stats:
            if stats[element.role].class_id not in duplicate_classes:
                template_roles.add(element.role)
    fixed_tokens = frozenset(
        token
        for token, role in slots.items()
        if role in template_roles and stats[token].class_id not in duplicate_classes
        if token not in shared_slot_tokens
        or stats[token].pages >= _PAGES_FOR_SHARED_SLOT
    )
    prose = {role: stats[role].varying for role in template_roles - {root}}
    return _Template(
        fixed_tokens, prose, frozenset(role for role in prose if stats[role].repeated)
    )


def _find_layout_classes(elements: list[Element], stats: dict) -> set[int]:
    """Return the ids of classes rooted at their own container element around variable text."""
    slot_ancestors, layout_classes = set(), set()
    for element in reversed(elements[1:]):
        element_stats = stats.get(element.role)
        if element_stats and (element_stats.varying or element in slot_ancestors):
            slot_ancestors.add(element.parent)
            is_class_root = (
                element_stats.class_id != stats[element.parent.role].class_id
            )
            if (
                is_class_root
                and element.tag not in _TEXT_TAGS
                and element.parent.tag != "article"
            ):
                layout_classes.add(element_stats.class_id)
    return layout_classes


def _extract_main_blocks(
    elements: list[Element], blocks: list[Block], template: _Template
) -> list[str]:
    """Return the main element's slot texts, prepending the preceding headline if it has none."""
    content_blocks = [block for block in blocks if block.token not in template.fixed]
    if not any(block.prose for block in content_blocks):
        content_blocks, template = blocks, _Template(frozenset(), {}, frozenset())

    main_subtree = {_find_main_element(elements, content_blocks, template)}
    for element in elements:
        if element.parent in main_subtree:
            main_subtree.add(element)
    main_blocks, headline = [], []
    for block in content_blocks:
        element = block.element
        if element in main_subtree and (
            block.prose or element.in_article or element.tag in HEADINGS
        ):
            main_blocks.append(block)
        elif element.tag == "h1" and not main_blocks:
            headline = [block]
    has_headline = any(block.element.tag == "h1" for block in main_blocks)
    return [
        block.text
        for block in (main_blocks if has_headline else headline + main_blocks)
    ]


def _find_main_element(
    elements: list[Element], blocks: list[Block], template: _Template
) -> Element:
    """Find the deepest element that contains most of the page's prose and has no sibling paragraph.

    Slots are weighted by their mean prose across the host's pages, so a short article is found in
    the same position as the long ones.
    """
    elements_per_role = Counter(element.role for element in elements)

    def is_repeated(element: Element) -> bool:
        return element.role in template.repeated or elements_per_role[element.role] > 1

    weights = Counter()
    blocks_per_role = Counter(block.element.role for block in blocks)
    for block in blocks:
        mean_prose = template.prose.get(block.element.role)
        weights[block.element] += (
            mean_prose / blocks_per_role[block.element.role]
            if mean_prose
            else block.prose
        )
    for element in reversed(elements):
        if weights[element]:
            child_roles = {child.role for child in element.children}
            is_record = element.tag != "section" and len(child_roles) > 1
            if is_record and is_repeated(element) and not _has_headline(element):
                weights[element] *= _RECORD_WEIGHT
            weights[element.parent] += weights[element]

    node = elements[0]
    while node.tag != "article":
        content_children = [child for child in node.children if weights[child]]
        containers = [
            child for child in content_children if child.tag not in _TEXT_TAGS
        ]
        semantic_containers = [
            child for child in containers if child.tag in ("article", "main")
        ]
        best = max(semantic_containers or containers, key=weights.get, default=None)
        if best is None:
            break
        has_same_role_sibling = sum(child.role == best.role for child in containers) > 1
        if has_same_role_sibling and (best.tag == "section" or not _has_headline(best)):
            break
        has_sibling_paragraph = node.tag != "body" and any(
            child.tag == "p" for child in content_children
        )
        if not semantic_containers and (
            has_sibling_paragraph or 2 * weights[best] <= weights[node]
        ):
            break
        node = best
    return node


def _has_headline(element: Element) -> bool:
    return any(child.tag == "h1" for child in element.children)
