"""Classify URLs with explicit rules and a tree of path templates, using only DataFrame operations.

The paths of a host form a tree, which is generalised from the root down. A segment becomes a
wildcard if it looks variable, if it is one of many rare siblings, or if its label distribution is
indistinguishable from another branch's. Paths that generalise to the same pattern share a
*template*, and the template's few labelled URLs determine the verdict for all of its URLs.

The tree is built from counts per distinct path, and every step is an aggregation or a many-to-one
join, so no host or template is ever collected into a single task.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    try_divide,
    when,
)

from slidetally.llm.frames import (
    PassthroughColumns,
    ascii_lower,
    named,
    with_struct_fields,
)
from slidetally.operators.skew import broadcast_if_small, split_join
from slidetally.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# The parts of a segment that vary from page to page: hexadecimal ids and UUIDs, then numbers.
_IDENTIFIER = r"(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![0-9a-z])"
_NUMBER = r"[0-9]+"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for paths prefixed by ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising paths and blocking templates.

    Branches are merged on the first ``levels`` segments; the remainder of a longer path is treated
    as one extra level. Siblings with fewer than ``min_support`` URLs are variable if there are at
    least ``min_variants`` of them. Siblings with at least ``min_support`` labels are similar if
    their bad-label rate is within ``max_z`` standard errors of their parent's. A template's purity
    is its bad-label rate after adding ``smoothing`` pseudo-counts, half of them bad. Templates
    with a purity of at least ``min_purity`` are blocked.
    """

    levels: int = 3
    min_support: int = 5
    min_variants: int = 8
    max_z: float = 1.96
    smoothing: float = 2.0
    min_purity: float = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    url = coalesce(url, lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host), path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to ``pages``.

    The longest matching rule sets the verdict, with ties going to the first rule. If no rule
    matches, the verdict is ``block`` when the template's purity meets or exceeds the threshold.
    Templates learn from rule verdicts, falling back to ``bad``: a boolean column over ``pages``
    that is null for unlabelled rows.

    A URL that is null, empty or missing ``://`` has an empty host and path, and is allowed. Paths
    are never truncated. Duplicate rows are each labelled and returned, and empty input yields
    empty output. Other columns pass through unless an output column has the same name.
    """
    output_cols = ["host", "path", "rule", "template", "purity", "verdict"]
    passthrough, (host, path) = PassthroughColumns(pages, *output_cols), split_url(
        named(url_col)
    )
    urls = passthrough.beside(host=host, path=path, label=lit(bad).cast("boolean"))
    urls = with_struct_fields(urls, _match_longest_rule(rules))
    shape = regexp_replace(
        regexp_replace(lower("path"), _IDENTIFIER, "<id>"), _NUMBER, "<n>"
    )
    label = when(col("host") != "", coalesce(col("ruled") == BLOCK, "label"))
    urls = urls.withColumns({"shape": shape, "label": label})

    leaves = urls.groupBy("host", "shape").agg(
        count("*"), count("label"), count_if("label")
    )
    templates = infer_path_templates(
        leaves.toDF("host", "shape", *_COUNT_COLUMNS), settings
    )
    scored = split_join(urls, broadcast_if_small(templates), ["host", "shape"], "left")
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return passthrough.restore(
        scored.withColumn("verdict", coalesce("ruled", template_verdict)), *output_cols
    )


def label_by_keywords(url: Column, keywords: Sequence[str]) -> Column:
    """Return a weak label for ``classify_urls``: true if the URL contains a keyword, else null."""
    pattern = f"(?i)(?<![a-z])({'|'.join(map(re.escape, keywords)) or '(?!)'})(?![a-z])"
    return when(url.rlike(pattern), True)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's name (``rule``) and verdict (``ruled``)."""
    best_match = when(lit(False), lit(None).cast("struct<rule string, ruled string>"))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"A rule needs a host, and either {ALLOW} or {BLOCK}")
        matches_host = (col("host") == host) | col("host").endswith(f".{host}")
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("ruled"))
        best_match = best_match.when(
            matches_host & col("path").startswith(path), outcome
        )
    return best_match


def infer_path_templates(leaves: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer the ``template`` and its ``purity`` for each ``host`` and path ``shape`` in ``leaves``.

    ``leaves`` holds the URL counts per shape: total (``urls``), ``labelled`` and ``bad``.
    """
    segments = split(substr("shape", lit(2)), "/", settings.levels + 1)
    paths = leaves.withColumns({"template": lit(""), "segments": segments})
    with Workspace(leaves.sparkSession, "templates") as workspace:
        paths = workspace.store(paths)
        depth = paths.agg(F.max(size("segments"))).first()[0] or 0
        for level in range(depth):
            previous, paths = paths, workspace.store(
                _extend_templates(paths, level, settings)
            )
            workspace.release(previous)

        smoothed_bad = F.sum("bad") + settings.smoothing / 2
        purity = try_divide(smoothed_bad, F.sum("labelled") + settings.smoothing).alias(
            "purity"
        )
        purities = paths.groupBy("host", "template").agg(purity)
        shapes = paths.select("host", "shape", "template")
        return materialize(
            split_join(shapes, purities, ["host", "template"]), "templates"
        )


def _extend_templates(
    leaves: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append the segment at ``level``, or a wildcard, to each template. Shorter paths are unchanged."""
    parent_keys = ["host", "template"]
    leaves = leaves.withColumn("segment", get("segments", level))
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    active_paths = leaves.filter("segment IS NOT NULL")
    branches = active_paths.groupBy(*parent_keys, "segment").agg(*sums)

    is_rare = col("urls") < settings.min_support
    parent_stats = branches.groupBy(*parent_keys).agg(
        count_if(is_rare).alias("rare_branches"),
        try_divide(F.sum("bad"), F.sum("labelled")).alias("share"),
    )
    bad_rate = col("share")
    labelled = col("labelled")
    tolerance = settings.max_z * sqrt(labelled * bad_rate * (1 - bad_rate))
    deviation = F.abs(col("bad") - labelled * bad_rate)
    is_similar = (labelled >= settings.min_support) & (deviation <= tolerance)
    is_variable = is_rare & (col("rare_branches") >= settings.min_variants)
    mergeable = split_join(branches, parent_stats, parent_keys).filter(
        is_variable | is_similar
    )
    eligible_parents = mergeable.groupBy(*parent_keys).count().filter("count > 1")
    merged = split_join(mergeable, eligible_parents, parent_keys, "left_semi")

    wildcards = merged.select(*parent_keys, "segment", lit(WILDCARD).alias("wildcard"))
    with_wildcards = split_join(
        active_paths, wildcards, [*parent_keys, "segment"], "left"
    )
    next_template = concat("template", lit("/"), coalesce("wildcard", "segment"))
    extended = with_wildcards.withColumn("template", next_template).drop("wildcard")
    return extended.unionByName(leaves.filter("segment IS NULL")).drop("segment")
