"""Parse a possibly malformed HTML page into an element tree and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
# Matches comments, declarations, elements whose content is not rendered as text, then other tags.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+){_ATTRIBUTES})",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr "
    "q rp rt ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level start tags implicitly close a paragraph, heading or head; some close other tags too.
_AUTO_CLOSED_TAGS = {"p", "head", *HEADINGS}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Markup that identifies boilerplate: tag names, and keywords in a class, id or role.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies search share sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(\S*[-_])?(category|has|no|tag|with|without)[-_]\S*"
)
_PAGE_HEADER = re.compile(r"(global |main |page |site |top )?header")


@dataclass(eq=False)
class Element:
    """An HTML element. ``role`` hashes its path from the root: tags, classes and table columns."""

    tag: str
    role: int
    parent: "Element | None"
    in_article: bool = False
    is_furniture: bool = False
    seems_furniture: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(eq=False)
class Block:
    """The text between two block boundaries. ``prose`` is its length excluding link text."""

    element: Element
    text: str
    prose: int

    @property
    def token(self) -> int:
        """A hash of the text, seeded with the element's ``role``."""
        return _hash(self.text, self.element.role)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _read_attributes(source: str) -> tuple[str, bool, bool]:
    """Return the class, id and role words without digits, a boilerplate flag and a hidden flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    names = _MODIFIER_CLASS.sub("", names)
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)]
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    return " ".join(words), not _BOILERPLATE_WORDS.isdisjoint(words), is_hidden


class PageReader:
    """A reusable HTML parser that tolerates unclosed, unmatched and truncated tags."""

    def __init__(self):
        self._attributes = lru_cache(4096)(_read_attributes)

    def read(self, page: str | None) -> tuple[list[Element], list[Block]]:
        """Return the elements (parents first) and non-boilerplate blocks in document order."""
        self._elements, self._blocks = [Element("", 0, None)], []
        self._open, self._open_tags = self._elements[:], Counter()
        self._pieces, self._linked, self._in_link = [], 0, False

        parts = _MARKUP.split(page or "")
        for text, closing_slash, tag, attrs in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attrs)
        self._add_text(parts[-1])
        self._end_block()
        return self._elements, _remove_boilerplate(self._elements, self._blocks)

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_furniture:
            self._pieces.append(text := html.unescape(text))
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    Block(self._open[-1], text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attrs: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and attrs.endswith("/")):
            if tag in ("br", "hr") and not self._open[-1].is_furniture:
                self._end_block()
            return
        names, has_boilerplate_name, is_hidden = self._attributes(attrs)
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attrs.lower()
            is_boilerplate |= has_boilerplate_name and not self._open_tags["pre"]
            if not is_boilerplate:
                return
        elif not self._open_tags["svg"]:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._open[-1].tag in _AUTO_CLOSED_TAGS
                or self._open[-1].tag in tags_to_close
            ):
                self._pop()

        parent = self._open[-1]
        is_header = tag == "header" or bool(_PAGE_HEADER.fullmatch(names))
        likely_boilerplate = (
            has_boilerplate_name
            or tag == "form"
            or (is_header and not parent.in_article)
        )
        if tag in ("html", "body", "main"):
            names, likely_boilerplate = "", False
        elif tag == "td":
            names = f"{names} {len(parent.children)}"
        element = Element(
            tag,
            _hash(f"{tag} {names}", parent.role),
            parent,
            parent.in_article or tag in ("article", "main"),
            parent.is_furniture or is_boilerplate,
            likely_boilerplate,
        )
        parent.children.append(element)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS and not self._open_tags["svg"]:
            self._end_block()
        if self._open_tags[tag] and tag not in ("html", "body"):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link &= tag not in ("p", "li", "nav")
        return tag


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop likely boilerplate, except wrappers around the headline and most of the non-link text.

    Examples of such wrappers are a form around the whole page or a container named "sidebar-left".
    """
    text_lengths = Counter()
    headline_containers = set()
    for block in blocks:
        if block.element.tag == "h1":
            headline_containers.add(block.element)
        else:
            text_lengths[block.element] += block.prose
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in headline_containers or element.tag == "main":
            headline_containers.add(element.parent)

    boilerplate = set()
    for element in elements:
        is_wrapper = (
            element in headline_containers
            and 2 * text_lengths[element] > text_lengths[elements[0]]
        )
        if element.parent in boilerplate or (
            element.seems_furniture and not is_wrapper
        ):
            boilerplate.add(element)
    return [block for block in blocks if block.element not in boilerplate]
