"""Extract the visible text of an HTML page as one line per block, with markup metadata for each line."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

UNMARKED, MAIN, ARTICLE, FURNITURE = range(4)

# Tags grouped by their role in the HTML standard.
_INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
_CLOSED_BY |= {"tr": ("tr",), "p": _BLOCK_TAGS}

# Tags, ARIA roles, and class or id keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert form".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" or "comments-open" describe the page, not the element.
_STATE_WORDS = frozenset("has with no without open closed enabled category tag".split())
_ARTICLE_NAME = re.compile(
    r"(article|post|entry|story)[-_]?(body|content|text)|article"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """The text of a block element and its position in the DOM.

    ``slot`` is a hash of the block's tag and class path, and ``parent`` is the index of its container.
    ``joint`` is the depth of the lowest common ancestor of this line and the previous one.
    """

    text: str
    tag: str
    zone: int
    slot: int
    parent: int
    joint: int
    is_plain_prose: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str
    number: int
    parent: int
    zone: int
    slot: int
    is_plain_prose: bool
    hidden: bool
    block_depth: int


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent_zone == UNMARKED):
        return FURNITURE
    if not attributes:
        return max(parent_zone, {"article": ARTICLE, "main": MAIN}.get(tag, UNMARKED))
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    for words in (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names
    ):
        if not words & _STATE_WORDS and (
            words & _BOILERPLATE_WORDS
            or ("header" in words and parent_zone == UNMARKED)
        ):
            return FURNITURE
    role = attributes.get("role")
    if role in _BOILERPLATE_ROLES:
        return FURNITURE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    is_main = "main" in (tag, role) or any(
        _ARTICLE_NAME.fullmatch(name.lower()) for name in names
    )
    return max(parent_zone, MAIN if is_main else UNMARKED)


class _LineParser(HTMLParser):
    """Parse HTML into ``lines``. Boilerplate markers are ignored on elements whose index is in ``exempt_elements``."""

    def __init__(self, html: str, exempt_elements: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.around_content: frozenset[int] = frozenset()
        self._spared = exempt_elements
        self._open = [_Element("", 0, 0, UNMARKED, 0, False, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._joint = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        self.end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while tag in _CLOSED_BY.get(self._open[self._open[-1].block_depth].tag, ()):
            self._close_from(self._open[-1].block_depth)
        if tag in _VOID_TAGS:
            return

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        style = attributes.get("style", "").replace(" ", "").lower()
        self._elements += 1
        self._open_tags[tag] += 1
        is_content = tag == "main" or (tag == "h1" and self._open_tags["article"])
        if is_content and parent.zone == FURNITURE and not self.around_content:
            self.around_content = frozenset(element.number for element in self._open)
        zone = (
            _classify_zone(tag, attributes, parent.zone)
            if tag in _BLOCK_TAGS
            else parent.zone
        )
        self._open.append(
            _Element(
                tag,
                self._elements,
                self._open[parent.block_depth].number,
                (
                    parent.zone
                    if zone == FURNITURE and self._elements in self._spared
                    else zone
                ),
                zlib.crc32(
                    f"/{tag}.{attributes.get('class', '')}".encode(errors="replace"),
                    parent.slot,
                ),
                tag in _PROSE_TAGS and "class" not in attributes,
                parent.hidden
                or tag in _INVISIBLE_TAGS
                or "hidden" in attributes
                or "display:none" in style,
                len(self._open) if tag in _BLOCK_TAGS else parent.block_depth,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if self._open_tags[tag]:
            self._close_from(
                next(
                    depth
                    for depth in range(len(self._open) - 1, 0, -1)
                    if self._open[depth].tag == tag
                )
            )

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.end_line()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        self._joint = min(self._joint, depth - 1)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognised sections."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[self._open[-1].block_depth]
            is_link = self._linked >= 0.7 * len(text)
            location = (block.tag, block.zone, block.slot, block.parent, self._joint)
            self.lines.append(Line(text, *location, block.is_plain_prose, is_link))
            self._joint = len(self._open) - 1
        self._pieces, self._linked, self._after_break = [], 0, False


def extract_visible_lines(html: str) -> list[Line]:
    """Return one line per non-empty block, with character references decoded and whitespace collapsed and trimmed.

    A single ``<br>`` becomes a space; two in a row end the line. Unclosed and unmatched tags are tolerated.
    If a page's only marked content is nested in boilerplate, such as a form around the whole page, the page is
    reparsed with those ancestors treated as plain wrappers.
    """
    parser = _LineParser(html)
    if parser.around_content and all(
        line.zone in (UNMARKED, FURNITURE) for line in parser.lines
    ):
        return _LineParser(html, parser.around_content).lines
    return parser.lines
