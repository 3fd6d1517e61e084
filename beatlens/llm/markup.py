"""Strip HTML markup from a page and extract its text lines and the gaps between them."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

LINE_TYPE = (
    "struct<text:string,weight:int,gap:int,kin:bigint,headline:boolean,article:boolean>"
)
WIDE_GAP = 1000

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = set("dd dt li td th tr".split())
CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header html main nav section td".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS | ITEM_TAGS).union(
    "address blockquote br caption details dl figcaption figure hr ol p pre table ul".split()
)
INVISIBLE_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe widget""".split()
)
# Qualifiers that describe an element's topic or surroundings (e.g. "has-sidebar"), not its role.
QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_A-Z]\S*|(?<!\S)(?:category|tag)-\S*"
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
MENU_LINK_DENSITY = 0.7


class Line(NamedTuple):
    """A text line with its non-link character count (``weight``) and preceding blank lines (``gap``).

    Sections or standalone paragraphs with the same tag and class path share a non-null ``kin``.
    """

    text: str
    weight: int
    gap: int
    kin: int | None
    headline: bool
    article: bool


def strip_markup(html: str) -> list[Line]:
    """Return one line per text block, excluding invisible elements and those marked as boilerplate.

    HTML often has no line breaks, so gaps are derived from the markup: a container boundary counts
    as a blank line, a text body boundary as a wide gap, and boundaries inside a body are ignored.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    lines, gap = [], 0
    for element, text, weight in parser.events:
        element.classify(parser.root.weight)
        if element.dropped:
            continue
        if text:
            container = element.body or element.container
            path_hash = (
                container.path if container.is_section or element.body is None else None
            )
            lines.append(
                Line(text, weight, gap, path_hash, element.tag == "h1", element.article)
            )
            gap = 0
        elif element.body is element:
            gap = WIDE_GAP
        elif element.body is None and element.tag in CONTAINER_TAGS and element.weight:
            gap += 1
    return lines


def _has_boilerplate_keyword(attributes: dict[str, str]) -> bool:
    values = [
        attributes[name] for name in ("class", "id", "role") if name in attributes
    ]
    tokens = values and NAME_TOKEN_PATTERN.findall(
        QUALIFIER_PATTERN.sub("", " ".join(values))
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    body: "_Element | None" = None
    path: int = 0
    is_section: bool = False
    unseen: bool = False
    furniture: bool = False
    dropped: bool = False
    article: bool = False
    holds_main: bool = False
    weight: int = 0
    own_weight: int = 0
    own_lines: int = 0

    def classify(self, page_weight: int) -> None:
        """Set ``dropped`` and ``body``. Parse the page and classify the enclosing block first."""
        if self.parent is None:
            return
        outer = self.parent.block
        # Some sites wrap everything in a form, or in an element named after its sidebar.
        wraps_page = (
            self.holds_main and self.tag != "header" and 2 * self.weight > page_weight
        )
        is_body_title = (
            self.tag == "h1" and outer.body is not None and not outer.body.dropped
        )
        self.dropped = (outer.dropped and not is_body_title) or (
            self.furniture and not wraps_page
        )
        has_own_text = self.own_lines > 1 and 2 * self.own_weight > self.weight
        is_body = self.tag == "article" or (
            has_own_text and self.tag not in ("body", "html")
        )
        self.body = outer.body or (self if is_body else None)


class _PageParser(HTMLParser):
    """Collects a (block, text, weight) event per line, and one with no text per block boundary."""

    def __init__(self):
        super().__init__()
        self.root = self._open = _Element("")
        self.root.block = self.root.container = self.root
        self.events: list[tuple[_Element, str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            block_tag = self._open.block.tag
            if (block_tag == "p" and tag != "br") or (
                block_tag == tag and tag in ITEM_TAGS
            ):
                self.handle_endtag(block_tag)
        if tag in VOID_TAGS:
            return
        parent = self._open
        attributes = {name: value or "" for name, value in attrs}
        style = attributes.get("style")
        hidden = "hidden" in attributes or bool(
            style and HIDDEN_STYLE_PATTERN.search(style)
        )
        element = self._open = _Element(
            tag, parent, article=parent.article or tag == "article"
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.furniture = tag in BOILERPLATE_TAGS or (
            tag not in ("body", "html", "main") and _has_boilerplate_keyword(attributes)
        )
        inline_boilerplate = element.furniture and tag not in BLOCK_TAGS
        element.unseen = (
            parent.unseen or tag in INVISIBLE_TAGS or hidden or inline_boilerplate
        )
        element.path = zlib.crc32(
            f"<{tag} {attributes.get('class', '')}".encode(), parent.path
        )
        element.is_section = tag == "section" or (
            tag != "article" and "class" in attributes
        )
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.events.append((element, "", 0))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_element().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # Browsers treat "<![" as a comment, whereas the base method raises on unknown keywords.
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        # Skip the base method's line counting after every tag; source positions are unused.
        return end

    def close(self) -> None:
        super().close()
        while self._open is not self.root:
            self._close_element()
        self._end_line()

    def _close_element(self) -> _Element:
        element = self._open
        if element.tag in BLOCK_TAGS:
            self._end_line()
            self.events.append((element, "", 0))
        self._open = element.parent
        self._open.weight += element.weight
        self._open.holds_main |= element.holds_main or element.tag in ("h1", "main")
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if not self._parts:
            return
        words = "".join(self._parts).split()
        link_chars = self._linked
        block = self._open.block
        self._parts, self._linked = [], 0
        total_chars = len("".join(words))
        is_prose = block.tag == "p" or block.tag in HEADING_TAGS
        if total_chars and (is_prose or link_chars < MENU_LINK_DENSITY * total_chars):
            weight = max(total_chars - link_chars, 1)
            block.weight += weight
            block.container.own_weight += weight
            block.container.own_lines += 1
            self.events.append((block, " ".join(words), weight))
