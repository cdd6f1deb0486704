"""Segment a web page into text blocks annotated with metadata from the markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum


class Zone(Enum):
    """The page region that a block belongs to, according to the markup."""

    ARTICLE = "in the element that is marked as the article"
    OUTSIDE = "outside that element"
    FURNITURE = "in a menu, header, footer, sidebar, notice, advert, form or comment"
    UNMARKED = "on a page that marks no article"


# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUPING_TAGS = frozenset(
    "blockquote dl figure li ol table tbody tfoot thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Keywords in class names, IDs and roles that indicate an element's purpose.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_HEADER_NAMES = frozenset(["head", "header"])
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# A name such as `has-sidebar` or `tag-social` describes the page, not the element.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())

# Every alternative can also terminate at end of input, which keeps the scan linear on malformed markup.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)(?:\s[^>]*+)?(?:>|\Z)|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
          | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"[A-Za-z\d]*\d[A-Za-z][A-Za-z\d]*|([A-Za-z\d]+)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its `container` is the nearest ancestor that isn't a grouping tag (list, table, quotation)."""

    tag: str
    parent: Element | None = None
    container: Element | None = None
    is_named_main: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    in_link: bool = False
    is_unseen: bool = False
    holds_title: bool = False
    chars: int = 0
    number: int = 0
    last_descendant: int | None = None

    def holds(self, other: Element) -> bool:
        """Return whether `other` is this element or a descendant.

        Elements are numbered in document order and may be left unclosed.
        """
        return self.number <= other.number and (
            self.last_descendant is None or other.number <= self.last_descendant
        )


@dataclass(slots=True)
class Block:
    """A span of text between two block boundaries."""

    text: str
    link_chars: int
    element: Element
    zone: Zone = Zone.UNMARKED

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


def parse_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[offset:])
    parser.end_block()
    _assign_zones(parser.blocks, parser.elements)
    return parser.blocks


class _BlockParser:
    """Tracks element nesting, tolerating missing or unmatched end tags as a browser does."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        element = _build_element(tag, attributes, self._open[-1])
        # A nested article is boilerplate: either a comment or a teaser for another article.
        element.is_furniture |= tag == "article" and self._open_tags[tag] > 0
        element.number = len(self.elements)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            self._open[-1].last_descendant = len(self.elements) - 1
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._open_blocks.pop()

    def add_text(self, text: str) -> None:
        if self._open[-1].is_unseen:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._open[-1].in_link:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_chars, self._open_blocks[-1]))
            self._parts, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        container=parent.container if parent.tag in _GROUPING_TAGS else parent,
        is_named_main=tag == "main",
        is_furniture=tag in _BOILERPLATE_TAGS,
        in_header=tag == "header",
        in_link=parent.in_link,
        is_unseen=parent.is_unseen or tag in _INVISIBLE_TAGS,
    )
    if not attribute_text:
        return element
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    element.in_link |= tag == "a" and "href" in attributes
    element.is_unseen |= "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    name_parts = _split_name_parts(
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
    )
    if tag not in _BLOCK_TAGS:
        element.is_unseen |= parent.tag not in (
            "p",
            "pre",
            "code",
        ) and not name_parts.isdisjoint(_BOILERPLATE_NAMES)
    elif tag not in ("html", "body", "main", *_HEADING_TAGS):
        element.is_furniture |= not name_parts.isdisjoint(_BOILERPLATE_NAMES)
        element.in_header |= not name_parts.isdisjoint(_HEADER_NAMES)
        element.is_named_main = tag in (
            "div",
            "section",
            "td",
        ) and not name_parts.isdisjoint(_ARTICLE_NAMES)
    return element


def _split_name_parts(names: str) -> set[str]:
    """Split names such as `site-footer` or `adSlot2` into lowercase words, ignoring generated names such as `x7ad3`."""
    all_parts = set()
    for name in names.split():
        parts = {
            part.lower()
            for part in _NAME_PART.findall(" ".join(_GENERATED_NAME.findall(name)))
        }
        if parts.isdisjoint(_MODIFIER_NAMES):
            all_parts |= parts
    return all_parts


def _assign_zones(blocks: list[Block], elements: list[Element]) -> None:
    root = elements[0]
    _compute_text_stats(blocks, elements)
    for element in elements[1:]:
        # An element with the title and most of the text is a page wrapper, even if it's a form or named like a sidebar.
        is_wrapper = (
            element.tag != "header"
            and element.holds_title
            and 2 * element.chars > root.chars
        )
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )
        element.in_header = element.parent.in_header or (
            element.in_header and not is_wrapper
        )

    _compute_text_stats(
        [block for block in blocks if not block.element.is_furniture], elements
    )
    articles = _find_article_elements(elements)
    for element in elements[1:]:
        element.in_article = element.parent.in_article or element in articles

    for block in blocks:
        element = block.element
        if element.is_furniture or (
            element.in_header and not (element.in_article and block.is_heading)
        ):
            block.zone = Zone.FURNITURE
        elif articles:
            block.zone = Zone.ARTICLE if element.in_article else Zone.OUTSIDE


def _compute_text_stats(blocks: list[Block], elements: list[Element]) -> None:
    """Set each element's non-link character count and title flag from the given blocks in its subtree."""
    for element in elements:
        element.chars, element.holds_title = 0, False
    for block in blocks:
        block.element.chars += len(block.text) - block.link_chars
        block.element.holds_title = block.element.tag == "h1"
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title


def _find_article_elements(elements: list[Element]) -> set[Element]:
    """Return the elements marked as the main article, excluding teasers.

    `article` tags take precedence over name matches, and those containing the title are preferred. A name match is
    dropped in favour of a nested one that contains most of its text.
    """
    candidates = [
        element
        for element in elements
        if element.holds_title or 5 * element.chars > elements[0].chars
    ]
    if tag_matches := {element for element in candidates if element.tag == "article"}:
        return {
            element for element in tag_matches if element.holds_title
        } or tag_matches
    name_matches = {
        element
        for element in elements
        if element.is_named_main and 5 * element.chars > elements[0].chars
    }
    matched_ancestor: dict[Element, Element | None] = {elements[0]: None}
    for element in elements[1:]:
        matched_ancestor[element] = (
            element.parent
            if element.parent in name_matches
            else matched_ancestor[element.parent]
        )
    return name_matches - {
        outer
        for inner in name_matches
        if (outer := matched_ancestor[inner]) and 3 * inner.chars > 2 * outer.chars
    }
