"""Split an HTML page into lines of visible text, each annotated with flags from its markup."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple


class LineFlag(IntEnum):
    """Bit flags for a line's structural context in the page. ``FURNITURE`` marks boilerplate."""

    FURNITURE = 1
    MAIN = 2
    ARTICLE = 4
    PROSE = 8
    LINK = 16
    TITLE = 32
    HIDDEN = 64


class Line(NamedTuple):
    """The text of one block, its :class:`LineFlag` bitmask, and its enclosing container element.

    ``container`` is that element's id. ``kind`` hashes the container tags and classes on its path.
    """

    text: str
    marks: int
    container: int
    kind: int


# Standard HTML elements, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article body br center details div dl fieldset figure hgroup hr html legend main ol "
    "section summary table tbody td tfoot thead tr ul".split()
)
BLOCK_TAGS = PROSE | FURNITURE | CONTAINER_TAGS
# Elements with optional end tags, mapped to the start tags that implicitly close them.
CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS - {"br"},
}

# ARIA roles and class/id keywords that sites use to label the boilerplate around an article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe layout or topic rather than boilerplate, e.g. "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    for name in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if not BOILERPLATE_KEYWORDS.isdisjoint(words) and words[0] not in QUALIFIERS:
            return True
    return attributes.get("role") in BOILERPLATE_ROLES


class _Element(NamedTuple):
    tag: str
    marks: int = 0
    block: str = ""
    is_article_header: bool = False
    container: int = 0
    kind: int = 0


class _LineParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and propagates flags to their children."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._numbers = count(1)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._line_marks: int | None = None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in CLOSED_BY_SIBLING.get(self._open[-1].block, ()):
                self.handle_endtag(self._open[-1].block)
        if tag not in VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        flags = self._open[-1].marks
        if not flags & LineFlag.HIDDEN:
            self._pieces.append(data)
            if data.strip():
                self._line_marks = (
                    flags if self._line_marks is None else self._line_marks & flags
                )

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if self._line_marks is not None:
            text = " ".join("".join(self._pieces).split())
            element = self._open[-1]
            self.lines.append(
                Line(text, self._line_marks, element.container, element.kind)
            )
        self._pieces, self._line_marks = [], None

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        flags = parent.marks
        is_article_header = parent.is_article_header or (
            tag == "header"
            and flags & (LineFlag.ARTICLE | LineFlag.FURNITURE) == LineFlag.ARTICLE
        )
        if tag == "main" or attributes.get("role") == "main":
            flags = flags & ~LineFlag.FURNITURE | LineFlag.MAIN
        elif tag in HEADING_TAGS and is_article_header:
            flags &= ~LineFlag.FURNITURE
        elif tag in FURNITURE or (
            tag not in ("html", "body") and _has_boilerplate_attributes(attributes)
        ):
            flags |= LineFlag.FURNITURE if tag in BLOCK_TAGS else LineFlag.HIDDEN
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if is_hidden or tag in INVISIBLE_TAGS:
            flags |= LineFlag.HIDDEN
        if tag == "article":
            flags |= LineFlag.ARTICLE
        if tag == "h1":
            flags |= LineFlag.TITLE
        if tag == "a" and "href" in attributes:
            flags |= LineFlag.LINK
        block = parent.block
        container_id = parent.container
        path_hash = parent.kind
        if tag in BLOCK_TAGS:
            block = tag
            flags = flags | LineFlag.PROSE if tag in PROSE else flags & ~LineFlag.PROSE
        if tag in CONTAINER_TAGS:
            container_id = next(self._numbers)
            path_hash = zlib.crc32(
                f"{tag}.{attributes.get('class')}".encode(), path_hash
            )
        return _Element(tag, flags, block, is_article_header, container_id, path_hash)
