"""Parse an HTML page into lines of text using the standard library's event-based parser.

A line is the text between two block boundaries, so source formatting does not matter. No DOM tree
is built: the parser keeps a stack of open elements, and each line references its enclosing element.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea "
    "title video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset html main section table tbody td th thead tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# Keywords in a class, id or role that indicate boilerplate or secondary content such as comments.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo share side sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_SECONDARY_CONTENT_NAMES = frozenset(
    "comment comments discussion recommended related replies reply".split()
)
# A class such as "has-sidebar" describes a layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\S*(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FEED_CHARS = 1 << 16


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its inherited flags and the range of lines it spans.

    ``path`` is a hash of the tag names and classes from the root to this element.
    """

    tag: str = ""
    first_line: int = 0
    end_line: int = 1 << 62
    path: int = 0
    parent: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    is_main: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_foreign: bool = False
    is_link: bool = False
    is_title: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its link character count, and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def read_lines(html: str) -> list[Line]:
    """Return a page's non-empty lines, with HTML entities decoded and whitespace collapsed."""
    reader = _LineReader()
    for start in range(0, len(html), _FEED_CHARS):
        reader.feed(html[start : start + _FEED_CHARS])
    reader.close()
    return reader.lines


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._top = self._owner = Element()
        self._top.container = self._top
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open["head"] and tag not in _HEAD_TAGS:
            self._close("head")
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag == self._top.tag and tag in _IMPLICITLY_CLOSED_TAGS:
                self._close(tag)
            elif self._open["p"] and tag != "br" and not self._top.is_unseen:
                self._close("p")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._top = self._child(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._top.is_unseen or (not self._pieces and data.isspace()):
            return
        if not self._pieces:
            self._owner = self._top
        self._pieces.append(data)
        self._link_chars += len(data.strip()) * self._top.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._top
        keywords = frozenset()
        is_hidden = False
        if attributes and tag not in ("html", "body", "main"):
            attr_text = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            )
            names = (
                name for name in attr_text.split() if not _LAYOUT_CLASS.fullmatch(name)
            )
            keywords = frozenset(map(str.lower, _NAME.findall(" ".join(names))))
            style = attributes.get("style") or ""
            is_hidden = "hidden" in attributes or bool(_HIDDEN.search(style))
        is_main = tag in ("article", "main") or attributes.get("role") == "main"
        is_headline = tag == "h1" and parent.is_main
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_NAMES
        )
        is_secondary = tag == "aside" or not keywords.isdisjoint(
            _SECONDARY_CONTENT_NAMES
        )
        is_inline_noise = tag not in _BLOCK_TAGS and (is_boilerplate or is_secondary)
        child = Element(tag, len(self.lines), parent=parent)
        child.container = child if tag in _CONTAINER_TAGS else parent.container
        child.article = child if tag == "article" else parent.article
        child.path = hash((parent.path, tag, attributes.get("class")))
        child.is_main = parent.is_main or is_main
        child.is_title = parent.is_title or tag == "h1"
        child.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or is_hidden or is_inline_noise
        )
        child.is_furniture = (parent.is_furniture or is_boilerplate) and not (
            is_main or is_headline
        )
        child.is_foreign = parent.is_foreign or is_secondary
        child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        return child

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            closed, self._top = self._top, self._top.parent
            closed.end_line = len(self.lines) + bool(self._pieces)
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.lines.append(Line(text, self._link_chars, self._tags, self._owner))
            self._pieces, self._link_chars, self._tags = [], 0, 0
