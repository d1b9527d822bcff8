"""Strip the markup from a page, producing one line per block of text.

Scripts, styles and controls are removed along with their content, as is anything the page labels as
boilerplate: menus, headers, footers, sidebars, notices, adverts, forms and comments. Any input is
accepted, however malformed, and parsed in linear time.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_CONTAINER_TAGS = (
    frozenset("article center div main section td".split()) | _BOILERPLATE_TAGS
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark boilerplate, unless they have a state or topic prefix.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Every alternative can also end at the end of input, so unterminated markup causes no backtracking.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_TITLE_LENGTH = 1_000
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Container:
    """An element that groups blocks of text, such as a ``div``.

    Attributes:
        tag: The tag name.
        labels: The value of its class attribute.
        parent: The enclosing container, or None for the root.
        is_furniture: Whether it is labelled as boilerplate, or nested in a container that is.
        n_chars: The total length of its text.
        has_title: Whether it contains an ``h1``, or a subheading that the page title starts with.
        has_blocks: Whether it contains block elements rather than just text.
    """

    tag: str
    labels: str = ""
    parent: Container | None = None
    is_furniture: bool = False
    n_chars: int = 0
    has_title: bool = False
    has_blocks: bool = False


class Line(NamedTuple):
    """A block's ``text``, its enclosing container (``box``) and its link statistics."""

    text: str
    box: Container
    is_title: bool
    n_links: int
    link_chars: int


def split_lines(page: str) -> tuple[list[Line], list[Container]]:
    """Return the lines outside labelled boilerplate and all containers, both in document order."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
        elif (markup["raw"] or "").lower() == "title" and len(
            markup[0]
        ) <= _MAX_TITLE_LENGTH:
            parser.page_title = " ".join(_decode(markup[0]).split())
    parser.add_text(page[position:])
    parser.end_line()
    _propagate_boilerplate(parser.boxes)
    lines = (_promote_headline(line) for line in parser.lines)
    return [line for line in lines if not line.box.is_furniture], parser.boxes


def _propagate_boilerplate(containers: list[Container]) -> None:
    """Propagate the boilerplate flag down, except from wrappers with the title and most of the text."""
    for container in reversed(containers[1:]):
        container.parent.n_chars += container.n_chars
        container.parent.has_title |= container.has_title
    for container in containers[1:]:
        is_wrapper = (
            container.tag != "header"
            and container.has_title
            and 2 * container.n_chars > containers[0].n_chars
        )
        container.is_furniture = (
            container.parent.is_furniture or container.is_furniture and not is_wrapper
        )


def _promote_headline(line: Line) -> Line:
    """Move a title from an article's header to the article, so it isn't dropped as boilerplate."""
    parent = line.box.parent
    is_headline = line.is_title and parent and parent.tag in ("article", "main")
    return line._replace(box=parent) if is_headline and line.box.is_furniture else line


class _Element(NamedTuple):
    tag: str
    box: Container
    block_depth: int = 0
    is_unread: bool = False


class _LineParser:
    """Tracks open elements and collects lines, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.boxes = [Container("body")]
        self.lines = []
        self.page_title = ""
        self._stack = [_Element("body", self.boxes[0])]
        self._depths = defaultdict(list)
        self._pieces = []
        self._n_links = 0
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_unread:
            text = _decode(text)
            self._pieces.append(text)
            if self._depths["a"] and (n_chars := len(text.strip())):
                self._n_links += 1
                self._link_chars += n_chars

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._stack[-1].box
            tag = self._block().tag
            is_title = (
                tag == "h1" or tag in ("h2", "h3") and f">{text}" in self.page_title
            )
            container.n_chars += len(text)
            container.has_title |= is_title
            self.lines.append(
                Line(text, container, is_title, self._n_links, self._link_chars)
            )
        self._pieces, self._n_links, self._link_chars = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block and tag != "br":
            while self._block().tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self._close_to(self._stack[-1].block_depth)
            self._stack[-1].box.has_blocks = True
        _, container, block_depth, is_skipped = self._stack[-1]
        if is_block and not is_skipped:
            self.end_line()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or tag in _SKIPPED_TAGS
            and attributes.endswith("/")
        ):
            return
        css_classes, is_boilerplate, is_hidden = _parse_attributes(attributes)
        if tag in _CONTAINER_TAGS:
            container = Container(
                tag, css_classes, container, is_boilerplate or tag in _BOILERPLATE_TAGS
            )
            self.boxes.append(container)
        is_skipped |= (
            is_hidden
            or tag in _SKIPPED_TAGS
            or is_boilerplate
            and tag not in _CONTAINER_TAGS | {"h1"}
        )
        depth = len(self._stack)
        self._depths[tag].append(depth)
        self._stack.append(
            _Element(tag, container, depth if is_block else block_depth, is_skipped)
        )

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        ends_blocks = (
            tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or tag in _SKIPPED_TAGS
        )
        if depths and (ends_blocks or depths[-1] > self._stack[-1].block_depth):
            self._close_to(depths[-1])
        elif tag == "p":
            self.end_line()

    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _close_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth and not self._stack[depth].is_unread:
            self.end_line()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _decode(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's class, whether it is labelled as boilerplate, and whether it is hidden."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = _LABEL_WORD.findall(
        " ".join(x for x in labels if not x.startswith(_STATE_PREFIXES))
    )
    is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return values.get("class", ""), is_boilerplate, is_hidden
