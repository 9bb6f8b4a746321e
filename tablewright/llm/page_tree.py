"""Parse an HTML page into a flattened element tree and its text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by structural role.
CONTAINER_TAGS = {
    *"article aside center div footer form header main nav section td".split()
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dl", "menu", "ol", "table", "ul"}
_OTHER_BLOCK_TAGS = """
    address blockquote caption dd details dialog dt fieldset figcaption figure hgroup hr legend li
    p pre summary tbody tfoot th thead tr
"""
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | LIST_TAGS | {*_OTHER_BLOCK_TAGS.split()}
_VOID_TAGS = {
    *"area base br col embed frame hr img input link meta param source track wbr".split()
}
_IMPLIED_TAGS = {"body", "head", "html"}
_SKIPPED_TAGS = {
    *"audio button canvas datalist iframe noframes noscript object script select style".split(),
    *"svg template textarea title video".split(),
}
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_OPTIONAL_END_TAGS = {
    "li": (["li"], ["menu", "ol", "ul"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: int() rejects thousands of digits, and eight digits
# already exceed the maximum code point.
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(frozen=True, slots=True)
class Element:
    """An HTML element. ``parent`` is the index of its parent, which always precedes it."""

    tag: str
    parent: int
    attributes: Mapping[str, str]
    is_unread: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with its element index and link character count."""

    element: int
    text: str
    link_chars: int


class PageTree(HTMLParser):
    """Parse a page into ``elements`` and ``blocks`` in document order; element 0 is the root.

    Missing and unmatched end tags are tolerated. Hidden text is excluded, as is text in inline
    elements matching the ``skips`` predicate. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, html: str, skips: Callable[[str, Mapping[str, str]], bool]):
        super().__init__()
        self.elements = [Element("body", 0, {})]
        self.blocks = []
        self._skips = skips
        self._open = [0]
        self._open_blocks = [0]
        self._open_by_tag = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._link = 0
        self._after_break = False
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def _innermost(self, *tags: str) -> int:
        return max(
            (stack[-1] for tag in tags if (stack := self._open_by_tag[tag])), default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open_blocks[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, index: int) -> None:
        """Close the element at ``index`` and its open descendants. The root is never closed."""
        while 0 < index <= self._open[-1]:
            closed_index = self._open.pop()
            self._open_by_tag[self.elements[closed_index].tag].pop()
            if closed_index == self._link:
                self._link = 0
            if closed_index == self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()

    def _begin_block(self, tag: str) -> None:
        if (
            not self.elements[self._open[-1]].is_unread
            or self._open[-1] == self._open_blocks[-1]
        ):
            self._end_block()
            self._close(self._innermost("p"))
        if tag in _OPTIONAL_END_TAGS:
            sibling, boundary = (
                self._innermost(*tags) for tags in _OPTIONAL_END_TAGS[tag]
            )
            self._close(sibling if sibling > boundary else 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        index = len(self.elements)
        is_skipped = (
            self.elements[self._open[-1]].is_unread
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
            or (tag not in _BLOCK_TAGS and self._skips(tag, attributes))
        )
        self.elements.append(Element(tag, self._open[-1], attributes, is_skipped))
        self._open.append(index)
        self._open_by_tag[tag].append(index)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(index)
        elif tag == "a" and "href" in attributes:
            self._link = index

    def handle_endtag(self, tag: str) -> None:
        index = (
            self._innermost(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )
        if tag == "a":
            self._link = 0
        if (
            tag in _BLOCK_TAGS
            or self.elements[index].is_unread
            or index > self._open_blocks[-1]
        ):
            self._close(index)

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects most of them."""
        return self.parse_bogus_comment(start, report)
