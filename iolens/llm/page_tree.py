"""A tolerant reader of web pages: elements as a tree with the text blocks as its leaves."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
HIDDEN = frozenset("script style template noscript title textarea select iframe svg object".split())
HOLDS_TEXT = frozenset("p li td th dt dd h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption summary label button".split())
CLOSED_BY_SAME = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
_ATTRIBUTE_WORD = re.compile(r"[a-z]+")
TEXT = "#text"


@dataclass
class Node:
    """An element, or a block of text (tag #text)."""

    tag: str
    parent: int
    depth: int
    words: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    children: list[int] = field(default_factory=list)


class PageReader(HTMLParser):
    """Builds the tree.

    Inline elements belong to the text around them. Only one with attributes that starts a text
    straight inside a container, as adverts do, is an element of its own.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, 0)]
        self._open: list[tuple[str, int]] = [("#page", 0)]  # tag and node of every open element
        self._hidden = 0
        self._links = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def _add(self, node: Node) -> int:
        self.nodes.append(node)
        self.nodes[node.parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def end_block(self) -> None:
        """Close the text block that is being read."""
        text = " ".join("".join(self._parts).split())
        if text:
            parent = self._open[-1][1]
            self._add(Node(TEXT, parent, self.nodes[parent].depth + 1, (), text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _close(self, at: int) -> None:
        """Close all open elements from place `at` on."""
        if any(node != self._open[at - 1][1] for _, node in self._open[at:]):
            self.end_block()
        for tag, _ in self._open[at:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[at:]

    def _find(self, tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> int:
        """The place of the innermost open element with one of the tags, unless a stop comes first; 0 if there is none."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                return at
            if self._open[at][0] in stop:
                return 0
        return 0

    def _in_text(self) -> bool:
        """Whether what comes next continues a text or stands in an element made for text."""
        around = next((tag for tag, _ in reversed(self._open) if tag not in INLINE), "")
        return around in HOLDS_TEXT or any(part.strip() for part in self._parts)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        words = tuple(w for name, value in attrs if name in ("class", "id", "role", "aria-label", "itemprop") and value for w in _ATTRIBUTE_WORD.findall(value.lower()))
        if tag in INLINE and (tag == "a" or not words or self._in_text()):
            self._links += tag == "a"
            self._open.append((tag, self._open[-1][1]))
            return
        if tag not in INLINE:
            # A new block ends an open paragraph, and items end the item before.
            if at := self._find({"p"}, {"div", "section", "article", "main", "td", "li", "blockquote", "button"}):
                self._close(at)
            if tag in CLOSED_BY_SAME and (at := self._find({"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag}, CLOSED_BY_SAME[tag])):
                self._close(at)
        self.end_block()
        parent = self._open[-1][1]
        self._open.append((tag, self._add(Node(tag, parent, self.nodes[parent].depth + 1, words))))
        self._hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        stop = frozenset() if tag not in INLINE else {name for name, _ in self._open if name not in INLINE}
        if at := self._find({tag}, stop):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            self._link_chars += len(data) if self._links else 0


def read_page(html: str | None) -> list[Node]:
    """The nodes of a page, parents before children and text blocks in page order; the first one is the page."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.nodes
