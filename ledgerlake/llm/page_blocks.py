"""Cutting a web page into its leaf blocks of text."""

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that stand inside a line of text; every other element begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
SILENT = frozenset("script style template noscript svg math iframe object canvas textarea select option button".split())
#: Elements that end when the next of their kind begins.
ENDED_BY = {"p": set(), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_NAME = re.compile(r"[a-z]{2,}")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Block(NamedTuple):
    text: str
    within: frozenset[str]  # tags of the elements around it, and the words in their class, id and role
    tag: str  # of the innermost
    linked: float  # share of the characters inside links


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.silent: str | None = None

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                tag, within = self.open[-1]
                self.blocks.append(Block(text, within, tag, min(1.0, self.linked / len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent:
            return
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.flush()
        if tag in VOID:
            return
        if tag in SILENT:
            self.silent = tag
            return
        top = self.open[-1][0]
        if top == "p" or tag in ENDED_BY.get(top, ()):
            self.open.pop()
        names = {f"<{tag}>"}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update(n.rstrip("s") for n in _NAME.findall(value.lower()))
            elif key == "hidden" or key == "style" and value and _HIDDEN.search(value):
                names.add("hidden")
        self.open.append((tag, self.open[-1][1] | names))

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE and not self.silent:
            self.flush()

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = None
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in their order, with character references decoded and white space made one blank."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks
