"""HTML pages as a sequence of text blocks with what surrounds them."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table
tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
# Elements that say what their contents are for.
ROLE_TAGS = frozenset("article aside dialog footer form header main nav section".split())


class Block(NamedTuple):
    text: str
    around: tuple[str, ...]  # features of the open elements, the same object for the same surroundings
    linked: int  # characters within links


class _Open(NamedTuple):
    """An open element with what its own blocks have around them."""

    tag: str
    found: frozenset[str]
    own: str
    roles: tuple[str, ...]


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.known: dict[tuple, tuple[str, ...]] = {}
        self.hidden = self.linked = 0
        self.parts: list[str] = []

    def _around(self) -> tuple[str, ...]:
        key = self.open[-1][1:] if self.open else (frozenset(), "", ())
        if key not in self.known:
            found, own, roles = key
            self.known[key] = (*sorted(found), f"own {own}", "roles " + ">".join(roles))
        return self.known[key]

    def _push(self, tag: str, names: list[str]) -> None:
        found, own, roles = self.open[-1][1:] if self.open else (frozenset(), "", ())
        if names or tag in BLOCK_TAGS:
            new = {f"in {tag}", *(f"named {name}" for name in names)} - found
            found, own = found | new if new else found, tag
            if tag in ROLE_TAGS and tag != "section":
                roles = (*roles, tag)[-2:]
        self.open.append(_Open(tag, found, own, roles))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN_TAGS

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self._around(), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.count["p"]:  # no block fits into a paragraph, so it has ended
                self._close("p")
            if tag == "li" and self.open and self.open[-1].tag == "li":
                self._close("li")
        if tag == "body":
            while self.hidden:
                self._close(next(x.tag for x in reversed(self.open) if x.tag in HIDDEN_TAGS))
        if tag in VOID_TAGS:
            if tag == "br":
                self.parts.append(" ")
            return
        # A page's own names, such as "comments-open", say nothing about the parts of it.
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v and tag not in ("html", "body"))
        self._push(tag, re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop().tag
            self.count[last] -= 1
            self.hidden -= last in HIDDEN_TAGS
            if last == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page, in order; null and empty pages have none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
