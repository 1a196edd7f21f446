"""Leaf blocks of a web page: its text between block elements, with what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that don't end a block of text.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr
""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head title script style template noscript svg iframe object select textarea".split())
#: Elements that can stand in a page's head; any other, and any text, ends a head left open.
IN_HEAD = frozenset("head title base basefont bgsound link meta noframes noscript script style template".split())
#: Elements that end when one of the same kind starts.
REPEATED = frozenset("p li dt dd tr td th option".split())

_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    around: frozenset[str]  # ancestor elements


class _Blocks(HTMLParser):
    """Keeps the open elements, and how many of each element and class name are open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.hidden = self.linked = 0
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            while self.tags["head"]:
                self._pop()
        elif self.hidden and tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.flush()
            if tag in REPEATED and self.open and any(t == tag for t, _ in self.open[-3:]):
                self.handle_endtag(tag)
        if tag in VOID:
            self.text.append(" ")
            return
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in _PART.findall(v.lower())}
        self.open.append((tag, tuple(words)))
        self.tags[tag] += 1
        self.names.update(words)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.tags["svg"] and tag not in VOID:  # elsewhere HTML ignores the slash
            self._pop()

    def _end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self._pop()

    def _pop(self) -> str:
        tag, words = self.open.pop()
        for counter, keys in ((self.tags, (tag,)), (self.names, words)):
            for key in keys:
                counter[key] -= 1
                if not counter[key]:
                    del counter[key]
        self.hidden -= tag in HIDDEN
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def flush(self) -> None:
        raw = "".join(self.text)
        text = " ".join(raw.split())
        if text:
            own = next((t for t, _ in reversed(self.open) if t not in INLINE), "body")
            outer = [t for t in self.tags if self.tags[t] and t not in INLINE]
            links = self.linked / len(raw)
            self.blocks.append(Block(text, (
                "always",
                f"is {own}",
                *[f"in {t}" for t in outer],
                *[f"named {w}" for w in self.names],
                f"length {min(len(text).bit_length(), 10)}",
                f"links {0 if not links else 1 if links < 0.5 else 2}",
                f"sentence {text[-1] in '.!?:;…'}",
            ), frozenset(outer)))
        self.text, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; markup that is cut off or wrongly nested is read as far as it goes."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks
