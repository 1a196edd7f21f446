"""Tokenizer files: read once on the driver, sent to the executors, parsed once per worker."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np

from adpulse.llm.common import by_size

#: A space before anything but white space: tokenizers of this kind never join what it parts.
BEFORE_WORD = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: Distinct words that a worker remembers, at some 200 bytes each.
REMEMBERED = 1_500_000
#: New words that are encoded as one text.
AT_ONCE = 64


def pick(items: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``items`` with these starts and sizes, end to end."""
    ends = np.cumsum(sizes)
    return items[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def put(items: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """``items`` with ``new`` from place ``at`` on; an array that is too short grows by half at least."""
    if at + len(new) > len(items):
        items = np.concatenate([items[:at], np.empty(max(len(new), at // 2), items.dtype)])
    items[at : at + len(new)] = new
    return items


class WordEncoder:
    """Encodes texts word by word, so that a word seen before costs a lookup.

    For tokenizers that split a text before each space and word (byte-level and word-end
    BPE), the words' ids are the text's. Special tokens' strings in a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.normalizer = self.tokenizer.normalizer
        self.keeps_space = self._plain([" a"]) != self._plain(["a"])
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self.octets = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token has a character per byte
        for token, at in vocabulary.items():
            self.octets[at] = len(token.removesuffix(ending))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.known = self.n_ids = 0  # how much of the arrays is in use
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int32)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that follow a space, end to end, and how many each has.

        A call for every word would cost more than its encoding, so a group is encoded as one
        text. Tokens are runs of bytes, so their lengths and the words' tell the words apart.
        """
        joined = "\0".join(words)
        if self.normalizer:
            joined = self.normalizer.normalize_str(joined)
        plain = joined.split("\0")
        if len(plain) == len(words):
            self.tokenizer.normalizer = None  # the words are normalized already
            try:
                found = self._plain([f" {' '.join(plain[at : at + AT_ONCE])}" for at in range(0, len(plain), AT_ONCE)])
            finally:
                self.tokenizer.normalizer = self.normalizer
            ids = np.concatenate([np.array(i, "<u4") for i in found])
            octets = np.frombuffer(f"{joined}\0".encode(), np.uint8)
            ends = np.flatnonzero(octets == 0)
            if self.keeps_space:
                ends = ends + 1  # the space before a word counts, as the zero after it does here
            else:
                ends = ends - np.cumsum((octets == 0) | (octets == 32))[ends] + 1
            token_ends = np.concatenate([[0], np.cumsum(self.octets[ids])])
            bounds = np.searchsorted(token_ends, ends, "right") - 1
            if token_ends[-1] == ends[-1] and (token_ends[bounds] == ends).all():
                return ids, np.diff(bounds, prepend=0)
        if len(words) == 1:
            ids = np.array(self._plain([f" {words[0]}"])[0], "<u4")
            return ids, np.array([len(ids)])
        half = len(words) // 2  # a word has a zero or bytes that no token shows; find it
        parts = self._encode_words(words[:half]), self._encode_words(words[half:])
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _learn(self) -> None:
        """Encode the words numbered since the last call, which are the dictionary's last ones."""
        new = list(islice(reversed(self.number), len(self.number) - self.known))[::-1]
        for at in range(0, len(new), 50_000):
            ids, sizes = self._encode_words(new[at : at + 50_000])
            self.starts = put(self.starts, self.known, self.n_ids + np.cumsum(sizes) - sizes)
            self.sizes = put(self.sizes, self.known, sizes)
            self.ids = put(self.ids, self.n_ids, ids)
            self.known, self.n_ids = self.known + len(sizes), self.n_ids + len(ids)

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Each whole text as unsigned 32-bit ids with ``end_id`` appended."""
        out = []
        for part in by_size(texts):
            heads, lines = [], []
            for text in texts[part]:
                head, *words = BEFORE_WORD.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
                heads.append(head)
                lines.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
            self._learn()
            for head, line in zip(self._plain(heads), lines):
                body = pick(self.ids, self.starts[line], self.sizes[line])
                out.append(np.concatenate([np.array(head, "<u4"), body, np.array([end_id], "<u4")]))
            if len(self.number) > REMEMBERED:
                self.forget()
        return out


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode(definition: str, texts: list[str], end_id: int) -> list[np.ndarray]:
    return word_encoder(definition).encode(texts, end_id)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
