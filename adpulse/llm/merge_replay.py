"""Byte-level BPE by merge replay: every merge is applied to all words at once, in rank order."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from adpulse.llm.common import text_of
from adpulse.llm.vocabulary import pick, read_definition

#: The split pattern published with the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token: the pair can't be merged, or the position is no longer the start of a token.
NONE = np.iinfo(np.int32).max
#: Merges whose positions are indexed together.
RANKS_AT_ONCE = 1024


class MergeTable:
    """A rank file: token bytes by id, and the token that each mergeable pair gives."""

    def __init__(self, definition: str) -> None:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in definition.splitlines() if line)}
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = keys.argsort()
        self.keys = keys[order]
        self.merged = np.fromiter(pairs.values(), np.int32, len(pairs))[order]

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or NONE."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens in one array, and where each word's tokens start and end in it.

        Words lie end to end. ``pair[p]`` is the token that the one at ``p`` would give
        with its successor. For a span of ranks, an inverted index leads from each merge to
        its positions; merges are applied in rank order, and only the pairs on either side
        of a merged one are looked up anew.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        n = len(text)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        token = self.of_byte[text]
        place = np.int32 if n < NONE else np.int64
        after, before = np.arange(1, n + 1, dtype=place), np.arange(-1, n - 1, dtype=place)
        after[ends - 1] = n
        before[np.concatenate([[0], ends[:-1]])] = -1
        pair = np.full(n + 1, NONE, np.int32)
        inner = np.flatnonzero(after < n)
        pair[inner] = self.merge(token[inner], token[inner + 1])
        alive = np.ones(n, bool)
        low = 0
        while low < self.size:
            high = low + RANKS_AT_ONCE
            at = np.flatnonzero((pair >= low) & (pair < high))
            at = at[np.argsort(pair[at], kind="stable")]
            ranks, starts = np.unique(pair[at], return_index=True)
            index = {r: [p] for r, p in zip(ranks.tolist(), np.split(at, starts[1:]))}
            queue = ranks.tolist()
            earlier = NONE
            while queue:
                rank = heapq.heappop(queue)
                places = index.pop(rank)
                at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
                at = at[pair[at] == rank]
                if not len(at):
                    continue
                if len(at) > 1:  # of overlapping pairs, as in "aaa", the first is merged, then the third
                    chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                    if chained.any():
                        order = np.arange(len(at))
                        at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
                gone = after[at]
                follower = after[gone]
                token[at], after[at], pair[gone], alive[gone] = rank, follower, NONE, False
                inside = follower < n
                before[follower[inside]] = at[inside]
                left = before[at]
                touched = np.concatenate([at, left[left >= 0]])
                right = after[touched]
                pair[touched] = NONE
                touched, right = touched[right < n], right[right < n]
                new = self.merge(token[touched], token[right])
                pair[touched] = new
                near = new < high
                if near.any():
                    for r, p in zip(new[near].tolist(), touched[near].tolist()):
                        if r < low:
                            earlier = min(earlier, r)
                        elif r in index:
                            index[r].append(np.array([p]))
                        else:
                            index[r] = [np.array([p])]
                            heapq.heappush(queue, r)
            low = high if earlier == NONE else earlier
        kept = np.concatenate([[0], np.cumsum(alive)])
        return token[alive], kept[np.concatenate([[0], ends])]


@lru_cache(maxsize=2)
def merge_table(definition: str) -> MergeTable:
    return MergeTable(definition)


class Words(dict):
    """Numbers words as they come; ``size`` is how many bytes or a little fewer the distinct ones have."""

    size = 0

    def __missing__(self, word: str) -> int:
        self.size += len(word)
        self[word] = number = len(self)
        return number


def encode_block(table: MergeTable, number: Words, lines: list[np.ndarray]) -> list[np.ndarray]:
    """The ids of every text, given the numbers of its words; each distinct word is encoded once."""
    if not number:
        return [np.empty(0, "<u4") for _ in lines]
    tokens, bounds = table.encode_words([w.encode() for w in number])
    tokens, starts, sizes = tokens.astype("<u4"), bounds[:-1], np.diff(bounds)
    return [pick(tokens, starts[line], sizes[line]) for line in lines]


def encode_documents(
    docs: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    block_chars: int = 3_000_000,
) -> DataFrame:
    """``id_col`` and ``ids`` (little-endian unsigned 32-bit) of every whole text.

    Each task gathers texts until their distinct words have ``block_chars`` characters, and
    replays the merges over these once, so a frequent word costs as much as a rare one. There
    is no shuffle. Memory is bounded by the distinct words and a place in the block for each
    word of the texts, a few times as many at most (or by one text, if that is longer).

    Expects ranks in the order the merges were learned, as published rank files have them. NULL
    and empty texts give no ids; NULL ids and repeated rows are encoded like any other; no rows
    give no rows; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(rank_file))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, splits = merge_table(definition.value), regex.compile(pattern)
        keys, lines, number, size, kind = [], [], Words(), 0, None

        def encoded() -> pa.RecordBatch:
            ids = [i.tobytes() for i in encode_block(table, number, lines)]
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(ids, pa.binary())], ["id", "ids"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(*batch.columns):
                words = splits.findall(text.as_py())
                keys.append(key.as_py())
                lines.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if number.size >= block_chars or size >= block_chars:
                    yield encoded()
                    keys, lines, number, size = [], [], Words(), 0
        if keys:
            yield encoded()

    key = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {key}, ids binary").select(F.col("id").alias(id_col), "ids")


def decode_documents(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``: the bytes that the ids in ``ids_col`` stand for (NULL ids: NULL)."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(rank_file))
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = merge_table(definition.value).tokens.__getitem__
        for batch in batches:
            raw = [
                None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
