"""Alignment of two tokenizers' tokens over the same texts, and how often each pair of tokens meets."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import stored, text_of
from adpulse.llm.vocabulary import pick, read_definition

#: Before a space that follows anything but white space; no token of either kind reaches across.
WORD_START = re.compile(r"(?<=\S)(?= )")
#: A space within white space: only then does a word differ from what lies between two spaces.
LOOSE_SPACE = re.compile(r"^ |\s ")
#: Distinct words that a worker remembers from one block to the next.
REMEMBERED = 300_000
#: New words that are encoded as one text, and texts that are aligned together.
AT_ONCE, RUNS_AT_ONCE = 64, 100


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and a sentencepiece model (B), word by word.

    A word holds the spaces before it. Each distinct one is encoded and aligned once;
    ``number`` gives its place in the arrays below.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte_of = byte_level_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(map(byte_of.get, t)) if all(c in byte_of for c in t) else t.encode() for t in names]
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_size, self.b_size = (np.array([*map(len, t)], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.space = [self.b.piece_to_id("▁")]  # what a space alone gives; without it, the text would be empty
        # A token's number with what follows it in the list of groups.
        self.shown = [f"{i}{end}" for end, n in ((",", len(names)), ("|", len(names)), (",", len(pieces)), (";", len(pieces))) for i in range(n)]
        self.shown_from = np.cumsum([0, len(names), len(names), len(pieces)])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.groups: list[str | None] = []  # as text; None if the tokens' bytes aren't the word's
        self.counts = np.empty((0, 3), np.int64)  # tokens of A, tokens of B, groups
        self.links, self.starts, self.sizes = (np.empty(0, np.int64) for _ in range(3))

    def words(self, text: str) -> np.ndarray:
        """The numbers of the words of ``text``, which has a space put before it."""
        parts = WORD_START.split(" " + text) if LOOSE_SPACE.search(text) else [" " + w for w in text.split(" ")]
        return np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts))

    def learn(self) -> None:
        """Align the words that have got a number since the last call.

        Many words are encoded as one text, since a call for each would cost more than its
        encoding. One that ends in white space goes alone, as it would join with the next.
        """
        new = list(islice(reversed(self.number), len(self.number) - len(self.groups)))[::-1]
        self.groups += [None] * len(new)
        self.counts = np.concatenate([self.counts, np.zeros((len(new), 3), np.int64)])
        self.starts, self.sizes = (np.concatenate([x, np.zeros(len(new), np.int64)]) for x in (self.starts, self.sizes))
        first = len(self.groups) - len(new)
        joined = [i for i, w in enumerate(new) if not w[-1].isspace()]
        runs = [joined[at : at + AT_ONCE] for at in range(0, len(joined), AT_ONCE)]
        runs += [[i] for i, w in enumerate(new) if w[-1].isspace()]
        found, size = [self.links], len(self.links)
        while runs:
            some, runs = runs[:RUNS_AT_ONCE], runs[RUNS_AT_ONCE:]
            links, unsound = self._align(some, new, first, size)
            found.append(links)
            size += len(links)
            runs += [[i] for run in unsound if len(run) > 1 for i in run]
        self.links = np.concatenate(found)

    def _align(self, runs: list[list[int]], new: list[str], first: int, before: int) -> tuple[np.ndarray, list[list[int]]]:
        """Align runs of words; their links, and the runs whose tokens' bytes aren't those of the text."""
        texts = ["".join([new[i] for i in run]) for run in runs]
        raw = [t.encode() for t in texts]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = [x or self.space for x in self.b.encode([r[1:] for r in raw], out_type=int, num_threads=1)]
        sound = [
            b"".join(map(self.a_bytes.__getitem__, x)) == r == b"".join(map(self.b_bytes.__getitem__, y)) for r, x, y in zip(raw, a, b)
        ]
        unsound = [run for run, ok in zip(runs, sound) if not ok]
        runs, a, b = ([x for x, ok in zip(rows, sound) if ok] for rows in (runs, a, b))

        # The tokens' bytes are those of the texts, so their lengths tell where each one ends.
        ids, pieces = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_cuts, b_cuts = np.cumsum(self.a_size[ids]), np.cumsum(self.b_size[pieces])

        common = np.intersect1d(a_cuts, b_cuts, assume_unique=True)
        every = np.union1d(a_cuts, b_cuts)  # between two cuts lie one token of A and one of B: a link
        links = ids[np.searchsorted(a_cuts, every)] << 32 | pieces[np.searchsorted(b_cuts, every)]

        # Groups as text: A's tokens of a group, then B's.
        shown = np.concatenate([
            np.where(np.isin(a_cuts, common), self.shown_from[1], self.shown_from[0]) + ids,
            np.where(np.isin(b_cuts, common), self.shown_from[3], self.shown_from[2]) + pieces,
        ])
        group = np.concatenate([np.searchsorted(common, a_cuts) * 2, np.searchsorted(common, b_cuts) * 2 + 1])
        parts = [self.shown[k] for k in shown[np.argsort(group, kind="stable")].tolist()]

        # A word's share of each: what ends within it.
        words = np.array([i for run in runs for i in run], np.int64)
        ends = np.cumsum([len(new[i].encode()) for i in words.tolist()])
        upto = {k: np.searchsorted(x, ends, "right") for k, x in {"a": a_cuts, "b": b_cuts, "g": common, "l": every}.items()}
        self.counts[first + words] = np.stack([np.diff(upto[k], prepend=0) for k in "abg"], 1)
        self.sizes[first + words] = np.diff(upto["l"], prepend=0)
        self.starts[first + words] = before + upto["l"] - self.sizes[first + words]
        shares = (upto["a"] + upto["b"]).tolist()
        for i, low, high in zip(words.tolist(), [0, *shares], shares):
            self.groups[first + i] = "".join(parts[low:high])
        return links, unsound


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _packed(values: np.ndarray | str) -> bytes:
    raw = values.encode() if isinstance(values, str) else values.astype("<i4").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(raw)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i4")


def _block(known: Aligner, lines: list[np.ndarray]) -> dict:
    """What a block of documents holds: its distinct words, their links as places in a list of pairs, and the pairs.

    A document has no words if the tokens of any lack its bytes.
    """
    known.learn()
    lines = [x if known.counts[x, 0].all() else x[:0] for x in lines]
    words, line = np.unique(np.concatenate(lines), return_inverse=True)
    sizes = known.sizes[words]
    pairs, links = np.unique(pick(known.links, known.starts[words], sizes), return_inverse=True)
    times = np.repeat(np.bincount(line, minlength=len(words)), sizes)
    return {
        "words": [len(x) for x in lines],
        "line": _packed(line),
        "counts": _packed(known.counts[words]),
        "sizes": _packed(sizes),
        "links": _packed(links),
        "groups": _packed("\n".join([known.groups[w] for w in words.tolist()])),
        "pair": pairs,
        "n": np.bincount(links, times, len(pairs)).astype(np.int64),
    }


def align_documents(
    docs: DataFrame,
    byte_vocabulary: str,
    piece_model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 2_000_000,
) -> DataFrame:
    """How the tokens of two vocabularies lie over each whole text, a space put before it.

    A is a byte-level vocabulary (``byte_vocabulary``), B a sentencepiece model that puts a
    space before a text itself. Columns: ``id_col``; ``n_a`` and ``n_b``, the tokens;
    ``groups``, as ``a1,a2|b1;a3|b2,b3``: the ids between two places where tokens of both end,
    ``n_groups`` of them; ``n_links``, the pairs of an A and a B token that share bytes. A
    pair's count is how many links of all texts hold it: ``count_sum`` adds it up over the
    links, ``n_best`` counts the links whose pair is the most frequent of its B id, ties
    included.

    Tokens end where their decoded bytes do. Each task aligns the distinct words of a block of texts once.
    What leaves it for the count over all texts is a row per pair and block, so a pair in
    every text is no hot key. The counts then come back to the block, which is stored.

    A NULL or empty text, or one whose tokens' bytes aren't its own in either vocabulary, has
    no tokens: zeros and empty ``groups``. NULL ids and repeated rows are aligned like any
    other; no rows give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(piece_model, "rb") as file:
        files = spark.sparkContext.broadcast((read_definition(byte_vocabulary), file.read()))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))
    key = rows.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, kind = aligner(*files.value), count(TaskContext.get().partitionId() << 32), None
        keys, lines, size = [], [], 0

        def gathered() -> pa.RecordBatch:
            block = {"block": next(number), "id": keys} | _block(known, lines)
            return pa.RecordBatch.from_arrays([pa.array([block[f.name]], f.type) for f in kind], schema=kind)

        for batch in batches:
            kind = kind or pa.schema([
                ("block", pa.int64()), ("id", pa.list_(batch.schema.field(0).type)), ("words", pa.list_(pa.int32())),
                *((name, pa.binary()) for name in ("line", "counts", "sizes", "links", "groups")),
                ("pair", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())),
            ])
            for name, text in ((k.as_py(), t.as_py()) for k, t in zip(*batch.columns)):
                if len(known.number) > REMEMBERED and not lines:
                    known.forget()
                keys.append(name)
                lines.append(known.words(text) if text else np.empty(0, np.int64))
                size += len(text)
                if size >= block_chars:
                    yield gathered()
                    keys, lines, size = [], [], 0
        if keys:
            yield gathered()

    schema = (
        f"block bigint, id array<{key}>, words array<int>, line binary, counts binary, sizes binary, links binary, "
        "groups binary, pair array<bigint>, n array<bigint>"
    )
    held = stored(spark, rows.mapInArrow(blocks, schema), "aligned-blocks")
    met = held.select("block", F.posexplode(F.arrays_zip("pair", "n")).alias("at", "met")).select("block", "at", "met.*")
    totals = met.groupBy("pair").agg(F.sum("n").alias("total"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # as many rows as A has ids at most
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(of_b))
    told = met.select("block", "at", "pair").join(stored(spark, totals, "pair-counts"), "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("told")
    ).select("block", F.col("told.total").alias("total"), F.col("told.best").alias("best"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _summed({name: batch.column(name)[row] for name in batch.schema.names})

    wide = held.drop("block", "pair", "n").columns
    columns = f"id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    return (
        held.join(told, "block", "left")
        .select(*wide, "total", "best")
        .mapInArrow(documents, columns)
        .withColumnRenamed("id", id_col)
    )


def _summed(block: dict[str, pa.Scalar], at_once: int = 200) -> Iterator[pa.RecordBatch]:
    """The documents of a block, given the count of each of its pairs and whether that is the best of its B id."""
    line, counts, sizes, links = (_unpacked(block[c].as_py()) for c in ("line", "counts", "sizes", "links"))
    counts, groups = counts.reshape(-1, 3), zstandard.ZstdDecompressor().decompress(block["groups"].as_py()).decode().split("\n")
    value = np.zeros((len(sizes), 6), np.int64)
    value[:, :3], value[:, 3] = counts, sizes
    if len(links):
        told = np.stack([block[c].values.to_numpy(zero_copy_only=False).astype(np.int64)[links] for c in ("best", "total")], 1)
        ends = np.cumsum(sizes)
        value[:, 4:] = np.diff(np.concatenate([[[0, 0]], np.cumsum(told, 0)])[np.append(0, ends)], axis=0)
    words, keys = block["words"].values.to_numpy(), block["id"].values
    ends = np.cumsum(words)
    for at in range(0, len(words), at_once):
        sums, texts = [], []
        for low, high in zip((ends - words)[at : at + at_once].tolist(), ends[at : at + at_once].tolist()):
            own = line[low:high]
            sums.append(value[own].sum(0))
            texts.append("".join([groups[w] for w in own.tolist()])[:-1])
        yield pa.RecordBatch.from_arrays(
            [keys[at : at + at_once], *(pa.array(c) for c in np.stack(sums, 1)), pa.array(texts, pa.string())],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
        )
