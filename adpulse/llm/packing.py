"""Packing documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import text_of
from adpulse.llm.vocabulary import encode, read_definition


def attention_cost(length: float, longest: int) -> float:
    """Estimated cost of a piece: linear in its tokens, plus their attention to each other."""
    return length + length * length / longest


def balance(pieces: list[tuple[int, int, int]], n_sequences: int, longest: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign pieces (document, start, length) to sequences; yields (.., sequence, offset).

    In descending length, each piece goes to the cheapest sequence with room for it. One
    that fits nowhere is cut: the roomiest sequence takes what it can.
    """
    room = np.full(n_sequences, longest)
    cost = np.zeros(n_sequences)
    whole = [(doc, at, min(longest, start + size - at)) for doc, start, size in pieces for at in range(start, start + size, longest)]
    for doc, start, size in sorted(whole, key=lambda p: -p[2]):
        while size:
            fits = room >= size
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(size, int(room[to]))
            yield doc, start, part, to, longest - int(room[to])
            room[to] -= part
            cost[to] += attention_cost(part, longest)
            start, size = start + part, size - part


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1024,
    window: int = 256,
) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``longest`` tokens.

    Each task packs the rows it reads, ``window`` sequences at a time, without a shuffle. A
    window takes exactly the tokens that fill it; the rest of its last document goes on into
    the next window. So all sequences are full but those of a task's last window, which
    together lack less than one sequence.

    One row per piece: ``id_col, start`` (tokens of its document before it), ``length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id,
    offset``. NULL text counts as empty (one end id); NULL ids and repeated rows are packed
    like any other; no rows give no rows; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        held: list[tuple[object, int, np.ndarray]] = []  # id, tokens already packed, all ids
        kind, waiting, full = None, 0, window * longest

        def packed(total: int) -> pa.RecordBatch:
            nonlocal held, sequence, waiting
            pieces, rest, left = [], [], total
            for k, (key, start, ids) in enumerate(held):
                take = min(left, len(ids) - start)
                if take:
                    pieces.append((k, start, take))
                if start + take < len(ids):
                    rest.append((key, start + take, ids))
                left -= take
            count = -(-total // longest)
            found = sorted(balance(pieces, count, longest), key=lambda p: p[3:])
            columns = [
                pa.array([held[p[0]][0] for p in found], kind),
                *[pa.array([p[i] for p in found], pa.int64()) for i in (1, 2)],
                pa.array([held[p[0]][2][p[1] : p[1] + p[2]].tobytes() for p in found], pa.binary()),
                pa.array([len(held[p[0]][2]) for p in found], pa.int64()),
                pa.array([sequence + p[3] for p in found], pa.int64()),
                pa.array([p[4] for p in found], pa.int64()),
            ]
            held, sequence, waiting = rest, sequence + count, waiting - total
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part.column(0).to_pylist(), encode(definition.value, part.column(1).to_pylist(), end_id)):
                    held.append((key, 0, ids))
                    waiting += len(ids)
                    while waiting >= full:
                        yield packed(full)
        if waiting:
            yield packed(waiting)

    key = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(
        pack, f"id {key}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return packed.select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
