"""Token ids on disk as compressed byte or bit planes, with a chunk index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adpulse.llm.common import text_of
from adpulse.llm.vocabulary import encode, read_definition


def to_planes(ids: np.ndarray, bits: bool = False) -> np.ndarray:
    """Ids (unsigned, 32 bits) as 4 byte planes, or 32 bit planes packed into bytes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return np.ascontiguousarray(octets.T)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: np.ndarray, n_ids: int) -> np.ndarray:
    """Inverse of ``to_planes``; the number of planes tells their kind."""
    if len(planes) == 32:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, bitorder="little")[:, :n_ids].T, axis=1, bitorder="little"
        ).T
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def write_token_planes(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = 65_536,
    bits: bool = False,
) -> None:
    """Encode every whole text and write the ids in ascending id order below ``path``.

    ``chunks`` has a row per chunk: whole documents with ``block_ids`` ids or a little
    more. A chunk's ids are cut into blocks of ``block_ids`` (the last may be shorter), each
    transposed into planes, each plane compressed with zstandard. The high planes of token
    ids are nearly constant, so they shrink to almost nothing. ``index`` has the place of
    every chunk in the whole sequence of ids.

    Documents are dealt out by ranges of their id, so chunks are in order within a range and
    ranges are in order; only each range's number of ids is added up across ranges.

    NULL text counts as empty (one end id); NULL ids come first; rows that repeat an id are
    all written, in an order fixed by their text. No rows give empty tables; other columns
    are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))
    rows = rows.select("id", "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        keys, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids, press = np.concatenate(parts), zstandard.ZstdCompressor(level=3)
            planes = [
                press.compress(plane.tobytes())
                for at in range(0, len(ids), block_ids)
                for plane in to_planes(ids[at : at + block_ids], bits)
            ]
            row = [[shard], [chunk], [first], [len(ids)], [planes], [keys], [[len(p) for p in parts]]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        names = ["shard", "chunk", "first", "n_ids", "planes", "id", "length"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()), None, pa.list_(pa.int64())]
        for batch in batches:
            types[5] = pa.list_(batch.schema.field(0).type)
            for key, ids in zip(batch.column(0).to_pylist(), encode(definition.value, batch.column(1).to_pylist(), end_id)):
                keys.append(key)
                parts.append(ids)
                size += len(ids)
                if size >= block_ids:
                    yield packed()
                    chunk, first, keys, parts, size = chunk + 1, first + size, [], [], 0
        if parts:
            yield packed()

    key = rows.schema["id"].dataType.simpleString()
    schema = (
        "shard int, chunk bigint, first bigint, n_ids bigint, planes array<binary>, "
        f"id array<{key}>, length array<bigint>"
    )
    rows.mapInArrow(chunks, schema).write.option("compression", "none").parquet(f"{path}/chunks")

    written = spark.read.schema(schema).parquet(f"{path}/chunks")
    ids = written.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row per range of ids
    before = ids.select("shard", F.expr("coalesce(sum(n) over (order by shard rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    written.select("shard", "chunk", "first", "n_ids", F.size("id").alias("n_docs")).join(before, "shard").select(
        "shard", "chunk", (F.col("before") + F.col("first")).alias("start"), "n_ids", "n_docs"
    ).write.parquet(f"{path}/index")


def read_token_planes(spark: SparkSession, path: str, block_ids: int = 65_536) -> DataFrame:
    """The documents written by ``write_token_planes``: ``id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers, the end id included.
    """
    stored = spark.read.parquet(f"{path}/chunks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, n_ids, planes, keys, lengths = (c[row] for c in batch.columns)
                n_ids, found = n_ids.as_py(), []
                blocks = -(-n_ids // block_ids)
                width = len(planes) // blocks
                for k in range(blocks):
                    plane = [
                        np.frombuffer(press.decompress(planes[k * width + i].as_py()), np.uint8) for i in range(width)
                    ]
                    found.append(from_planes(np.stack(plane), min(block_ids, n_ids - k * block_ids)))
                ends = np.cumsum(lengths.values.to_numpy(zero_copy_only=False))
                raw = pa.py_buffer(np.concatenate(found).tobytes())
                at = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                starts = first.as_py() + np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard.as_py()] * len(ends), pa.int32()),
                        keys.values,
                        pa.array(starts, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, at, raw]),
                    ],
                    ["shard", "id", "place", "ids"],
                )

    key = stored.schema["id"].dataType.elementType
    schema = StructType.fromDDL("shard int, id int, place bigint, ids binary")
    schema = StructType([StructField(f.name, key if f.name == "id" else f.dataType) for f in schema])
    first = spark.read.parquet(f"{path}/index").groupBy("shard").agg(F.min("start").alias("before"))
    return (
        stored.select("shard", "first", "n_ids", "planes", "id", "length")
        .mapInArrow(documents, schema)
        .join(first, "shard")
        .select("id", (F.col("before") + F.col("place")).alias("start"), "ids")
    )
