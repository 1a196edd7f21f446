"""Near-duplicates by SimHash: all fingerprints within a few bits, found by exact tiled comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored, text_of
from adpulse.llm.components import connected_components

#: Fingerprints in a tile at most, on average; two tiles are compared in one numpy operation per block.
TILE = 2048


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    shingles = map(b" ".join, zip(*parts))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fp`` (the fingerprint as a signed long) of every row's whole text."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def _cell(fp: Column, parts: int, radius: int) -> Column:
    """The population counts of the fingerprint's ``parts`` equal parts, as digits of one number."""
    width = 64 // parts
    base = width + 2 * radius + 1  # a count moved beyond its range by the radius names no cell
    mask = F.lit((1 << width) - 1) if parts > 1 else F.lit(-1)
    digits = [F.bit_count(F.shiftrightunsigned(fp, width * i).bitwiseAND(mask)).cast("long") * base**i for i in range(parts)]
    return sum(digits[1:], digits[0])


def _steps(parts: int, radius: int) -> list[int]:
    """What to add to a cell to get itself and every later cell whose counts differ by ``radius`` at most."""
    base = 64 // parts + 2 * radius + 1
    moves = range(-radius, radius + 1)
    near: list[tuple[int, int]] = [(0, 0)]  # (sum so far, difference used up)
    for i in range(parts):
        near = [(s + d * base**i, used + abs(d)) for (s, used), d in product(near, moves) if used + abs(d) <= radius]
    return sorted(s for s, _ in near if s >= 0)


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles and the least one that each reaches within the two."""
    rows, columns = [], []
    bits_a, bits_b = a.view(np.uint64), b.view(np.uint64)  # of a signed number numpy counts the bits of its amount
    for at in range(0, len(a), 256):
        i, j = np.nonzero(np.bitwise_count(bits_a[at : at + 256, None] ^ bits_b[None, :]) <= radius)
        rows.append(i + at)
        columns.append(j)
    i, j = np.concatenate(rows), np.concatenate(columns)
    to_a, to_b = a.copy(), b.copy()
    while True:
        least = np.minimum(to_a[i], to_b[j])
        if (least == to_a[i]).all() and (least == to_b[j]).all():
            return np.concatenate([a, b]), np.concatenate([to_a, to_b])
        np.minimum.at(to_a, i, least)
        np.minimum.at(to_b, j, least)


def link_fingerprints(distinct: DataFrame, radius: int = 2, parts: int = 4) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints ``fp`` within ``radius`` bits.

    Fingerprints with the same population counts in each of their ``parts`` parts form a
    cell; a cell is cut into tiles. A pair of tiles is compared (exclusive or, then bit
    counts) unless the counts of its cells differ by more than the radius, which no pair
    within the radius can. More parts skip more pairs but move each tile more often: 4 suit
    up to some hundred million fingerprints, 8 more. The result is the same for each.

    Of each pair of tiles come the links to the least fingerprint reached, at most one per
    fingerprint, not all pairs.
    """
    spark = distinct.sparkSession
    cells = distinct.select("fp", _cell(F.col("fp"), parts, radius).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    sizes = stored(spark, sizes, "tile-sizes")
    tile = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    tiles = cells.join(sizes, "cell").groupBy("cell", tile.alias("tile")).agg(F.collect_list("fp").alias("fps"))
    tiles = stored(spark, tiles, "tiles")
    step = F.explode(F.array(*[F.lit(s).cast("long") for s in _steps(parts, radius)]))
    pairs = (
        sizes.select("cell", "tiles", step.alias("step"))
        .select(F.col("cell").alias("cell_a"), "tiles", (F.col("cell") + F.col("step")).alias("cell_b"))
        .join(sizes.select(F.col("cell").alias("cell_b"), F.col("tiles").alias("tiles_b")), "cell_b")
        .select("cell_a", "cell_b", "tiles_b", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile_a"))
        .select("cell_a", "cell_b", "tile_a", F.explode(F.sequence(F.lit(0), F.col("tiles_b") - 1)).alias("tile_b"))
        .where("cell_a < cell_b or tile_a <= tile_b")
    )
    side = lambda s: tiles.select(F.col("cell").alias(f"cell_{s}"), F.col("tile").alias(f"tile_{s}"), F.col("fps").alias(s))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*batch.columns):
                node, root = _near(a.values.to_numpy(), b.values.to_numpy(), radius)
                linked = node != root
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(root[linked])], ["a", "b"])

    return (
        pairs.join(side("a"), ["cell_a", "tile_a"]).join(side("b"), ["cell_b", "tile_b"])
        .select("a", "b").mapInArrow(compare, "a bigint, b bigint")
    )


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2, parts: int = 4
) -> DataFrame:
    """One row per input row: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is the SimHash of the text's word shingles in hexadecimal.
    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``radius`` bits, the row's own id included. Rows with the same fingerprint are one node
    from the start, however many they are.

    NULL and empty texts have fingerprint zero and link like any other. NULL ids take part,
    but name a component only if it has no other id. Repeated rows are reported each; no rows
    give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    found = stored(spark, fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(spark, found.groupBy("fp").agg(F.min("id").alias("id")), "fingerprint-nodes")
    roots = connected_components(link_fingerprints(nodes.select("fp"), radius, parts))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "id", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.select("fp", "root").join(least, "root").select("fp", "component_id")
    return found.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
