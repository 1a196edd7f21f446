"""Fixity audit of web archives: hash trees over offset ranges, compared from the root down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import stored

#: Bytes of an archive under one lowest range, ranges under one range above, and levels of ranges.
RANGE_BYTES, FANOUT, LEVELS = 1 << 20, 32, 4


def _digest() -> Column:
    """Digest of a range's parts in order."""
    parts = F.sort_array(F.collect_list(F.struct("part", "digest")))
    return F.sha2(F.concat_ws(",", parts.cast("array<string>")), 256)


def write_tree(
    records: DataFrame, path: str, archive_col: str = "archive", offset_col: str = "offset", payload_col: str = "payload"
) -> None:
    """Hash every record of a replica and the ordered offset ranges above it.

    Writes one table per level below ``path``: ``level=0`` holds a digest per record,
    level 1 one per megabyte of an archive, each further level one per ``FANOUT`` ranges
    below, and the last one root per archive. A range holds at most the records that fit in
    its bytes, so no group grows with the archive. Each level is computed from the stored
    one below.

    NULL payloads count as empty, a NULL archive as ``''`` and a NULL offset as -1. Records
    repeated at an offset are counted, so a replica with an extra copy differs.
    """
    spark = records.sparkSession
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    records.select(
        F.coalesce(F.col(f"`{archive_col}`").cast("string"), F.lit("")).alias("archive"),
        F.coalesce(F.col(f"`{offset_col}`").cast("long"), F.lit(-1)).alias("node"),
        F.length(payload).alias("bytes"),
        F.sha2(payload, 256).alias("digest"),
    ).groupBy("archive", "node", "bytes", "digest").agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{path}/level=0")
    for level in range(1, LEVELS + 2):
        below = spark.read.parquet(f"{path}/level={level - 1}")
        width = RANGE_BYTES if level == 1 else FANOUT
        node = F.lit(0).cast("long") if level > LEVELS else F.floor(F.col("node") / width)
        digest = F.concat_ws(":", "digest", "copies") if level == 1 else F.col("digest")
        below.select("archive", node.alias("range"), F.col("node").alias("part"), digest.alias("digest")).groupBy(
            "archive", F.col("range").alias("node")
        ).agg(_digest().alias("digest")).write.parquet(f"{path}/level={level}")


def compare_trees(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Records that differ between two replicas whose trees were written by ``write_tree``.

    Compares the roots, then on each level only the ranges below a range that differs. These are
    stored, so that no level repeats the comparisons above it, and equal replicas end the search.
    Returns ``archive, offset, state, left_bytes, right_bytes, left_sha256, right_sha256``;
    ``state`` is ``missing`` (not in the right replica), ``extra`` (only there) or
    ``changed``. Equal replicas give no rows.
    """
    differ = None
    for level in range(LEVELS + 1, 0, -1):
        sides = []
        for path in (left, right):
            nodes = spark.read.parquet(f"{path}/level={level}")
            if differ is not None:
                above = F.lit(0).cast("long") if level == LEVELS else F.floor(F.col("node") / FANOUT)
                nodes = nodes.withColumn("range", above).join(differ, ["archive", "range"], "left_semi")
            sides.append(nodes.select("archive", "node", "digest"))
        a, b = sides
        differ = (
            a.withColumnRenamed("digest", "a").join(b.withColumnRenamed("digest", "b"), ["archive", "node"], "full")
            .where(~F.col("a").eqNullSafe(F.col("b")))
            .select("archive", F.col("node").alias("range"))
        )
        differ = stored(spark, differ, "differing-ranges")
        if differ.isEmpty():
            break
    at_fault = [
        spark.read.parquet(f"{path}/level=0").withColumn("range", F.floor(F.col("node") / RANGE_BYTES))
        .join(differ, ["archive", "range"], "left_semi").drop("range").withColumn(side, F.lit(True))
        for side, path in (("in_left", left), ("in_right", right))
    ]
    single = at_fault[0].join(at_fault[1], ["archive", "node", "bytes", "digest", "copies"], "full").where(
        F.col("in_left").isNull() | F.col("in_right").isNull()
    )
    of = lambda side, c: F.min(F.when(F.col(side), F.col(c)))
    return (
        single.groupBy("archive", F.col("node").alias("offset"))
        .agg(
            of("in_left", "bytes").alias("left_bytes"), of("in_right", "bytes").alias("right_bytes"),
            of("in_left", "digest").alias("left_sha256"), of("in_right", "digest").alias("right_sha256"),
        )
        .select(
            "archive", "offset",
            F.when(F.col("right_sha256").isNull(), "missing").when(F.col("left_sha256").isNull(), "extra")
            .otherwise("changed").alias("state"),
            "left_bytes", "right_bytes", "left_sha256", "right_sha256",
        )
    )
