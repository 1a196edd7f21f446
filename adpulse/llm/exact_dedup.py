"""Exact deduplication: group by a 128-bit hash of the content, and compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import SPACE, stored, text_of


def _group(rows: DataFrame, *keys: str) -> DataFrame:
    """Size of each group, the id that stays, and the number of different texts that the group holds."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(F.col("id").isNull(), -F.col("chars"), F.col("id").alias("id")))["id"].alias("keep_id"),
        F.size(F.collect_set("body")).alias("texts"),
    )


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are copies when they are equal without their white space. Of each group
    stays the row with the most characters in its original text, then the smallest
    id.

    Grouping by ``content_hash`` compares the bytes of a group's texts: copies merge within a task,
    so a text crosses the shuffle about once, however many copies it has. Where texts of one hash
    differ, their groups are made again by the texts themselves. The groups are stored before
    their members are joined to them: Spark can then split a hot group's members over
    tasks, which it can't while the join shares its shuffle with the grouping.

    NULL text counts as empty, and all empty texts are copies. A NULL id loses to any
    other id. Rows that repeat an id count in ``group_size``; all of them are marked
    kept if theirs is the id that stays. No rows give no rows; other columns are ignored.
    """
    text = text_of(text_col)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.length(text).alias("chars"),
        F.regexp_replace(text, f"[{SPACE}]+", "").alias("body"),
    ).withColumn("hash", content_hash(F.col("body")))
    groups = stored(docs.sparkSession, _group(rows, "hash"), "copy-groups")
    rows = rows.withColumn("sha", F.sha2("body", 256))
    members = rows.select("id", "hash", "sha").join(groups.where("texts = 1"), "hash")
    collided = groups.where("texts > 1").select("hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "hash", "left_semi")
        members = members.unionByName(apart.drop("chars").join(_group(apart, "hash", "body"), ["hash", "body"]).drop("body"))
    return members.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
