"""Marts published together: each build is stored beside the others, and one small file says which one is read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import path_exists

#: The table of published builds; the newest row is the build that readers see.
LOG = "published_builds"


def store_build(root: str, tables: dict[str, DataFrame]) -> str:
    """Write the tables of one build below ``root``, unseen by readers; returns the build's name."""
    build = f"b{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        stamped = df.withColumn("built_at", F.current_timestamp())
        ordered = stamped.hint("rebalance", "event_date").sortWithinPartitions("event_date", "platform", "campaign_id")
        ordered.write.parquet(f"{root}/{name}/build={build}")
    return build


def repeated_keys(table: DataFrame, keys: list[str]) -> int:
    """Key values found on more than one row, NULL equal to NULL."""
    return table.groupBy(*keys).count().where("count > 1").count()


def publish_build(spark: SparkSession, root: str, build: str, names: list[str], database: str) -> None:
    """Switch all readers to a stored build at once, by adding its one row to the log of builds.

    The tables are readable as ``<database>.<name>``. These views look the build up in the log, so
    they never change, and both of a pair of marts come from one build. Older builds stay
    stored until they are archived.
    """
    row = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT * EXCEPT (build) FROM parquet.`{root}/{name}` "
            f"WHERE build = (SELECT max_by(build, published_at) FROM parquet.`{root}/{LOG}`)"
        )


def read_published(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables of the build that is published now; all of one build, whatever is published meanwhile.

    Empty if nothing has been published yet.
    """
    if not path_exists(spark, f"{root}/{LOG}"):
        return {}
    build = spark.read.parquet(f"{root}/{LOG}").agg(F.max_by("build", "published_at")).first()[0]
    return {name: spark.read.parquet(f"{root}/{name}/build={build}") for name in names}
