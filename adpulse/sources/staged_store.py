"""The stored staged events: the latest delivery of every event id, in buckets, merged with what lands anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.staging import LATEST, filter_valid_events, stage_latest
from adpulse.session import new_run_folder

#: Buckets of the stored table; about its size divided by 512 MB. A store keeps the number it began with.
BUCKETS = 64
NAME = "stg_ad_events"


def _latest(raw: DataFrame) -> DataFrame:
    """``event_id`` and, as ``sent``, all else of its latest valid delivery."""
    return filter_valid_events(raw).groupBy("event_id").agg(F.max(F.struct(*LATEST)).alias("sent"))


def _publish(rows: DataFrame, location: str, database: str, buckets: int) -> None:
    """Store a version of the table and switch its name to it; until then readers see the one before."""
    spark = rows.sparkSession
    version = f"{database}.{NAME}_{uuid.uuid4().hex[:12]}"
    path = f"{location.rstrip('/')}/{version.rpartition('.')[2]}"
    rows.write.format("parquet").bucketBy(buckets, "event_id").sortBy("event_id").option("path", path).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{NAME} AS SELECT * FROM {version}")


def create_store(raw: DataFrame, location: str, database: str, buckets: int = BUCKETS) -> None:
    """Store the staged events of ``raw`` as ``<database>.stg_ad_events``, with files below ``location``."""
    raw.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    _publish(_latest(raw), location, database, buckets)


def read_store(spark: SparkSession, database: str) -> DataFrame:
    """The stored staged events, equal to ``stage_events`` over all deliveries merged so far."""
    return stage_latest(spark.table(f"{database}.{NAME}").select("event_id", "sent.*"))


def _replaced(stored: DataFrame, changes: DataFrame, buckets: int) -> DataFrame:
    """The stored rows with the changed ones in their place; dealt to as many tasks as buckets, the former stay put."""
    now = changes.select("event_id", F.col("sent").alias("now")).repartition(buckets, "event_id")
    return stored.join(now, "event_id", "full").select("event_id", F.coalesce("now", "sent").alias("sent"))


def merge_deliveries(raw: DataFrame, location: str, database: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge newly landed deliveries into the store; returns the events they added or replaced.

    Columns: those of the staged events as they stand now, ``change`` (``inserted`` or
    ``updated``) and ``previous_event_date``.

    Only the new deliveries are shuffled, to the buckets of the stored rows. The latest
    delivery of an event wins wherever it is merged, so deliveries can be merged in parts, in
    any order and again. The merged table is a new version beside the current one; a job that
    stops midway leaves that as it is.
    """
    spark = raw.sparkSession
    stored = spark.table(f"{database}.{NAME}")
    before = stored.withColumnRenamed("sent", "before")
    path = new_run_folder(spark, "staged-changes")
    _latest(raw).repartition(buckets, "event_id").join(before, "event_id", "left").select(
        "event_id", F.greatest("sent", "before").alias("sent"), "before"
    ).write.parquet(path)
    changes = spark.read.schema(before.select("event_id", F.col("before").alias("sent"), "before").schema).parquet(path)

    _publish(_replaced(stored, changes, buckets), location, database, buckets)

    new = stage_latest(changes.select("event_id", "sent.*", F.col("before").alias("_before")), "_before")
    was = stage_latest(changes.where("before is not null").select("event_id", "before.*"))
    was = was.select("event_id", F.col("event_date").alias("previous_event_date"))
    return new.join(was, "event_id", "left").select(
        *[c for c in new.columns if c != "_before"],
        F.when(F.col("_before").isNull(), "inserted").otherwise("updated").alias("change"),
        "previous_event_date",
    )
