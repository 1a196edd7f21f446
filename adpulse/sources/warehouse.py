"""Warehouse layout: table creation, mart materialization and partition replacement.

Tables are Parquet folders below a warehouse root. The raw table is partitioned
by ingest date, stream aggregates by window date and marts by event date; rows
of a mart are sorted by (date, platform, campaign) inside each partition so
readers filtering on platform or campaign skip row groups.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse import schemas
from adpulse.session import path_exists

MART_START = "campaign_performance_daily_start"


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _table(spark: SparkSession, name: str, columns: str, partition_by: str, location: str) -> None:
    """Name a Parquet folder in the catalog; an existing name must already mean that folder."""
    if spark.catalog.tableExists(name):
        known = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        if known.removeprefix("file:").rstrip("/") != location.removeprefix("file:").replace("//", "/").rstrip("/"):
            raise ValueError(f"{name} is the table at {known}; name another database for {location}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({partition_by}) LOCATION '{location}'")


def create_tables(spark: SparkSession, warehouse: str, database: str = "ad_spend") -> None:
    """Idempotently create ``<database>_raw`` with the three landed tables, and ``<database>_marts``.

    Two warehouses in one catalog need two databases.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_raw")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_marts")
    raw = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW_SCHEMA.fields)
    for name, columns, day in (
        ("raw_ad_events", raw, "ingest_date"),
        ("hourly_campaign_metrics", schemas.HOURLY_METRICS, "window_date"),
        ("funnel_stage_counts", schemas.STAGE_COUNTS, "window_date"),
    ):
        _table(spark, f"{database}_raw.{name}", f"{columns}, {day} date", day, table_location(warehouse, name))


def name_mart(spark: SparkSession, mart: DataFrame, path: str, name: str, database: str = "ad_spend") -> None:
    """Make a stored mart readable as ``<database>_marts.<name>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_marts")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mart.schema.fields)
    _table(spark, f"{database}_marts.{name}", columns, "event_date", path)
    spark.catalog.recoverPartitions(f"{database}_marts.{name}")
    spark.catalog.refreshTable(f"{database}_marts.{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy result (the staged events) as a view readable by name."""
    df.createOrReplaceTempView(name)
    return df


def materialize_mart(
    df: DataFrame,
    path: str,
    partition_by: str = "event_date",
    cluster_by: tuple[str, ...] = ("platform", "campaign_id"),
    dynamic: bool = False,
) -> DataFrame:
    """Write a mart stamped with its build time, one folder per date; returns it as stored.

    ``dynamic=False`` rebuilds the whole mart; ``dynamic=True`` replaces only the
    date partitions present in ``df`` and leaves the others as they are.
    """
    stamped = df if "built_at" in df.columns else df.withColumn("built_at", F.current_timestamp())
    # Each date goes to one writer, or to several of even size if it is large, so the number
    # of files follows the data.
    ordered = stamped.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *cluster_by)
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return read_mart(df.sparkSession, path, stamped.schema)


def note_mart_start(spark: SparkSession, warehouse: str, first: dt.date) -> None:
    """Record the first date that the daily mart in ``warehouse`` covers, with events or without."""
    spark.createDataFrame([(first,)], "first_date date").coalesce(1).write.mode("overwrite").parquet(table_location(warehouse, MART_START))


def mart_start(spark: SparkSession, warehouse: str) -> dt.date | None:
    """The first date that the daily mart in ``warehouse`` covers; None if that isn't recorded."""
    path = table_location(warehouse, MART_START)
    return spark.read.parquet(path).first()["first_date"] if path_exists(spark, path) else None


def clear_partitions(spark: SparkSession, path: str, values: list, partition_by: str = "event_date") -> None:
    """Overwrite the given partitions of a stored mart with no rows.

    A date whose rows all moved elsewhere has nothing left to write, so dynamic
    overwrite would keep its old rows; a static-partition overwrite from an empty
    query replaces them with nothing. A temporary catalog entry over the folder
    carries the statement and is dropped afterwards (the data stays).
    """
    if not values:
        return
    schema = spark.read.parquet(path).schema
    empty = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != partition_by
    )
    table = f"adpulse_partitions_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    try:
        for value in values:
            part = "NULL" if value is None else f"DATE '{value}'"
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_by}` = {part}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def replace_dates(fresh: DataFrame, path: str, dates: DataFrame) -> None:
    """Replace a stored mart's rows of ``dates`` by the stored table ``fresh``; a date without rows there is emptied."""
    materialize_mart(fresh, path, dynamic=True)
    held = fresh.select(F.col("event_date").alias("held")).distinct()
    emptied = dates.join(held, F.col("event_date").eqNullSafe(F.col("held")), "left_anti").collect()  # bounded by the calendar
    clear_partitions(fresh.sparkSession, path, [r["event_date"] for r in emptied])


def read_mart(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Scan a stored table; with its declared schema, one without rows yet reads as empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
