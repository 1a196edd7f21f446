"""Readers for the landed tables.

Each table is a Parquet dataset (a file or a folder of files) named
``<base>/<name>.parquet``. The ad tables are read with their declared schema,
so no footer has to be sampled for schema inference and the scan prunes columns
to what the plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse import schemas
from adpulse.session import path_exists

_DECLARED = {
    "raw_ad_events": schemas.RAW_SCHEMA,
    "ad_messages": schemas.ENVELOPE_SCHEMA,
    "recent_ad_messages": schemas.ENVELOPE_SCHEMA,
    "live_ad_events": schemas.RAW_SCHEMA,
    "live_hourly_metrics": schemas.HOURLY_METRICS,
    "campaigns": schemas.CAMPAIGNS_SCHEMA,
    "query_progress": schemas.PROGRESS_LOG_SCHEMA,
    "stream_status": schemas.STATUS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a landed table by name below ``base``: ``<name>.parquet``, or the folder ``<name>`` an ingest writes."""
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(base, name)
    return reader.parquet(path if path_exists(spark, path) else path.removesuffix(".parquet"))


def raw_ad_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_ad_events")


def ad_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_messages")


def campaigns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaigns")


def query_progress(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "query_progress")


def stream_status(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stream_status")
