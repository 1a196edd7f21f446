"""Stream-health jobs over the listener's progress log and the status samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import landing, monitoring
from adpulse.plans import settings as S
from adpulse.session import new_run_folder, path_exists, use_utc
from adpulse.sources import tables


def batch_status(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.batch_status(tables.query_progress(spark, base))


def run_history(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.query_run_history(tables.query_progress(spark, base))


def classified_samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.classify_health(tables.stream_status(spark, base))


def current_health(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.current_health(tables.stream_status(spark, base))


def latest_samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.latest_samples(tables.stream_status(spark, base), S.STATUS_SAMPLES)


def status_summary(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.pipeline_summary(tables.stream_status(spark, base), S.STATUS_SAMPLES)


def ingest_latency(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return monitoring.ingest_latency(tables.raw_ad_events(spark, base))


def rolling_ingest_latency(spark: SparkSession, base: str, summaries: str | None = None, days: int = 7) -> DataFrame:
    """Ingest latency per topic over the week up to each ingest date, from stored hourly summaries.

    With the ``summaries`` folder of an earlier run only rows landed since are read and
    summarised; a micro-batch lands whole and with one ingest time.
    """
    use_utc(spark)
    path = summaries or f"{new_run_folder(spark, 'latency')}/summaries"
    raw = tables.raw_ad_events(spark, base)
    if path_exists(spark, path):
        last = spark.read.parquet(path).agg({"last_ingested_at": "max"}).first()[0]
        raw = raw if last is None else raw.where(raw["ingested_at"] > last)
    monitoring.latency_summaries(raw).write.mode("append").parquet(path)
    return monitoring.rolling_latency(spark.read.parquet(path), days)


def lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: shares of deliveries later than 10 min, 15 min, 1 h and 1 day, and the largest delay."""
    use_utc(spark)
    return monitoring.lateness_profile(tables.raw_ad_events(spark, base))


def missing_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Runs of broker offsets that never landed, to read them again before the broker expires them."""
    use_utc(spark)
    return landing.missing_offsets(tables.read_table(spark, base, "live_ad_events"))


def stream_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per window, what the streamed hourly metrics miss of the events landed from the same messages."""
    use_utc(spark)
    live = tables.read_table(spark, base, "live_hourly_metrics")
    return landing.stream_drift(live, tables.read_table(spark, base, "live_ad_events"))
