"""Data-quality jobs over the landed table, the hourly backfill and the staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import message_contents, quality
from adpulse.plans.ingest import hourly_metrics_backfill
from adpulse.plans.marts import staged_events
from adpulse.session import use_utc
from adpulse.sources import tables
from adpulse.sources.messages import decode_messages


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_ad_events(spark, base)


def data_checks(spark: SparkSession, base: str) -> DataFrame:
    """The thirteen declared checks, one row each."""
    return quality.run_checks(
        {
            "raw_ad_events": _raw(spark, base),
            "hourly_campaign_metrics": hourly_metrics_backfill(spark, base),
            "stg_ad_events": staged_events(spark, base),
        }
    )


def null_required_fields(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_required_fields(_raw(spark, base))


def duplicate_event_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_event_ids(_raw(spark, base))


def unaccepted_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.unaccepted_values(_raw(spark, base))


def negative_spend_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.negative_spend_rows(_raw(spark, base))


def replayed_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.replayed_deliveries(_raw(spark, base))


def measure_sums_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Robust measure sums per topic and raw event type over every landed row."""
    return quality.measure_sums_by_type(_raw(spark, base))


def campaign_renames(spark: SparkSession, base: str) -> DataFrame:
    """Campaign ids landed under more than one name."""
    return quality.campaign_renames(_raw(spark, base))


def message_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """The JSON fields that producers send per topic, declared or not."""
    use_utc(spark)
    return message_contents.field_profile(tables.ad_messages(spark, base))


def event_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Events that were sent again with different content, and what changed."""
    use_utc(spark)
    return message_contents.event_corrections(decode_messages(tables.read_table(spark, base, "recent_ad_messages")))
