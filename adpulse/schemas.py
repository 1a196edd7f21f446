"""The one place where table schemas are declared.

Everything is nullable: the broker delivers whatever producers send, and the raw
table keeps it as landed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of an ad event as producers write them into the message JSON.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_format", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("spend_usd", T.DoubleType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("cpm", T.DoubleType()),
        T.StructField("cpc", T.DoubleType()),
        T.StructField("roas", T.DoubleType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
COUNT_MEASURES = ["impressions", "clicks", "conversions"]
MONEY_MEASURES = ["spend_usd", "revenue_usd", "cpm", "cpc", "roas"]

# A broker message as a stream source (Kafka, or a file replay of it) presents it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

BROKER_FIELDS = ["kafka_key", "kafka_timestamp", "topic", "partition", "offset"]

# Column order of a decoded message (decode_messages).
DECODED_COLUMNS = BROKER_FIELDS + EVENT_FIELDS + ["event_ts", "date_partition", "ingested_at"]

# The landed raw table: one row per delivery, as the ingest stream wrote it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("date_partition", T.DateType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_format", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("spend_usd", T.DoubleType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("cpm", T.DoubleType()),
        T.StructField("cpc", T.DoubleType()),
        T.StructField("roas", T.DoubleType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("budget_usd", T.DoubleType()),
    ]
)

# Log written by a streaming-query listener: one row per started, progress or
# terminated event of each ingest query.
PROGRESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("progress", T.StringType()),
        T.StructField("exception", T.StringType()),
    ]
)

# Periodic status samples of the ingest queries.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("spark_status", T.StringType()),
        T.StructField("kafka_lag", T.LongType()),
        T.StructField("events_per_second", T.DoubleType()),
        T.StructField("write_latency_ms", T.LongType()),
        T.StructField("last_batch_ts", T.TimestampType()),
    ]
)
STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]

# Grain of the daily performance mart and of the funnel mart.
DAILY_KEYS = ["event_date", "platform", "campaign_id", "campaign_name", "country", "device", "ad_format"]
FUNNEL_KEYS = ["event_date", "platform", "campaign_id", "campaign_name"]
# Grain of the sliding hourly metrics (no ad_format) and of the funnel stage counts.
HOURLY_KEYS = ["platform", "campaign_id", "campaign_name", "country", "device"]
STAGE_COUNT_KEYS = ["campaign_id", "platform", "event_type"]

# The windowed aggregates as the streams write them, and the marts as the nightly build does.
HOURLY_METRICS = """
    window_start timestamp, window_end timestamp, platform string, campaign_id string, campaign_name string,
    country string, device string, total_impressions bigint, total_clicks bigint, total_conversions bigint,
    total_spend_usd double, total_revenue_usd double, avg_cpm double, avg_cpc double, roas double, ctr double,
    cvr double, event_count bigint"""
STAGE_COUNTS = "window_start timestamp, campaign_id string, platform string, event_type string, event_count bigint"

# Producer vocabularies that the data checks accept.
EVENT_TYPES = ["impression", "click", "conversion"]
PLATFORMS = ["meta", "google", "tiktok", "snapchat", "pinterest"]
