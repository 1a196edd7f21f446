"""Ingest jobs: decode, route and reprice events; replay the message stream; backfill windows.

The stream jobs replay the ``ad_messages`` table (a capture of the broker) as a
file stream with ``availableNow``: every message available at the start is
processed, the queries stop, and the landed tables are read back. Tables and
checkpoints go to a new run folder below the shared checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from adpulse import schemas
from adpulse.operators import routing, windows
from adpulse.operators.marts import DAILY_COLUMNS
from adpulse.session import new_run_folder, use_utc
from adpulse.sources import tables
from adpulse.sources.messages import decode_messages, read_message_stream
from adpulse.sources.warehouse import create_tables, read_mart
from adpulse.streaming import ingest as streams
from adpulse.streaming.open_windows import open_windows


def decoded_messages(spark: SparkSession, base: str) -> DataFrame:
    """Broker messages decoded into flat ad-event rows (batch)."""
    use_utc(spark)
    return decode_messages(tables.ad_messages(spark, base))


def routed_events(spark: SparkSession, base: str) -> DataFrame:
    """Landed events re-encoded as the producer's keyed JSON messages."""
    use_utc(spark)
    return routing.route_events(tables.raw_ad_events(spark, base))


def repriced_events(spark: SparkSession, base: str) -> DataFrame:
    """Landed events with spend and ROAS recomputed by the producer's pricing rules."""
    use_utc(spark)
    return routing.price_events(tables.raw_ad_events(spark, base))


def hourly_metrics_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Sliding hourly campaign metrics recomputed over the whole landed table."""
    use_utc(spark)
    return windows.hourly_campaign_metrics(tables.raw_ad_events(spark, base))


def funnel_counts_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Hourly funnel stage counts recomputed over the whole landed table."""
    use_utc(spark)
    return windows.funnel_stage_counts(tables.raw_ad_events(spark, base))


def _replay(spark: SparkSession, base: str) -> DataFrame:
    return decode_messages(read_message_stream(spark, tables.table_path(base, "ad_messages")))


def _paths(spark: SparkSession, label: str) -> streams.IngestPaths:
    run = new_run_folder(spark, label)
    database = f"replay_{run.rpartition('-')[2]}"  # each run has a warehouse of its own
    return streams.IngestPaths(f"{run}/warehouse", f"{run}/checkpoints", database)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_stream_replay(spark: SparkSession, base: str) -> DataFrame:
    """Land every message through the raw ingest stream; return the landed table."""
    use_utc(spark)
    paths = _paths(spark, "raw-ingest")
    create_tables(spark, paths.warehouse, paths.database)
    _drain(
        streams.write_raw_stream(
            _replay(spark, base), paths.table("raw_ad_events"), paths.checkpoint("raw_ad_events"),
            available_now=True,
        )
    )
    schema = StructType([*schemas.RAW_SCHEMA.fields, StructField("ingest_date", DateType())])
    return read_mart(spark, paths.table("raw_ad_events"), schema).select(*schemas.DECODED_COLUMNS, "ingest_date")


def hourly_stream_replay(spark: SparkSession, base: str) -> DataFrame:
    """Sliding hourly metrics through the streaming query (closed windows only)."""
    use_utc(spark)
    streams.use_rocksdb_state(spark)  # each event opens twelve windows: too many for the heap
    paths = _paths(spark, "hourly-stream")
    agg = windows.hourly_campaign_metrics(_replay(spark, base))
    with streams.state_for_replay(spark, tables.table_path(base, "ad_messages")):
        query = streams.write_aggregate_stream(
            agg, paths.table("hourly_campaign_metrics"), paths.checkpoint("hourly_campaign_metrics"),
            available_now=True,
        )
    _drain(query)
    return read_mart(spark, paths.table("hourly_campaign_metrics"), schemas.HOURLY_METRICS).select(*windows.HOURLY_COLUMNS)


def funnel_stream_replay(spark: SparkSession, base: str) -> DataFrame:
    """Hourly funnel stage counts through the streaming query (closed windows only)."""
    use_utc(spark)
    paths = _paths(spark, "funnel-stream")
    agg = windows.funnel_stage_counts(_replay(spark, base))
    _drain(
        streams.write_aggregate_stream(
            agg, paths.table("funnel_stage_counts"), paths.checkpoint("funnel_stage_counts"),
            available_now=True,
        )
    )
    return read_mart(spark, paths.table("funnel_stage_counts"), schemas.STAGE_COUNTS).select(*windows.STAGE_COUNT_COLUMNS)


def hourly_dedup_stream_replay(spark: SparkSession, base: str) -> DataFrame:
    """Sliding hourly metrics counting each event once, through the streaming query."""
    use_utc(spark)
    streams.use_rocksdb_state(spark)
    paths = _paths(spark, "hourly-dedup-stream")
    agg = streams.hourly_metrics_deduplicated(_replay(spark, base))
    _drain(
        streams.write_aggregate_stream(
            agg, paths.table("hourly_metrics_dedup"), paths.checkpoint("hourly_metrics_dedup"),
            available_now=True,
        )
    )
    return read_mart(spark, paths.table("hourly_metrics_dedup"), schemas.HOURLY_METRICS).select(*windows.HOURLY_COLUMNS)


def open_window_metrics(spark: SparkSession, base: str, paths: streams.IngestPaths | None = None) -> DataFrame:
    """The deduplicated hourly metrics of windows that are still open, as far as they have got.

    Takes the stream over the newest messages to their end, then reads its state. With the
    ``paths`` of an earlier run the stream goes on from there; it emits the windows once they close.
    """
    use_utc(spark)
    streams.use_rocksdb_state(spark)
    paths = paths or _paths(spark, "open-windows")
    messages = read_message_stream(spark, tables.table_path(base, "recent_ad_messages"))
    checkpoint = paths.checkpoint("hourly_metrics_dedup")
    agg = streams.hourly_metrics_deduplicated(decode_messages(messages))
    _drain(streams.write_aggregate_stream(agg, paths.table("hourly_metrics_dedup"), checkpoint, available_now=True))
    return open_windows(spark, checkpoint)


def dead_letter_replay(spark: SparkSession, base: str, paths: streams.IngestPaths | None = None) -> DataFrame:
    """Messages that can't be decoded in full, with the reason, appended to a table by a stream.

    With the ``paths`` of an earlier run only new messages are judged; the whole table is returned.
    """
    use_utc(spark)
    paths = paths or _paths(spark, "dead-letters")
    messages = read_message_stream(spark, tables.table_path(base, "ad_messages"))
    target = paths.table("dead_letters")
    _drain(streams.write_dead_letters(messages, target, paths.checkpoint("dead_letters"), available_now=True))
    return read_mart(spark, target, StructType([*schemas.ENVELOPE_SCHEMA.fields, StructField("reason", StringType())]))


def ingest_fanout_replay(spark: SparkSession, base: str) -> DataFrame:
    """Run the three ingest queries from one source until all have drained it; report landed rows.

    A live ingest (``run_ingest`` with ``wait``) returns when any of them stops.
    """
    use_utc(spark)
    paths = _paths(spark, "ingest")
    queries = streams.run_ingest(
        spark, tables.table_path(base, "ad_messages"), paths, available_now=True, wait=False
    )
    for q in queries:
        _drain(q)
    parts = [
        read_mart(spark, paths.table(name), "platform string").agg(
            F.lit(name).alias("table_name"), F.lit(q.id).alias("query_id"), F.count(F.lit(1)).alias("rows")
        )
        for name, q in zip(["raw_ad_events", "hourly_campaign_metrics", "funnel_stage_counts"], queries)
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_to_marts(spark: SparkSession, base: str, paths: streams.IngestPaths | None = None) -> DataFrame:
    """From broker messages to the marts: land them, then run the nightly build on the landed table.

    Returns the daily mart, read by name. With the ``paths`` of an earlier run only new
    messages are landed before the marts are rebuilt.
    """
    from adpulse.plans.marts import build_marts

    use_utc(spark)
    paths = paths or _paths(spark, "ingest-to-marts")
    for query in streams.run_ingest(spark, tables.table_path(base, "ad_messages"), paths, available_now=True, wait=False):
        _drain(query)
    build_marts(spark, paths.warehouse, paths.warehouse, database=paths.database)
    return spark.table(f"{paths.database}_marts.campaign_performance_daily").select(*DAILY_COLUMNS, "built_at")
