"""Health of the ingest streams: progress-log parsing, run history, status samples, latency.

The progress log is what a ``StreamingQueryListener`` writes (see
``adpulse.streaming.listener``): one row per started, progress or terminated
event, with the progress JSON Spark reports for each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse import schemas

_OFFSETS = T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))

# The parts of Spark's StreamingQueryProgress JSON the status reports read.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField(
            "durationMs",
            T.StructType(
                [
                    T.StructField("addBatch", T.LongType()),
                    T.StructField("getBatch", T.LongType()),
                    T.StructField("latestOffset", T.LongType()),
                    T.StructField("queryPlanning", T.LongType()),
                    T.StructField("triggerExecution", T.LongType()),
                    T.StructField("walCommit", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "sources",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("description", T.StringType()),
                        T.StructField("startOffset", _OFFSETS),
                        T.StructField("endOffset", _OFFSETS),
                        T.StructField("latestOffset", _OFFSETS),
                        T.StructField("numInputRows", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("eventTime", T.StructType([T.StructField("watermark", T.StringType())])),
    ]
)

BATCH_STATUS_COLUMNS = [
    "query_name", "query_id", "run_id", "batch_id", "batch_ts", "num_input_rows",
    "input_rows_per_second", "processed_rows_per_second", "trigger_ms", "add_batch_ms",
    "kafka_lag", "watermark",
]


def _iso_instant(text: Column) -> Column:
    return F.try_to_timestamp(text)


def _source_lag(s: Column) -> Column:
    """Sum over topics and partitions of latest - end offset; NULL without latest offsets."""
    def per_topic(acc, t):
        return acc + F.aggregate(
            F.map_entries(t["value"]),
            F.lit(0).cast("bigint"),
            lambda a, p: a + (p["value"] - s["endOffset"][t["key"]][p["key"]]),
        )

    return F.when(
        s["latestOffset"].isNotNull(),
        F.aggregate(F.map_entries(s["latestOffset"]), F.lit(0).cast("bigint"), per_topic),
    )


def batch_status(progress_log: DataFrame) -> DataFrame:
    """One row per (query id, run id, batch id) from the progress events of the log.

    Rows whose JSON does not parse are skipped; repeated log rows collapse to the
    first one logged. Broker lag is NULL when any source lacks its latest offsets.
    """
    parsed = progress_log.where(F.col("event_kind") == "progress").select(
        "logged_at", "query_name", "query_id", "run_id", "batch_id",
        F.from_json("progress", PROGRESS_SCHEMA).alias("p"),
        F.col("progress"),
    ).where(F.json_object_keys("progress").isNotNull())
    first = Window.partitionBy("query_id", "run_id", "batch_id").orderBy("logged_at", "progress")
    lags = F.transform(F.col("p.sources"), _source_lag)
    lag = F.when(
        ~F.exists(lags, lambda x: x.isNull()),
        F.aggregate(lags, F.lit(0).cast("bigint"), lambda a, x: a + x),
    )
    return (
        parsed.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select(
            "query_name", "query_id", "run_id", "batch_id",
            _iso_instant(F.col("p.timestamp")).alias("batch_ts"),
            F.col("p.numInputRows").alias("num_input_rows"),
            F.col("p.inputRowsPerSecond").alias("input_rows_per_second"),
            F.col("p.processedRowsPerSecond").alias("processed_rows_per_second"),
            F.col("p.durationMs.triggerExecution").alias("trigger_ms"),
            F.col("p.durationMs.addBatch").alias("add_batch_ms"),
            lag.alias("kafka_lag"),
            _iso_instant(F.col("p.eventTime.watermark")).alias("watermark"),
        )
    )


def query_run_history(progress_log: DataFrame) -> DataFrame:
    """One row per run of each streaming query: start, end, final state, batch range, first error line."""
    kind = F.col("event_kind")
    error_line = F.split(F.col("exception"), "\n", 2).getItem(0)
    runs = progress_log.groupBy("query_id", "run_id").agg(
        F.min("query_name").alias("query_name"),
        F.min(F.when(kind == "started", F.col("logged_at"))).alias("started_at"),
        F.min(F.when(kind == "terminated", F.col("logged_at"))).alias("ended_at"),
        F.count_if(kind == "terminated").alias("_terminations"),
        F.count_if((kind == "terminated") & F.col("exception").isNotNull()).alias("_errors"),
        F.count_distinct(F.when(kind == "progress", F.col("batch_id"))).alias("batches"),
        F.min(F.when(kind == "progress", F.col("batch_id"))).alias("first_batch_id"),
        F.max(F.when(kind == "progress", F.col("batch_id"))).alias("last_batch_id"),
        F.min(
            F.when((kind == "terminated") & F.col("exception").isNotNull(), F.struct("logged_at", error_line.alias("line")))
        ).alias("_first_error"),
    )
    state = (
        F.when(F.col("_terminations") == 0, F.lit("running"))
        .when(F.col("_errors") > 0, F.lit("error"))
        .otherwise(F.lit("stopped"))
    )
    return runs.select(
        "query_id", "run_id", "query_name", "started_at", "ended_at",
        state.alias("state"), "batches", "first_batch_id", "last_batch_id",
        F.col("_first_error.line").alias("error_line"),
    )


def classify_health(samples: DataFrame) -> DataFrame:
    """Adds ``healthy`` (status exactly 'running' and lag < 500), ``lag_warning`` (lag > 200)
    and ``rate_band`` (green > 25/s, amber > 15/s, else red). NULLs follow SQL logic."""
    eps = F.col("events_per_second")
    band = (
        F.when(eps.isNull(), F.lit(None).cast("string"))
        .when(eps > 25, F.lit("green"))
        .when(eps > 15, F.lit("amber"))
        .otherwise(F.lit("red"))
    )
    return samples.select(
        *schemas.STATUS_COLUMNS,
        ((F.col("spark_status") == "running") & (F.col("kafka_lag") < 500)).alias("healthy"),
        (F.col("kafka_lag") > 200).alias("lag_warning"),
        band.alias("rate_band"),
    )


def newest_first() -> list[Column]:
    """Newest sample first; ties by last batch time, then write latency, descending."""
    return [F.col(c).desc_nulls_last() for c in ("sampled_at", "last_batch_ts", "write_latency_ms")]


def latest_samples(samples: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest samples of each streaming query, with position 1 = newest.

    ``row_number() <= n`` is planned with a partial limit before the shuffle, so a
    query with a long history ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy("query_name").orderBy(*newest_first())
    return (
        samples.select(*schemas.STATUS_COLUMNS)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
    )


def current_health(samples: DataFrame) -> DataFrame:
    """The newest sample of each streaming query with its health classification."""
    return classify_health(latest_samples(samples, 1).drop("position"))


def pipeline_summary(samples: DataFrame, n: int = 30) -> DataFrame:
    """Per query over its ``n`` newest samples: mean rate and write latency (rounded),
    maximum lag and events per hour from the rounded rate. NULL values count as 0."""
    latest = latest_samples(samples, n)
    eps = F.round(F.avg(F.coalesce(F.col("events_per_second").try_cast("decimal(20,6)"), F.lit(0))), 0)
    latency = F.round(F.avg(F.coalesce(F.col("write_latency_ms").cast("decimal(20,0)"), F.lit(0))), 0)
    return latest.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("samples"),
        eps.cast("bigint").alias("avg_events_per_second"),
        latency.cast("bigint").alias("avg_write_latency_ms"),
        F.max(F.coalesce(F.col("kafka_lag"), F.lit(0))).cast("bigint").alias("max_kafka_lag"),
        (eps.cast("bigint") * 3600).alias("events_per_hour"),
    )


def ingest_latency(raw: DataFrame, grain: str = "hour", accuracy: int = 1_000) -> DataFrame:
    """Per topic and ingest hour (or ``grain``): count, mean, median, p95 and max of
    ``ingested_at - event_ts`` in seconds.

    Percentiles come from Spark's mergeable quantile sketch (bounded memory per
    group, partial aggregation before the shuffle); with ``accuracy`` 1,000 the
    returned value's rank is within 0.1% of the group's rows of the exact one. The mean comes from
    the exact integer sum of microseconds.
    """
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    seconds = micros / F.lit(1_000_000.0)
    timed = raw.where(F.col("event_ts").isNotNull()).select(
        "topic",
        F.date_trunc(grain, "ingested_at").alias(f"ingest_{grain}"),
        micros.alias("_us"),
        seconds.alias("_s"),
    )
    return timed.groupBy("topic", f"ingest_{grain}").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_us").cast("double") / F.count(F.lit(1)) / F.lit(1_000_000.0)).alias("mean_s"),
        F.percentile_approx("_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("_s", 0.95, accuracy).alias("p95_s"),
        F.max("_s").alias("max_s"),
    )


def latency_summaries(raw: DataFrame, k: int = 1_000) -> DataFrame:
    """Per topic and ingest hour: rows, exact sum and maximum of the latency in microseconds, and a sketch of it.

    Summaries of the same hour can be added up, so rows may be summarised as they land. With
    ``k`` of 1,000 a percentile's rank is within 0.3% of the rows, however many hours are merged.
    """
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    return raw.where(F.col("event_ts").isNotNull()).groupBy("topic", F.date_trunc("hour", "ingested_at").alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(micros).alias("sum_us"),
        F.max(micros).alias("max_us"),
        F.kll_sketch_agg_bigint(micros, k).alias("sketch"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def rolling_latency(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Latency per topic over the ``days`` dates up to each ingest date that has rows, from stored summaries alone."""
    def merged(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("topic", *keys).agg(
            F.sum("rows").alias("rows"), F.sum("sum_us").alias("sum_us"), F.max("max_us").alias("max_us"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"), F.min("back").alias("back"),
        )

    daily = merged(summaries.withColumns({"ingest_date": F.to_date("ingest_hour"), "back": F.lit(0)}), "ingest_date")
    # Each day's summary counts for its own date and those after it.
    spread = daily.drop("back").withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    rolling = merged(spread.withColumn("ingest_date", F.date_add("ingest_date", F.col("back"))), "ingest_date").where("back = 0")
    seconds = lambda us: us / F.lit(1_000_000.0)
    return rolling.select(
        "topic", "ingest_date", "rows",
        seconds(F.col("sum_us").cast("double") / F.col("rows")).alias("mean_s"),
        seconds(F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5))).alias("p50_s"),
        seconds(F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.95))).alias("p95_s"),
        seconds(F.col("max_us")).alias("max_s"),
    )


LATENESS_DELAYS_MINUTES = (10, 15, 60, 1440)


def lateness_profile(raw: DataFrame, delays_minutes: tuple[int, ...] = LATENESS_DELAYS_MINUTES) -> DataFrame:
    """Per topic: how late deliveries reach the broker after their event time.

    Over rows with an event time: row count, the share whose broker arrival is
    more than each delay after the event time (the allowed lateness of the
    windowed streams is chosen against these shares), and the largest delay in
    seconds. Event times in the future count as not late. One aggregate, partial
    before the shuffle.
    """
    delay_us = F.unix_micros("kafka_timestamp") - F.unix_micros("event_ts")
    timed = raw.where(F.col("event_ts").isNotNull() & F.col("kafka_timestamp").isNotNull())
    names = {10: "late_10m_share", 15: "late_15m_share", 60: "late_1h_share", 1440: "late_1d_share"}
    shares = [
        (F.count_if(delay_us > F.lit(m * 60_000_000)) / F.count(F.lit(1))).alias(names.get(m, f"late_{m}m_share"))
        for m in delays_minutes
    ]
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        *shares,
        (F.max(delay_us) / F.lit(1_000_000.0)).alias("max_delay_s"),
    )
