"""What never reached the landed tables: lost broker offsets, and events the streams' lateness rule dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ratios import micros

_TOPIC = ["topic", "partition"]
#: Offsets that one task looks through for gaps.
STRETCH = 100_000


def missing_offsets(landed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Runs of broker offsets between the first and last landed one that no row has.

    One row per run: ``topic, partition, first_offset, last_offset, missing`` and the arrival
    times of the rows on either side. Gaps are looked for within stretches of offsets, then
    between the ends of neighbouring stretches, so a busy partition's offsets are never sorted
    in one task.
    """
    places = landed.groupBy(*_TOPIC, "offset").agg(
        F.min("kafka_timestamp").alias("earliest"), F.max("kafka_timestamp").alias("latest")
    ).withColumn("stretch", F.floor(F.col("offset") / stretch))

    def gaps(rows: DataFrame, window: Window, last: str, latest: str) -> DataFrame:
        before = rows.withColumns({"_last": F.lag(last).over(window), "_latest": F.lag(latest).over(window)})
        return before.where(F.col("offset") > F.col("_last") + 1).select(
            *_TOPIC,
            (F.col("_last") + 1).alias("first_offset"),
            (F.col("offset") - 1).alias("last_offset"),
            (F.col("offset") - F.col("_last") - 1).alias("missing"),
            F.col("_latest").alias("arrived_before"),
            F.col("earliest").alias("arrived_after"),
        )

    ends = places.groupBy(*_TOPIC, "stretch").agg(
        F.min("offset").alias("offset"), F.min_by("earliest", "offset").alias("earliest"),
        F.max("offset").alias("end"), F.max_by("latest", "offset").alias("end_latest"),
    )
    within = gaps(places, Window.partitionBy(*_TOPIC, "stretch").orderBy("offset"), "offset", "latest")
    return within.unionByName(gaps(ends, Window.partitionBy(*_TOPIC).orderBy("stretch"), "end", "end_latest"))


def stream_drift(streamed: DataFrame, landed: DataFrame) -> DataFrame:
    """Per sliding hour, what the streamed metrics miss against the landed deliveries.

    A delivery landed more than once counts once, as landed last. Landed events are summed
    per five minutes, then into the twelve windows that hold them. Windows after the newest
    streamed one haven't closed and are left out; without streamed rows there is no result.
    """
    copies = Window.partitionBy(*_TOPIC, "offset").orderBy(F.col("ingested_at").desc(), F.col("event_ts").desc_nulls_last())
    once = landed.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 and event_ts is not null")
    names = ["events", "impressions", "clicks", "conversions", "spend_usd", "revenue_usd"]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    panes = once.groupBy(F.window("event_ts", "5 minutes").start.alias("pane")).agg(
        F.count(F.lit(1)).alias("events"),
        *[total(c).alias(c) for c in names[1:4]],
        *[total(micros(c)).alias(c) for c in names[4:]],
    )
    back = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("k")
    there = panes.select("*", back).groupBy(
        F.timestamp_micros(F.unix_micros("pane") - F.col("k") * F.lit(300_000_000).cast("bigint")).alias("window_start")
    ).agg(*[F.sum(c).alias(f"l_{c}") for c in names])
    here = streamed.groupBy("window_start").agg(
        F.sum("event_count").alias("s_events"),
        *[total(f"total_{c}").alias(f"s_{c}") for c in names[1:4]],
        *[total(micros(f"total_{c}")).alias(f"s_{c}") for c in names[4:]],
    )
    newest = streamed.agg(F.max("window_start").alias("_newest"))
    both = there.join(here, "window_start", "full").join(F.broadcast(newest), F.col("window_start") <= F.col("_newest"))
    side = lambda s, c: F.coalesce(f"{s}_{c}", F.lit(0))
    missing = {c: side("l", c) - side("s", c) for c in names}
    return both.select(
        "window_start",
        side("l", "events").alias("landed_events"),
        side("s", "events").alias("streamed_events"),
        missing["events"].alias("missing_events"),
        F.try_divide(missing["events"].cast("double"), side("l", "events")).alias("missing_share"),
        *[missing[c].alias(f"missing_{c}") for c in names[1:4]],
        *[(missing[c] / F.lit(1_000_000.0)).alias(f"missing_{c}") for c in names[4:]],
    )
