"""Staging: turn landed deliveries into one clean row per event.

The staging order matters: invalid rows are removed *before* deduplication, so an
invalid newer copy of an event never hides a valid older one. Deduplication is
global (over the whole history): per event id the most recently ingested row wins,
ties broken by broker position, all descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.text import clean_lower, clean_upper
from adpulse.functions.timeparse import parse_event_time


_POSITION = ["ingested_at", "topic", "partition", "offset"]
# Copies that tie on ingest time and broker position but differ in content are
# ordered by their remaining columns, so the surviving copy never depends on how
# the rows happen to be partitioned.
TIE_BREAK = [
    "kafka_timestamp", "event_type", "timestamp", "campaign_id", "campaign_name", "platform",
    "ad_format", "country", "device", "impressions", "clicks", "conversions", "spend_usd",
    "revenue_usd", "cpm", "cpc", "roas", "kafka_key", "event_ts", "date_partition",
]


#: All raw columns but the event id; of two deliveries of an event, the one greater in these is the latest.
LATEST = [*_POSITION, *TIE_BREAK]


def latest_first(available: list[str] | None = None) -> list[Column]:
    """Newest delivery first, then the tie-break columns, all descending (NULLs last)."""
    ties = [c for c in TIE_BREAK if available is None or c in available]
    return [F.col(c).desc() for c in _POSITION] + [F.col(c).desc_nulls_last() for c in ties]

STAGED_COLUMNS = [
    "event_id", "event_type", "event_ts", "ingested_at", "date_partition",
    "campaign_id", "campaign_name", "platform", "ad_format", "country", "device",
    "impressions", "clicks", "conversions",
    "spend_usd", "revenue_usd", "cpm", "cpc", "roas",
    "event_date", "event_hour",
]


def is_valid_event() -> Column:
    """Non-NULL id and platform, and a type that is exactly one of the three stages."""
    return (
        F.col("event_id").isNotNull()
        & F.col("platform").isNotNull()
        & F.col("event_type").isin(*schemas.EVENT_TYPES)
    )


def filter_valid_events(raw: DataFrame) -> DataFrame:
    """Keep rows staging can use. Raw values are tested: 'Click' fails, '' platform passes."""
    return raw.where(is_valid_event())


def dedup_latest(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep the most recently ingested row per key.

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the
    shuffle and a final one after it, so even a key holding a large share of the
    rows leaves each map task as a single row.
    """
    w = Window.partitionBy(key).orderBy(*latest_first(df.columns))
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def dimension_columns() -> dict[str, Column]:
    """Trimmed (any white space), lower-cased platform, format and device; upper-cased country."""
    return {
        "platform": clean_lower("platform"),
        "ad_format": clean_lower("ad_format"),
        "device": clean_lower("device"),
        "country": clean_upper("country"),
    }


def measure_columns() -> dict[str, Column]:
    """The eight measures with NULL as 0; negative values pass through."""
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in schemas.COUNT_MEASURES}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in schemas.MONEY_MEASURES})
    return fills


def event_time_columns(lenient: bool = False, strict_z: bool = False) -> dict[str, Column]:
    """``event_ts``, ``event_date`` and ``event_hour`` (UTC) from the time text.

    Unreadable text gives NULLs. ``strict_z=True`` accepts only a literal 'Z' zone.
    """
    ts = parse_event_time("timestamp", lenient=lenient, strict_z=strict_z)
    return {"event_ts": ts, "event_date": F.to_date(ts), "event_hour": F.hour(ts)}


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Trim (any white space) and lower-case platform, format and device; upper-case country."""
    return df.withColumns(dimension_columns())


def fill_measures(df: DataFrame) -> DataFrame:
    """NULL measures become 0; negative values pass through."""
    return df.withColumns(measure_columns())


def derive_event_time(df: DataFrame, lenient: bool = False, strict_z: bool = False) -> DataFrame:
    """Add ``event_ts``, ``event_date`` and ``event_hour``; unreadable text gives NULLs, the row stays."""
    return df.withColumns(event_time_columns(lenient, strict_z))


def stage_events(raw: DataFrame, strict_z: bool = False) -> DataFrame:
    """The staged event view: validate, deduplicate, normalize, fill and parse.

    Validation runs before deduplication, so an invalid newer copy never hides a
    valid older one. Normalizing, filling and parsing are one projection.
    """
    return stage_latest(dedup_latest(filter_valid_events(raw)), strict_z=strict_z)


def stage_latest(deliveries: DataFrame, *also: str, strict_z: bool = False) -> DataFrame:
    """The staged columns of deliveries that are already valid and one per event, and the columns ``also``."""
    derived = {**dimension_columns(), **measure_columns(), **event_time_columns(strict_z=strict_z)}
    return deliveries.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in STAGED_COLUMNS], *also)


def quarantine_invalid_events(raw: DataFrame) -> DataFrame:
    """Every raw row staging drops, with the reason.

    Reasons, first match wins: missing_event_id, missing_platform, bad_event_type,
    superseded (another copy of the id wins). Row-local reasons need no shuffle.
    For the superseded test the winning position per id comes from a partial
    aggregate, which stays small even when one id holds many rows; the rows are
    then matched to it on the full position, which spreads a hot id's rows over
    many tasks. Identical replays of one position (one per restart of the ingest
    stream) keep exactly one copy.
    """
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("platform").isNull(), F.lit("missing_platform"))
        .when(~F.coalesce(F.col("event_type").isin(*schemas.EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
    )
    labelled = raw.withColumn("reason", reason)
    invalid = labelled.where(F.col("reason").isNotNull())
    valid = labelled.where(F.col("reason").isNull()).drop("reason")

    winners = (
        valid.groupBy("event_id")
        .agg(F.max(F.struct(*_POSITION)).alias("_w"))
        .select("event_id", *[F.col(f"_w.{c}").alias(c) for c in _POSITION], F.lit(True).alias("_wins"))
    )
    copies = Window.partitionBy("event_id", *_POSITION).orderBy(*latest_first(valid.columns)[len(_POSITION):])
    superseded = (
        valid.withColumn("_copy", F.row_number().over(copies))
        .join(winners, ["event_id", *_POSITION], "left")
        .where(F.col("_wins").isNull() | (F.col("_copy") > 1))
        .withColumn("reason", F.lit("superseded"))
    )
    out = [*schemas.RAW_COLUMNS, "reason"]
    return invalid.select(*out).unionByName(superseded.select(*out))
