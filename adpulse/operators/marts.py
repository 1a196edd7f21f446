"""The daily performance mart and the funnel mart.

Both are grouped sums over staged events. Money is summed exactly as decimals,
so a mart does not depend on row order or on how the input is partitioned, and a
mart rebuilt from pre-aggregated partial sums equals one built from events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.metrics import efficiency_metrics, meets_target
from adpulse.functions.ratios import exact_sum, ratio_or_null

DAILY_COLUMNS = [
    *schemas.DAILY_KEYS,
    "total_impressions", "total_clicks", "total_conversions",
    "total_spend_usd", "total_revenue_usd",
    "ctr", "cvr", "roas", "cpm", "cpc", "cpa",
    "meets_roas_target", "event_count",
]
FUNNEL_COLUMNS = [
    *schemas.FUNNEL_KEYS,
    "impressions", "clicks", "conversions",
    "impression_to_click_rate", "click_to_conversion_rate", "overall_conversion_rate",
    "dropped_at_impression", "dropped_at_click",
    "pct_dropped_at_impression", "pct_dropped_at_click",
]


def _as_date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def lookback(df: DataFrame, as_of, days: int = 30, column: str = "event_date") -> DataFrame:
    """Rows dated on or after ``as_of - days`` (so ``days + 1`` dates); no upper bound.

    NULL dates are dropped.
    """
    return df.where(F.col(column) >= F.date_sub(_as_date(as_of), days))


def _finish_daily(sums: DataFrame, target: float) -> DataFrame:
    """Rounded money, the six ratios from unrounded sums and the target flag, in one projection."""
    derived = efficiency_metrics(spend="_spend", revenue="_revenue")
    derived["total_spend_usd"] = F.round("_spend", 2).cast("double")
    derived["total_revenue_usd"] = F.round("_revenue", 2).cast("double")
    derived["meets_roas_target"] = meets_target(derived["roas"], target)
    return sums.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in DAILY_COLUMNS])


def campaign_performance_daily(
    staged: DataFrame, as_of, days: int = 30, target: float = 3.0
) -> DataFrame:
    """Daily volumes, spend, revenue, six ratios and the ROAS target flag per segment.

    Sums are exact; money totals are rounded to 2 places, ratios come from the
    unrounded sums (4 places), and the target flag reads the rounded ROAS.
    """
    sums = lookback(staged, as_of, days).groupBy(*schemas.DAILY_KEYS).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        exact_sum("spend_usd").alias("_spend"),
        exact_sum("revenue_usd").alias("_revenue"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return _finish_daily(sums, target)


def segment_stage_sums(staged: DataFrame) -> DataFrame:
    """Partial sums per daily segment and event type: the common input of both marts.

    It is orders of magnitude smaller than the events, so a nightly build shuffles
    the deduplicated events once and derives both marts from this.
    """
    return staged.groupBy(*schemas.DAILY_KEYS, "event_type").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        exact_sum("spend_usd").alias("spend"),
        exact_sum("revenue_usd").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_from_stage_sums(sums: DataFrame, as_of, days: int = 30, target: float = 3.0) -> DataFrame:
    """The daily mart from ``segment_stage_sums``; equal to ``campaign_performance_daily``."""
    grouped = lookback(sums, as_of, days).groupBy(*schemas.DAILY_KEYS).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum("spend").alias("_spend"),
        F.sum("revenue").alias("_revenue"),
        F.sum("rows").alias("event_count"),
    )
    return _finish_daily(grouped, target)


def _stage_measure() -> Column:
    """The one measure that belongs to a row's stage: impressions, clicks or conversions."""
    return (
        F.when(F.col("event_type") == "impression", F.col("impressions"))
        .when(F.col("event_type") == "click", F.col("clicks"))
        .when(F.col("event_type") == "conversion", F.col("conversions"))
        .otherwise(F.lit(0))
    )


def funnel_stage_totals(staged: DataFrame) -> DataFrame:
    """Per date, platform, campaign and event type: the sum of that stage's own measure."""
    return staged.groupBy(*schemas.FUNNEL_KEYS, "event_type").agg(
        F.sum(_stage_measure()).alias("stage_count")
    )


def pivot_funnel(stage_totals: DataFrame, value: str = "stage_count") -> DataFrame:
    """Stages as columns ``impressions, clicks, conversions``; a missing stage is 0."""
    def stage(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event_type") == name, F.col(value))), F.lit(0)).cast("bigint")

    return stage_totals.groupBy(*schemas.FUNNEL_KEYS).agg(
        stage("impression").alias("impressions"),
        stage("click").alias("clicks"),
        stage("conversion").alias("conversions"),
    )


def funnel_rates(pivoted: DataFrame) -> DataFrame:
    """Conversion and drop-off rates of a pivoted funnel; NULL on a zero denominator."""
    i, c, v = F.col("impressions"), F.col("clicks"), F.col("conversions")
    derived = {
        "impression_to_click_rate": ratio_or_null(c, i, 4),
        "click_to_conversion_rate": ratio_or_null(v, c, 4),
        "overall_conversion_rate": ratio_or_null(v, i, 6),
        "dropped_at_impression": i - c,
        "dropped_at_click": c - v,
        "pct_dropped_at_impression": ratio_or_null(i - c, i, 4),
        "pct_dropped_at_click": ratio_or_null(c - v, c, 4),
    }
    return pivoted.select(*[derived[k].alias(k) if k in derived else F.col(k) for k in FUNNEL_COLUMNS])


def funnel_analysis(staged: DataFrame) -> DataFrame:
    """The funnel mart over all staged rows (no lookback; a NULL date is its own group).

    Stage totals and the pivot are one aggregate: conditional sums of each row's
    own stage measure.
    """
    measure = _stage_measure()

    def stage(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event_type") == name, measure)), F.lit(0)).cast("bigint")

    pivoted = staged.groupBy(*schemas.FUNNEL_KEYS).agg(
        stage("impression").alias("impressions"),
        stage("click").alias("clicks"),
        stage("conversion").alias("conversions"),
    )
    return funnel_rates(pivoted)


def funnel_from_stage_sums(sums: DataFrame) -> DataFrame:
    """The funnel mart from ``segment_stage_sums``; equal to ``funnel_analysis``."""
    measure = _stage_measure()
    pivoted = sums.groupBy(*schemas.FUNNEL_KEYS).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("event_type") == name, measure)), F.lit(0)).cast("bigint").alias(alias)
            for name, alias in [("impression", "impressions"), ("click", "clicks"), ("conversion", "conversions")]
        ]
    )
    return funnel_rates(pivoted)


def touched_dates(raw: DataFrame, since, include_unknown: bool = False) -> DataFrame:
    """Event dates whose mart rows may change after rows ingested at or after ``since``.

    An id touched by a new row can move between dates (its winning copy changes),
    so the dates of *every* valid copy of a touched id count, old ones included.
    ``include_unknown`` keeps a NULL date too (the funnel mart groups rows with an
    unreadable time under it).
    """
    from adpulse.operators.staging import derive_event_time, is_valid_event

    since_ts = F.lit(since).cast("timestamp") if not isinstance(since, Column) else since
    recent = raw.where(F.col("ingested_at") >= since_ts)
    if "ingest_date" in raw.columns:
        # The landed table is partitioned by ingest date: read only recent folders.
        recent = recent.where(F.col("ingest_date") >= F.to_date(since_ts))
    touched_ids = recent.where(is_valid_event()).select("event_id").distinct()
    valid = raw.where(is_valid_event()).select("event_id", "timestamp")
    dated = valid.join(touched_ids, "event_id", "left_semi").transform(derive_event_time)
    if not include_unknown:
        dated = dated.where(F.col("event_date").isNotNull())
    return dated.select("event_date").distinct()


def staged_for_dates(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged events whose event date is one of ``dates`` (a NULL entry matches NULL dates).

    Equal to staging everything and filtering, but only ids with a valid copy on
    those dates are deduplicated. ``dates`` holds at most one row per calendar
    date (plus NULL), a size bounded by the calendar, so it is broadcast.
    """
    from adpulse.operators.staging import derive_event_time, is_valid_event, stage_events

    dates = F.broadcast(dates.select(F.col("event_date").alias("_d")).distinct())
    valid = raw.where(is_valid_event())
    ids = (
        valid.select("event_id", "timestamp")
        .transform(derive_event_time)
        .join(dates, F.col("event_date").eqNullSafe(F.col("_d")), "left_semi")
        .select("event_id")
        .distinct()
    )
    staged = stage_events(valid.join(ids, "event_id", "left_semi"))
    return staged.join(dates, F.col("event_date").eqNullSafe(F.col("_d")), "left_semi")


def funnel_for_dates(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Funnel-mart rows for the given event dates only, equal to a full rebuild's rows there."""
    return funnel_analysis(staged_for_dates(raw, dates))


def daily_for_dates(
    raw: DataFrame, dates: DataFrame, as_of, days: int = 30, target: float = 3.0
) -> DataFrame:
    """Daily-mart rows for the given event dates only, equal to a full rebuild's rows there.

    Only ids with a valid copy dated in ``dates`` can win on those dates, so the
    global deduplication runs over those ids alone (``staged_for_dates``).
    """
    known = dates.where(F.col("event_date").isNotNull())
    return campaign_performance_daily(staged_for_dates(raw, known), as_of, days, target)
