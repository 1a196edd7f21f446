"""Reports over the marts: KPIs, rankings, platform roll-ups, trends and funnel views.

Inputs are the daily performance mart (``daily``), the funnel mart (``funnel``),
the sliding hourly metrics (``hourly``) or staged events. Reports read the whole
filtered mart; only the list reports (``recent_*``, top and bottom
lists, the funnel preview) cap their output, because the cap is what they report.

Money columns of the daily mart are already rounded to cents; reports add them
up exactly as decimals, so a total never depends on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.formatting import (
    PLATFORM_LABELS,
    grouped_int,
    multiple_text,
    percent_text,
    platform_label,
    usd_text,
)
from adpulse.functions.metrics import efficiency_metrics, meets_target, target_label
from adpulse.functions.ratios import (
    RATIO_OPERAND,
    exact_sum,
    money,
    ratio_floored,
    ratio_if_positive_or_zero,
)

_PRECISE = "decimal(30,14)"


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def _floor(d: Column, floor: float) -> Column:
    """``max(d, floor)`` as an exact decimal (NULL stays NULL)."""
    dec = d.cast(RATIO_OPERAND)
    return F.when(dec.isNotNull(), F.greatest(dec, F.lit(floor).cast(RATIO_OPERAND)))


def _asc_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _with_position(top: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number an already limited (small) result 1..n in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above bit 33, row index below


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` without funnelling the rows through one task.

    The rows are range-partitioned and sorted, each row takes its partition id and
    index inside the partition, and that result is checkpointed so both stay fixed.
    Per-partition row counts (one row per partition, so their size is bounded by
    the partition count) give each partition's offset; position = offset + index.
    ``order`` must be a total order for the numbering to be reproducible.
    """
    from adpulse.session import shared_root

    shared_root(df.sparkSession)  # make sure a checkpoint folder is set
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", _LOCAL_BITS)
    counts = ids.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ids.join(F.broadcast(offsets), part == F.col("_p"))
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_id", "_p", "_offset")
    )


# ---------------------------------------------------------------- filters


def filter_platform(df: DataFrame, platform: str = "all") -> DataFrame:
    """Rows of one platform (exact match); 'all' keeps every row."""
    return df if platform == "all" else df.where(F.col("platform") == platform)


def funnel_for_day(funnel: DataFrame, day) -> DataFrame:
    """Funnel rows of exactly one date (a partition filter on the stored mart)."""
    return funnel.where(F.col("event_date") == _date(day))


def flag_roas_target(df: DataFrame, target: float = 3.0) -> DataFrame:
    """Adds ``meets_roas_target`` (NULL for NULL ROAS) and its label ``status``."""
    return df.withColumn("meets_roas_target", meets_target("roas", target)).withColumn(
        "status", target_label("meets_roas_target")
    )


def flag_ctr_benchmark(daily: DataFrame, benchmark: float = 0.02) -> DataFrame:
    """Daily keys, CTR and ``meets_ctr_benchmark`` (``ctr >= benchmark``, NULL stays NULL)."""
    return daily.select(
        *schemas.DAILY_KEYS, "ctr", (F.col("ctr") >= F.lit(float(benchmark))).alias("meets_ctr_benchmark")
    )


# ---------------------------------------------------------------- KPIs


def _platform_period_sums(daily: DataFrame, periods: dict[str, Column]) -> DataFrame:
    """Per platform, conditional exact sums for each named period, in one scan."""
    aggs = []
    for name, cond in periods.items():
        aggs += [
            exact_sum(F.when(cond, F.col("total_spend_usd"))).alias(f"{name}_spend"),
            exact_sum(F.when(cond, F.col("total_revenue_usd"))).alias(f"{name}_revenue"),
            F.sum(F.when(cond, F.col("total_impressions"))).alias(f"{name}_impressions"),
            F.sum(F.when(cond, F.col("total_clicks"))).alias(f"{name}_clicks"),
            F.sum(F.when(cond, F.col("total_conversions"))).alias(f"{name}_conversions"),
            F.count_if(cond).alias(f"{name}_rows"),
        ]
    return daily.groupBy("platform").agg(*aggs)


def _summary_columns(p: str, default_platform: str, spend_floor: float) -> list[Column]:
    """KPI summary figures from per-platform sums prefixed ``p`` (a global aggregate)."""
    zero = F.lit(0).cast(RATIO_OPERAND)
    spend = F.coalesce(F.sum(f"{p}_spend"), zero)
    revenue = F.coalesce(F.sum(f"{p}_revenue"), zero)
    impressions = F.coalesce(F.sum(f"{p}_impressions"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.sum(f"{p}_clicks"), F.lit(0)).cast("bigint")
    conversions = F.coalesce(F.sum(f"{p}_conversions"), F.lit(0)).cast("bigint")
    # Top platform by revenue, ties to the smallest name; only platforms with rows count.
    ranked = F.when(
        F.col(f"{p}_rows") > 0,
        F.struct((-F.coalesce(F.col(f"{p}_revenue"), zero)).alias("r"), F.col("platform").alias("p")),
    )
    top = F.coalesce(F.min(ranked).getField("p"), F.lit(default_platform))
    return [
        F.round(spend, 2).cast("double").alias("total_spend"),
        F.round(revenue, 2).cast("double").alias("total_revenue"),
        F.round(F.try_divide(revenue.cast(RATIO_OPERAND), _floor(spend, spend_floor)), 3).cast("double").alias("overall_roas"),
        F.round(F.try_divide(clicks.cast(RATIO_OPERAND), _floor(impressions, 1)), 4).cast("double").alias("avg_ctr"),
        F.round(F.try_divide(conversions.cast(RATIO_OPERAND), _floor(clicks, 1)), 4).cast("double").alias("avg_cvr"),
        impressions.alias("total_impressions"),
        clicks.alias("total_clicks"),
        conversions.alias("total_conversions"),
        top.alias("top_platform"),
    ]


def _change_columns() -> list[Column]:
    """Period-over-period changes from per-platform ``cur_*`` and ``prev_*`` sums."""
    def pct(cur: Column, prev: Column) -> Column:
        c, p = cur.cast(_PRECISE), prev.cast(_PRECISE)
        return F.round(F.try_divide((c - p) * F.lit(100), p), 1).cast("double")

    cur_s, prev_s = F.sum("cur_spend"), F.sum("prev_spend")
    cur_r, prev_r = F.sum("cur_revenue"), F.sum("prev_revenue")
    cur_roas = F.try_divide(cur_r.cast(_PRECISE), cur_s.cast(_PRECISE))
    prev_roas = F.try_divide(prev_r.cast(_PRECISE), prev_s.cast(_PRECISE))
    return [
        pct(cur_s, prev_s).alias("spend_change_pct"),
        pct(cur_r, prev_r).alias("revenue_change_pct"),
        pct(cur_roas, prev_roas).alias("roas_change_pct"),
    ]


def _kpi_periods(as_of, days: int) -> dict[str, Column]:
    d = F.col("event_date")
    end = _date(as_of)
    return {
        "summary": d >= F.date_sub(end, days),
        "cur": (d >= F.date_sub(end, days - 1)) & (d <= end),
        "prev": (d >= F.date_sub(end, 2 * days - 1)) & (d <= F.date_sub(end, days)),
    }


def kpi_summary(
    daily: DataFrame, as_of, days: int = 7, spend_floor: float = 0.001, default_platform: str = "meta"
) -> DataFrame:
    """One row: totals, ROAS, CTR, CVR and the top revenue platform since ``as_of - days``.

    ``days`` in 1..30; the window has no upper bound, so it spans ``days + 1`` dates.
    No rows gives zeros and the default platform.
    """
    if not 1 <= days <= 30:
        raise ValueError("days must be in 1..30")
    periods = {"summary": _kpi_periods(as_of, days)["summary"]}
    by_platform = _platform_period_sums(daily.where(periods["summary"]), periods)
    return by_platform.agg(*_summary_columns("summary", default_platform, spend_floor))


def kpi_period_change(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Spend, revenue and ROAS change (%) of the last ``days`` dates against the ``days`` before."""
    periods = _kpi_periods(as_of, days)
    periods = {"cur": periods["cur"], "prev": periods["prev"]}
    window = F.col("event_date") >= F.date_sub(_date(as_of), 2 * days - 1)
    return _platform_period_sums(daily.where(window), periods).agg(*_change_columns())


def kpi_overview(
    daily: DataFrame, as_of, days: int = 7, spend_floor: float = 0.001, default_platform: str = "meta"
) -> DataFrame:
    """The twelve-field KPI record: summary, top platform and period changes in one scan."""
    periods = _kpi_periods(as_of, days)
    window = F.col("event_date") >= F.date_sub(_date(as_of), 2 * days - 1)
    by_platform = _platform_period_sums(daily.where(window), periods)
    return by_platform.agg(*_summary_columns("summary", default_platform, spend_floor), *_change_columns())


def top_platform(daily: DataFrame, default: str = "meta") -> DataFrame:
    """The platform with the most revenue (ties to the smallest value) and that revenue."""
    by_platform = daily.groupBy("platform").agg(exact_sum("total_revenue_usd").alias("revenue"))
    zero = F.lit(0).cast(RATIO_OPERAND)
    best = F.min(F.struct((-F.coalesce(F.col("revenue"), zero)).alias("r"), F.col("platform").alias("p")))
    return by_platform.agg(best.alias("b"), F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, F.col("b.p")).otherwise(F.lit(default)).alias("top_platform"),
        F.coalesce((-F.col("b.r")).cast("double"), F.lit(0.0)).alias("revenue"),
    )


# ---------------------------------------------------------------- campaigns

CAMPAIGN_COLUMNS = [
    "campaign_id", "campaign_name", "platform",
    "total_impressions", "total_clicks", "total_conversions",
    "total_spend_usd", "total_revenue_usd",
    "ctr", "cvr", "roas", "cpc", "cpa", "meets_roas_target", "status",
]


def campaign_totals(daily: DataFrame, target: float = 3.0) -> DataFrame:
    """Roll the daily mart up to one row per campaign id.

    Five exact sums; unrounded CTR, CVR, ROAS, CPC and CPA with denominators
    floored at 1; name and platform from the campaign's latest row (then highest
    spend, then smallest segment, NULLs last); target flag and status from the
    rolled-up ROAS.
    """
    def nl(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]

    latest_first = F.struct(
        (-F.unix_date("event_date")).alias("d"),
        (-money("total_spend_usd")).alias("s"),
        *[x.alias(f"k{i}") for i, x in enumerate(nl("platform") + nl("campaign_name") + nl("country") + nl("device") + nl("ad_format"))],
        F.col("campaign_name").alias("name"),
        F.col("platform").alias("plat"),
    )
    sums = daily.groupBy("campaign_id").agg(
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_conversions").alias("total_conversions"),
        exact_sum("total_spend_usd").cast("double").alias("total_spend_usd"),
        exact_sum("total_revenue_usd").cast("double").alias("total_revenue_usd"),
        F.min(latest_first).alias("_first"),
    )
    roas = ratio_floored("total_revenue_usd", "total_spend_usd", 1)
    flag = meets_target(roas, target)
    derived = {
        "campaign_name": F.col("_first.name"),
        "platform": F.col("_first.plat"),
        "ctr": ratio_floored("total_clicks", "total_impressions", 1),
        "cvr": ratio_floored("total_conversions", "total_clicks", 1),
        "roas": roas,
        "cpc": ratio_floored("total_spend_usd", "total_clicks", 1),
        "cpa": ratio_floored("total_spend_usd", "total_conversions", 1),
        "meets_roas_target": flag,
        "status": target_label(flag),
    }
    return sums.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in CAMPAIGN_COLUMNS])


def top_campaigns(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best campaigns by ROAS (ties to the smaller id), with rank 1 = best."""
    order = [F.col("roas").desc_nulls_last(), F.col("campaign_id").asc_nulls_last()]
    return _with_position(totals.orderBy(*order).limit(k), order, "rank")


def bottom_campaigns(totals: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` worst campaigns by ROAS (ties to the larger id), with rank 1 = worst."""
    order = [F.col("roas").asc_nulls_last(), F.col("campaign_id").desc_nulls_last()]
    return _with_position(totals.orderBy(*order).limit(k), order, "rank")


RANKABLE = ["total_spend_usd", "total_revenue_usd", "roas", "ctr", "cvr", "cpc", "total_conversions"]


def sort_campaigns(totals: DataFrame, by: str = "total_spend_usd", descending: bool = True) -> DataFrame:
    """Every campaign with its position by ``by`` (ties to the smaller id, NULLs last).

    Campaigns grow with the data, so positions are assigned by a distributed sort
    (``global_positions``) rather than by one unpartitioned window.
    """
    if by not in RANKABLE:
        raise ValueError(f"cannot rank campaigns by {by!r}; choose one of {RANKABLE}")
    key = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return global_positions(totals, [key, F.col("campaign_id").asc_nulls_last()])


def search_campaigns(totals: DataFrame, text: str) -> DataFrame:
    """Campaigns whose name or platform contains ``text``, ignoring case; literal match."""
    if text == "":
        return totals
    needle = text.lower()
    hit = (F.instr(F.lower("campaign_name"), needle) > 0) | (F.instr(F.lower("platform"), needle) > 0)
    return totals.where(F.coalesce(hit, F.lit(False)))


# ---------------------------------------------------------------- platforms and trends


def platform_roas(daily: DataFrame, target: float = 3.0) -> DataFrame:
    """Per platform: spend, revenue, ROAS (0 without positive spend), mart rows, above-target flag."""
    sums = daily.groupBy("platform").agg(
        exact_sum("total_spend_usd").cast("double").alias("spend"),
        exact_sum("total_revenue_usd").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return sums.withColumn("roas", ratio_if_positive_or_zero("revenue", "spend")).select(
        "platform", "spend", "revenue", "roas", "row_count",
        (F.col("roas") >= F.lit(float(target))).alias("above_target"),
    )


def share_of_total(grouped: DataFrame, measure: str, dp: int = 1) -> Column:
    """Each group's percentage of the grand total (NULL when the total is 0).

    Meant for already aggregated rows: the window has no partition key.
    """
    total = F.sum(F.col(measure).cast(_PRECISE)).over(Window.partitionBy())
    return F.round(F.try_divide(F.col(measure).cast(_PRECISE) * F.lit(100), total), dp).cast("double")


def spend_by_platform(daily: DataFrame) -> DataFrame:
    """Per platform: display name, spend, revenue, ROAS (spend floored at 1) and spend share."""
    sums = daily.groupBy("platform").agg(
        exact_sum("total_spend_usd").alias("_spend"),
        exact_sum("total_revenue_usd").alias("_revenue"),
    )
    return sums.select(
        "platform",
        platform_label("platform").alias("display_name"),
        F.col("_spend").cast("double").alias("spend"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.round(F.try_divide(F.col("_revenue").cast(RATIO_OPERAND), _floor(F.col("_spend"), 1)), 2).cast("double").alias("roas"),
        share_of_total(sums, "_spend").alias("spend_share_pct"),
    )


def roas_trend(daily: DataFrame, platforms: list[str] | None = None) -> DataFrame:
    """One row per date: ROAS over all rows and per requested platform (3 places, 0 if no spend)."""
    platforms = platforms if platforms is not None else list(PLATFORM_LABELS)
    aggs = [exact_sum("total_spend_usd").alias("s_all"), exact_sum("total_revenue_usd").alias("r_all")]
    for p in platforms:
        on = F.col("platform") == p
        aggs += [
            exact_sum(F.when(on, F.col("total_spend_usd"))).alias(f"s_{p}"),
            exact_sum(F.when(on, F.col("total_revenue_usd"))).alias(f"r_{p}"),
        ]

    def roas(p: str) -> Column:
        s, r = F.col(f"s_{p}"), F.col(f"r_{p}")
        q = F.round(F.try_divide(F.coalesce(r, F.lit(0)).cast(RATIO_OPERAND), s.cast(RATIO_OPERAND)), 3)
        return F.when(s > 0, q.cast("double")).otherwise(F.lit(0.0)).alias(f"roas_{p}")

    return daily.groupBy("event_date").agg(*aggs).select("event_date", roas("all"), *[roas(p) for p in platforms])


def hourly_spend_series(hourly: DataFrame) -> DataFrame:
    """Per window start: spend and revenue (2 places), summed event counts and an 'HH:mm' label.

    Windows overlap, so these figures double count across rows by design.
    """
    return hourly.groupBy("window_start").agg(
        F.round(F.coalesce(exact_sum("total_spend_usd"), F.lit(0)), 2).cast("double").alias("spend"),
        F.round(F.coalesce(exact_sum("total_revenue_usd"), F.lit(0)), 2).cast("double").alias("revenue"),
        F.sum("event_count").alias("event_count"),
    ).select("window_start", F.date_format("window_start", "HH:mm").alias("label"), "spend", "revenue", "event_count")


def rolling_roas(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per platform and date: revenue, spend and ROAS over the trailing ``days`` calendar days.

    The window runs over per-(platform, date) sums, so a platform partition holds
    one row per date however many events it has.
    """
    per_day = daily.groupBy("platform", "event_date").agg(
        exact_sum("total_revenue_usd").alias("_r"), exact_sum("total_spend_usd").alias("_s")
    )
    trailing = Window.partitionBy("platform").orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    r7, s7 = F.sum("_r").over(trailing), F.sum("_s").over(trailing)
    return per_day.select(
        "platform", "event_date",
        r7.cast("double").alias("revenue_7d"),
        s7.cast("double").alias("spend_7d"),
        F.when(s7 > 0, F.round(F.try_divide(F.coalesce(r7, F.lit(0)).cast(RATIO_OPERAND), s7.cast(RATIO_OPERAND)), 3).cast("double"))
        .otherwise(F.lit(0.0)).alias("roas_7d"),
    )


GRAINS = {"hour", "day", "week"}


def metric_series(
    staged: DataFrame,
    start,
    end,
    grain: str = "week",
    platform: str | None = None,
    campaign: str | None = None,
) -> DataFrame:
    """All eleven campaign metrics per period (hour, day or Monday-based week) and platform.

    Reads staged events over an inclusive date range, so sums are exact and
    sub-cent spend is kept.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    df = staged.where(F.col("event_date").between(_date(start), _date(end)))
    if platform is not None:
        df = df.where(F.col("platform") == platform)
    if campaign is not None:
        df = df.where(F.col("campaign_id") == campaign)
    if grain == "hour":
        period = F.date_trunc("hour", "event_ts")
    elif grain == "day":
        period = F.col("event_date")
    else:
        period = F.to_date(F.date_trunc("week", "event_date"))
    sums = df.groupBy(period.alias("period_start"), "platform").agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        exact_sum("spend_usd").alias("_spend"),
        exact_sum("revenue_usd").alias("_revenue"),
    )
    return sums.withColumns(efficiency_metrics(spend="_spend", revenue="_revenue")).select(
        "period_start", "platform", "total_impressions", "total_clicks", "total_conversions",
        F.round("_spend", 2).cast("double").alias("total_spend_usd"),
        F.round("_revenue", 2).cast("double").alias("total_revenue_usd"),
        "ctr", "cvr", "roas", "cpm", "cpc", "cpa",
    )


# ---------------------------------------------------------------- capped lists

DAILY_ORDER_KEYS = ["platform", "campaign_id", "campaign_name", "country", "device", "ad_format"]


def recent_campaigns(daily: DataFrame, as_of, days: int = 30, limit: int = 5000) -> DataFrame:
    """Newest daily rows first (then biggest spend), capped at ``limit``, with positions."""
    if not 1 <= days <= 90:
        raise ValueError("days must be in 1..90")
    order = [F.col("event_date").desc_nulls_last(), F.col("total_spend_usd").desc_nulls_last(), *_asc_nulls_last(DAILY_ORDER_KEYS)]
    recent = daily.where(F.col("event_date") >= F.date_sub(_date(as_of), days))
    return _with_position(recent.orderBy(*order).limit(limit), order)


def recent_hourly(hourly: DataFrame, now, hours: int = 24, limit: int = 1000) -> DataFrame:
    """Window rows starting at or after ``now - hours``, newest first, capped, with positions."""
    since = F.lit(now).cast("timestamp") - F.make_dt_interval(hours=F.lit(hours))
    order = [F.col("window_start").desc_nulls_last(), *_asc_nulls_last(schemas.HOURLY_KEYS)]
    recent = hourly.where(F.col("window_start") >= since)
    return _with_position(recent.orderBy(*order).limit(limit), order)


def funnel_preview(funnel: DataFrame, n: int = 5, name_chars: int = 22) -> DataFrame:
    """The ``n`` funnel rows with most impressions, short names and renamed rate columns."""
    order = [
        F.col("impressions").desc_nulls_last(),
        F.col("event_date").desc_nulls_last(),
        *_asc_nulls_last(["platform", "campaign_id", "campaign_name"]),
    ]
    name = F.when(
        F.length("campaign_name") > name_chars,
        F.concat(F.substring("campaign_name", 1, name_chars), F.lit("…")),
    ).otherwise(F.col("campaign_name"))
    top = _with_position(funnel.orderBy(*order).limit(n), order)
    return top.select(
        "position", "event_date", "platform", "campaign_id", name.alias("name"),
        "impressions", "clicks", "conversions",
        F.col("impression_to_click_rate").alias("ctr"),
        F.col("click_to_conversion_rate").alias("cvr"),
        F.col("pct_dropped_at_impression").alias("drop_impr"),
        F.col("pct_dropped_at_click").alias("drop_click"),
    )


# ---------------------------------------------------------------- funnel views


def funnel_totals(funnel: DataFrame, platform: str = "all") -> DataFrame:
    """One row: stage totals and unrounded CTR, CVR and overall rate (0 without a positive base)."""
    sums = filter_platform(funnel, platform).agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
    )
    return sums.select(
        "impressions", "clicks", "conversions",
        ratio_if_positive_or_zero("clicks", "impressions").alias("ctr"),
        ratio_if_positive_or_zero("conversions", "clicks").alias("cvr"),
        ratio_if_positive_or_zero("conversions", "impressions").alias("overall_rate"),
    )


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Three ordered stages with value, share of impressions and drop from the previous stage."""
    sums = funnel.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("i"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("c"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("v"),
    )
    i, c, v = F.col("i"), F.col("c"), F.col("v")

    def step(n: int, stage: str, value: Column, share: Column, drop: Column) -> Column:
        return F.struct(
            F.lit(n).alias("step"), F.lit(stage).alias("stage"), value.alias("value"),
            share.cast("double").alias("share"), drop.cast("double").alias("drop"),
        )

    return sums.select(
        F.inline(
            F.array(
                step(1, "Impressions", i, F.lit(1.0), F.lit(None)),
                step(2, "Clicks", c, ratio_floored(c, i, 1), F.lit(1.0) - ratio_floored(c, i, 1)),
                step(3, "Conversions", v, ratio_floored(v, i, 1), F.lit(1.0) - ratio_floored(v, c, 1)),
            )
        )
    )


# ---------------------------------------------------------------- budgets and export


def budget_utilization(daily: DataFrame, budgets: DataFrame, start, end) -> DataFrame:
    """Per campaign and date in [start, end]: spend, cumulative spend, budget use and overrun.

    The running sum is over per-(campaign, date) sums, so a campaign partition holds
    one row per date. The budget table is joined by exact id; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    per_day = (
        daily.where(F.col("event_date").between(_date(start), _date(end)))
        .groupBy("campaign_id", "event_date")
        .agg(exact_sum("total_spend_usd").alias("_spend"))
    )
    running = Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    budget = budgets.select("campaign_id", money("budget_usd").alias("_budget"))
    joined = per_day.withColumn("_cum", F.sum("_spend").over(running)).join(budget, "campaign_id", "left")
    b, cum = F.col("_budget"), F.col("_cum")
    return joined.select(
        "campaign_id", "event_date",
        F.col("_spend").cast("double").alias("spend"),
        cum.cast("double").alias("cumulative_spend"),
        b.cast("double").alias("budget_usd"),
        (b - cum).cast("double").alias("remaining_usd"),
        F.round(F.try_divide(cum.cast(RATIO_OPERAND), b.cast(RATIO_OPERAND)), 4).cast("double").alias("utilization"),
        (cum > b).alias("over_budget"),
    )


def format_report(totals: DataFrame) -> DataFrame:
    """Campaign totals as display text: currency, percentages, grouped counts, ROAS multiple, labels.

    Percentages and ROAS are recomputed exactly from the totals before rounding.
    """
    clicks, impressions = F.col("total_clicks"), F.col("total_impressions")
    conversions = F.col("total_conversions")
    ctr = F.try_divide(clicks.cast(RATIO_OPERAND), _floor(impressions, 1))
    cvr = F.try_divide(conversions.cast(RATIO_OPERAND), _floor(clicks, 1))
    roas = F.try_divide(money("total_revenue_usd").cast(RATIO_OPERAND), _floor(money("total_spend_usd"), 1))
    return totals.select(
        "campaign_id", "campaign_name",
        platform_label("platform").alias("platform_label"),
        usd_text(money("total_spend_usd")).alias("spend_text"),
        usd_text(money("total_revenue_usd")).alias("revenue_text"),
        grouped_int("total_impressions").alias("impressions_text"),
        percent_text(ctr).alias("ctr_text"),
        percent_text(cvr).alias("cvr_text"),
        multiple_text(roas).alias("roas_text"),
    )


def sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Grouped sums in which NULL, NaN and non-numeric values count as 0; money is exact."""
    aggs = []
    for m in measures:
        as_number = F.col(m).try_cast("double")
        clean = F.coalesce(F.nanvl(as_number, F.lit(None).cast("double")), F.lit(0.0))
        aggs.append(exact_sum(clean).cast("double").alias(m))
    return df.groupBy(*keys).agg(*aggs)


def budget_pacing(
    daily: DataFrame, budgets: DataFrame, start, end, band: float = 0.1
) -> DataFrame:
    """Per campaign and date: cumulative spend against a linear pace through the period.

    expected_spend = budget x (days since ``start`` + 1) / (days in the period);
    pace = cumulative_spend / expected_spend (4 places, NULL without a positive
    budget); pacing_status is 'over' above 1 + ``band``, 'under' below 1 - ``band``,
    else 'on track'. Built on ``budget_utilization``'s rows, so no extra shuffle.
    """
    period_days = (_as_date_value(end) - _as_date_value(start)).days + 1
    used = budget_utilization(daily, budgets, start, end)
    elapsed = F.datediff(F.col("event_date"), _date(start)) + F.lit(1)
    budget = F.col("budget_usd").try_cast(RATIO_OPERAND)
    expected = F.when(budget > 0, budget * elapsed / F.lit(period_days))
    pace = F.round(F.try_divide(F.col("cumulative_spend").try_cast(RATIO_OPERAND), expected.cast(RATIO_OPERAND)), 4)
    status = (
        F.when(pace.isNull(), F.lit(None).cast("string"))
        .when(pace > F.lit(1 + band), F.lit("over"))
        .when(pace < F.lit(1 - band), F.lit("under"))
        .otherwise(F.lit("on track"))
    )
    return used.select(
        "campaign_id", "event_date", "cumulative_spend", "budget_usd",
        F.round(expected, 2).cast("double").alias("expected_spend"),
        pace.cast("double").alias("pace"),
        status.alias("pacing_status"),
    )


def _as_date_value(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
