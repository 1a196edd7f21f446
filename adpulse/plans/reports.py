"""Report jobs over the daily mart, the funnel mart and the hourly backfill.

Each job takes ``(spark, base)``, the folder of landed tables, and computes the
marts it needs from them. Given ``warehouse``, the folder ``build_marts`` writes
to, a job reads the stored marts instead (their date partitions prune the scan),
so reports never repeat the deduplication of the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import campaign_analysis, reports
from adpulse.operators.budgets import reallocate_budgets
from adpulse.operators.marts import DAILY_COLUMNS, FUNNEL_COLUMNS
from adpulse.operators.windows import hourly_campaign_metrics
from adpulse.plans import settings as S
from adpulse.plans.marts import daily_performance, funnel, staged_events
from adpulse.session import use_utc
from adpulse.sources import tables
from adpulse.sources.warehouse import mart_start, read_mart


def _daily(
    spark: SparkSession, base: str, warehouse: str | None, as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS
) -> DataFrame:
    """The daily mart, back to ``days`` before ``as_of`` at least. A stored mart that starts later is refused."""
    if warehouse is None:
        return daily_performance(spark, base, as_of, max(days, S.LOOKBACK_DAYS))
    use_utc(spark)
    first = mart_start(spark, warehouse)
    if days > S.LOOKBACK_DAYS and first is not None and first > as_of - dt.timedelta(days=days):
        raise ValueError(f"the mart in {warehouse} starts on {first}; build it with {days} days or more")
    return spark.read.parquet(f"{warehouse}/campaign_performance_daily").select(*DAILY_COLUMNS)


def _funnel(spark: SparkSession, base: str, warehouse: str | None) -> DataFrame:
    if warehouse is None:
        return funnel(spark, base)
    use_utc(spark)
    return spark.read.parquet(f"{warehouse}/funnel_analysis").select(*FUNNEL_COLUMNS)


def _hourly(spark: SparkSession, base: str, warehouse: str | None, since=None) -> DataFrame:
    """The hourly metrics the stream stored, or a backfill of the windows starting at ``since`` or later."""
    use_utc(spark)
    if warehouse is not None:
        return read_mart(spark, f"{warehouse}/hourly_campaign_metrics", schemas.HOURLY_METRICS)
    raw = tables.raw_ad_events(spark, base)
    # A window holds no event from before its start.
    return hourly_campaign_metrics(raw if since is None else raw.where(F.col("event_ts") >= F.lit(since)))


def _staged(spark: SparkSession, base: str, warehouse: str | None) -> DataFrame:
    if warehouse is None:
        return staged_events(spark, base)
    use_utc(spark)
    return spark.read.parquet(f"{warehouse}/stg_ad_events")


def kpi_summary(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, days: int = S.KPI_DAYS
) -> DataFrame:
    return reports.kpi_summary(_daily(spark, base, warehouse, as_of, days), as_of, days)


def kpi_period_change(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, days: int = S.KPI_DAYS
) -> DataFrame:
    return reports.kpi_period_change(_daily(spark, base, warehouse, as_of, 2 * days - 1), as_of, days)


def kpi_overview(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, days: int = S.KPI_DAYS
) -> DataFrame:
    return reports.kpi_overview(_daily(spark, base, warehouse, as_of, 2 * days - 1), as_of, days)


def top_platform(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.top_platform(_daily(spark, base, warehouse))


def campaign_totals(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, target: float = S.ROAS_TARGET
) -> DataFrame:
    return reports.campaign_totals(_daily(spark, base, warehouse, as_of), target)


def top_campaigns(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.top_campaigns(campaign_totals(spark, base, warehouse), 3)


def bottom_campaigns(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.bottom_campaigns(campaign_totals(spark, base, warehouse), 2)


def campaigns_by_spend(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.sort_campaigns(campaign_totals(spark, base, warehouse), "total_spend_usd", True)


def campaigns_matching_meta(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.search_campaigns(campaign_totals(spark, base, warehouse), "META")


def recent_campaigns(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS
) -> DataFrame:
    return reports.recent_campaigns(_daily(spark, base, warehouse, as_of, days), as_of, days, 5000)


def recent_hourly(
    spark: SparkSession, base: str, warehouse: str | None = None, now=S.REPORT_NOW, hours: int = S.RECENT_HOURS
) -> DataFrame:
    return reports.recent_hourly(_hourly(spark, base, warehouse, now - dt.timedelta(hours=hours)), now, hours, 1000)


def funnel_preview(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.funnel_preview(_funnel(spark, base, warehouse), 5)


def platform_roas(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.platform_roas(_daily(spark, base, warehouse), S.ROAS_TARGET)


def spend_by_platform(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.spend_by_platform(_daily(spark, base, warehouse))


def roas_trend(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.roas_trend(_daily(spark, base, warehouse))


def hourly_spend_series(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.hourly_spend_series(_hourly(spark, base, warehouse))


def funnel_totals(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.funnel_totals(_funnel(spark, base, warehouse), "all")


def funnel_steps(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.funnel_steps(_funnel(spark, base, warehouse))


def funnel_last_day(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.funnel_for_day(_funnel(spark, base, warehouse), S.AS_OF)


def daily_google(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.filter_platform(_daily(spark, base, warehouse), "google")


def formatted_campaign_report(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.format_report(campaign_totals(spark, base, warehouse))


def budget_utilization(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.budget_utilization(
        _daily(spark, base, warehouse), tables.campaigns(spark, base), S.PERIOD_START, S.PERIOD_END
    )


def rolling_roas(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.rolling_roas(_daily(spark, base, warehouse), 7)


def weekly_metric_series(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.metric_series(_staged(spark, base, warehouse), S.PERIOD_START, S.PERIOD_END, grain="week")


def ctr_benchmark_flags(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return reports.flag_ctr_benchmark(_daily(spark, base, warehouse), S.CTR_BENCHMARK)


def daily_metric_series(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The eleven campaign metrics per day and platform over the reporting period."""
    return reports.metric_series(_staged(spark, base, warehouse), S.PERIOD_START, S.PERIOD_END, grain="day")


def budget_pacing(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Cumulative spend per campaign and date against a linear pace of its budget over the period."""
    return reports.budget_pacing(
        _daily(spark, base, warehouse), tables.campaigns(spark, base), S.PERIOD_START, S.PERIOD_END
    )


def budget_reallocation(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, max_change: float = S.MAX_BUDGET_CHANGE
) -> DataFrame:
    """Proposed budgets: the same total, moved within limits to the campaigns of highest ROAS."""
    return reallocate_budgets(_daily(spark, base, warehouse, as_of), tables.campaigns(spark, base), max_change)


def campaign_alerts(spark: SparkSession, base: str, warehouse: str | None = None, start=S.PERIOD_START, end=S.PERIOD_END) -> DataFrame:
    """Campaigns whose daily volume, spend or revenue breaks from their own past week."""
    return campaign_analysis.campaign_alerts(_staged(spark, base, warehouse), start, end)


def marginal_roas(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """What one more dollar of daily spend brings each campaign."""
    return campaign_analysis.marginal_roas(_daily(spark, base, warehouse))


def roas_change_drivers(
    spark: SparkSession, base: str, warehouse: str | None = None, as_of=S.AS_OF, days: int = S.KPI_DAYS
) -> DataFrame:
    """The change in overall ROAS between two periods, explained by campaign."""
    return campaign_analysis.roas_change_drivers(_daily(spark, base, warehouse, as_of, 2 * days - 1), as_of, days)
