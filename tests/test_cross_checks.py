"""Spark jobs against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from compare import compare

from adpulse.operators import duckdb_sql as D
from adpulse.plans import checks, ingest, marts, monitoring, reports

PAIRS = {
    "staged": (marts.staged_events, D.STAGE_AD_EVENTS_SQL),
    "daily": (marts.daily_performance_built, D.CAMPAIGN_PERFORMANCE_DAILY_SQL),
    "funnel": (marts.funnel_built, D.FUNNEL_ANALYSIS_SQL),
    "hourly_backfill": (ingest.hourly_metrics_backfill, D.BACKFILL_HOURLY_CAMPAIGN_METRICS_SQL),
    "funnel_backfill": (ingest.funnel_counts_backfill, D.BACKFILL_FUNNEL_STAGE_COUNTS_SQL),
    "negative_spend": (checks.negative_spend_rows, D.NEGATIVE_SPEND_ROWS_SQL),
    "duplicate_ids": (checks.duplicate_event_ids, D.DUPLICATE_EVENT_IDS_SQL),
    "unaccepted": (checks.unaccepted_values, D.UNACCEPTED_VALUES_SQL),
    "null_required": (checks.null_required_fields, D.NULL_REQUIRED_FIELDS_SQL),
    "replays": (checks.replayed_deliveries, D.REPLAYED_DELIVERIES_SQL),
    "measure_sums": (checks.measure_sums_by_type, D.MEASURE_SUMS_BY_TYPE_SQL),
    "health": (monitoring.classified_samples, D.CLASSIFY_STREAM_HEALTH_SQL),
    "run_history": (monitoring.run_history, D.QUERY_RUN_HISTORY_SQL),
    "reprice": (ingest.repriced_events, D.REPRICE_EVENTS_SQL),
    "platform_roas": (reports.platform_roas, D.PLATFORM_ROAS_SQL),
    "roas_trend": (reports.roas_trend, D.ROAS_TREND_SQL),
    "funnel_totals": (reports.funnel_totals, D.FUNNEL_TOTALS_SQL),
    "budget": (reports.budget_utilization, D.BUDGET_UTILIZATION_SQL),
    "kpi_summary": (reports.kpi_summary, D.KPI_SUMMARY_SQL),
    "kpi_change": (reports.kpi_period_change, D.KPI_PERIOD_CHANGE_SQL),
    "kpi_overview": (reports.kpi_overview, D.KPI_OVERVIEW_SQL),
    "top_platform": (reports.top_platform, D.TOP_PLATFORM_SQL),
    "campaign_totals": (reports.campaign_totals, D.CAMPAIGN_TOTALS_SQL),
    "top_campaigns": (reports.top_campaigns, D.TOP_CAMPAIGNS_BY_ROAS_SQL),
    "bottom_campaigns": (reports.bottom_campaigns, D.BOTTOM_CAMPAIGNS_BY_ROAS_SQL),
    "campaigns_ranked": (reports.campaigns_by_spend, D.CAMPAIGNS_RANKED_SQL),
    "search": (reports.campaigns_matching_meta, D.SEARCH_CAMPAIGNS_SQL),
    "recent_campaigns": (reports.recent_campaigns, D.RECENT_CAMPAIGNS_SQL),
    "recent_hourly": (reports.recent_hourly, D.RECENT_HOURLY_SQL),
    "funnel_preview": (reports.funnel_preview, D.FUNNEL_PREVIEW_SQL),
    "spend_by_platform": (reports.spend_by_platform, D.SPEND_BY_PLATFORM_SQL),
    "hourly_spend": (reports.hourly_spend_series, D.HOURLY_SPEND_SERIES_SQL),
    "funnel_steps": (reports.funnel_steps, D.FUNNEL_STEPS_SQL),
    "funnel_for_day": (reports.funnel_last_day, D.FUNNEL_FOR_DAY_SQL),
    "daily_google": (reports.daily_google, D.DAILY_FOR_PLATFORM_SQL),
    "ctr_flags": (reports.ctr_benchmark_flags, D.CTR_BENCHMARK_FLAGS_SQL),
    "rolling_roas": (reports.rolling_roas, D.ROLLING_ROAS_SQL),
    "metric_series": (reports.weekly_metric_series, D.METRIC_SERIES_SQL),
    "latest_samples": (monitoring.latest_samples, D.LATEST_STATUS_SAMPLES_SQL),
    "current_health": (monitoring.current_health, D.CURRENT_STREAM_HEALTH_SQL),
    "status_summary": (monitoring.status_summary, D.STREAM_STATUS_SUMMARY_SQL),
    "data_checks": (checks.data_checks, D.RUN_DATA_CHECKS_SQL),
    "quarantine": (marts.quarantined_events, D.QUARANTINE_INVALID_EVENTS_SQL),
    "refresh": (marts.refresh_daily_mart, D.REFRESH_DAILY_MART_DATES_SQL),
    "decode": (ingest.decoded_messages, D.DECODE_AD_MESSAGES_SQL),
    "raw_stream": (ingest.raw_stream_replay, D.INGEST_RAW_STREAM_SQL),
    "hourly_stream": (ingest.hourly_stream_replay, D.HOURLY_CAMPAIGN_METRICS_STREAM_SQL),
    "dedup_stream": (ingest.hourly_dedup_stream_replay, D.HOURLY_METRICS_DEDUP_STREAM_SQL),
    "funnel_stream": (ingest.funnel_stream_replay, D.FUNNEL_STAGE_COUNTS_STREAM_SQL),
    "daily_series": (reports.daily_metric_series, D.DAILY_METRIC_SERIES_SQL),
    "renames": (checks.campaign_renames, D.CAMPAIGN_RENAMES_SQL),
    "batch_status": (monitoring.batch_status, D.BATCH_STATUS_FROM_PROGRESS_SQL),
    "formatted_report": (reports.formatted_campaign_report, D.FORMATTED_CAMPAIGN_REPORT_SQL),
    "lateness": (monitoring.lateness_profile, D.LATENESS_PROFILE_SQL),
    "funnel_refresh": (marts.refresh_funnel_mart, D.REFRESH_FUNNEL_MART_DATES_SQL),
    "budget_pacing": (reports.budget_pacing, D.BUDGET_PACING_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, tables_root, tables, name):
    job, sql = PAIRS[name]
    base = f"{tables_root}/{tables}"
    assert compare(job(spark, base), base, sql) == []
