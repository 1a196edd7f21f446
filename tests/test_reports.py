"""Reports over small hand-built marts: ties, empty input, NULL groups and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from adpulse.operators import reports

D = dt.date
DAILY_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("event_date", T.DateType()), ("platform", T.StringType()), ("campaign_id", T.StringType()),
        ("campaign_name", T.StringType()), ("country", T.StringType()), ("device", T.StringType()),
        ("ad_format", T.StringType()), ("total_impressions", T.LongType()), ("total_clicks", T.LongType()),
        ("total_conversions", T.LongType()), ("total_spend_usd", T.DoubleType()),
        ("total_revenue_usd", T.DoubleType()), ("ctr", T.DoubleType()), ("cvr", T.DoubleType()),
        ("roas", T.DoubleType()), ("cpm", T.DoubleType()), ("cpc", T.DoubleType()), ("cpa", T.DoubleType()),
        ("meets_roas_target", T.BooleanType()), ("event_count", T.LongType()),
    ]]
)


def daily_row(date, platform, cid, name, impressions, clicks, conversions, spend, revenue, country="US"):
    ctr = round(clicks / impressions, 4) if impressions else None
    return (date, platform, cid, name, country, "mobile", "video", impressions, clicks, conversions,
            spend, revenue, ctr, None, None, None, None, None, None, 1)


@pytest.fixture(scope="module")
def daily(spark):
    rows = [
        daily_row(D(2025, 5, 31), "meta", "c1", "Winter Launch", 1000, 20, 2, 10.0, 50.0),
        daily_row(D(2025, 5, 30), "meta", "c1", "Old Name", 500, 10, 1, 5.0, 10.0),
        daily_row(D(2025, 5, 24), "google", "c2", "50% Off Keywords", 400, 8, 1, 4.0, 2.0),
        daily_row(D(2025, 5, 20), "tiktok", "c3", "First Order Discount Nationwide", 100, 1, 0, 1.0, 0.0),
        daily_row(D(2025, 5, 31), "tiktok", "c4", "Metal Garden Boards", 100, 2, 1, 2.0, 8.0),
        daily_row(D(2025, 5, 31), "google", None, "Unknown", 10, 0, 0, 0.0, 0.0),
    ]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_kpi_summary_and_empty_input(spark, daily):
    k = reports.kpi_summary(daily, D(2025, 5, 31), 7).collect()[0]
    # Dates 2025-05-24 .. 2025-05-31 (8 dates) count.
    assert (k.total_spend, k.total_revenue, k.total_impressions) == (21.0, 70.0, 2010)
    assert k.overall_roas == 3.333 and k.avg_ctr == round(40 / 2010, 4) and k.top_platform == "meta"
    empty = reports.kpi_summary(daily.limit(0), D(2025, 5, 31), 7).collect()[0]
    assert tuple(empty) == (0.0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, "meta")
    with pytest.raises(ValueError):
        reports.kpi_summary(daily, D(2025, 5, 31), 31)


def test_kpi_period_change_and_overview(spark, daily):
    ch = reports.kpi_period_change(daily, D(2025, 5, 31), 7).collect()[0]
    # Current 05-25..05-31: spend 17, revenue 68; previous 05-18..05-24: spend 5, revenue 2.
    assert ch.spend_change_pct == 240.0 and ch.revenue_change_pct == 3300.0
    assert ch.roas_change_pct == round(100 * (68 / 17 - 0.4) / 0.4, 1)
    ov = reports.kpi_overview(daily, D(2025, 5, 31), 7).collect()[0]
    assert tuple(ov)[:9] == tuple(reports.kpi_summary(daily, D(2025, 5, 31), 7).collect()[0])
    assert tuple(ov)[9:] == tuple(ch)


def test_top_platform_ties_and_default(spark):
    rows = [daily_row(D(2025, 5, 1), p, "c", "n", 1, 0, 0, 1.0, 5.0) for p in ("tiktok", "google")]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    assert tuple(reports.top_platform(df).collect()[0]) == ("google", 5.0)
    assert tuple(reports.top_platform(df.limit(0)).collect()[0]) == ("meta", 0.0)


def test_campaign_totals(spark, daily):
    t = {r.campaign_id: r for r in reports.campaign_totals(daily).collect()}
    c1 = t["c1"]
    assert c1.campaign_name == "Winter Launch" and c1.total_spend_usd == 15.0
    assert c1.roas == 4.0 and c1.meets_roas_target is True and c1.status == "On Target"
    assert t["c3"].cvr == 0.0 and t["c3"].status == "Below Target"
    assert None in t and t[None].roas == 0.0  # spend floored at 1


def test_top_bottom_and_ranking(spark, daily):
    totals = reports.campaign_totals(daily)
    top = [(r.rank, r.campaign_id) for r in reports.top_campaigns(totals, 3).collect()]
    assert top == [(1, "c1"), (2, "c4"), (3, "c2")]
    bottom = [(r.rank, r.campaign_id) for r in reports.bottom_campaigns(totals, 2).collect()]
    assert bottom == [(1, "c3"), (2, None)]
    ranked = sorted((r.position, r.campaign_id) for r in reports.sort_campaigns(totals, "total_spend_usd").collect())
    assert [c for _, c in ranked] == ["c1", "c2", "c4", "c3", None]
    with pytest.raises(ValueError):
        reports.sort_campaigns(totals, "campaign_name")


def test_search_is_literal_and_case_blind(spark, daily):
    totals = reports.campaign_totals(daily)
    assert {r.campaign_id for r in reports.search_campaigns(totals, "META").collect()} == {"c1", "c4"}
    assert {r.campaign_id for r in reports.search_campaigns(totals, "%").collect()} == {"c2"}
    assert {r.campaign_id for r in reports.search_campaigns(totals, "_").collect()} == set()
    assert reports.search_campaigns(totals, "").count() == totals.count()


def test_platform_rollups(spark, daily):
    pr = {r.platform: r for r in reports.platform_roas(daily).collect()}
    assert pr["meta"].roas == 4.0 and pr["meta"].row_count == 2 and pr["meta"].above_target
    sp = {r.platform: r for r in reports.spend_by_platform(daily).collect()}
    assert sp["tiktok"].display_name == "TikTok" and sp["meta"].spend_share_pct == round(100 * 15 / 22, 1)
    zero = spark.createDataFrame([daily_row(D(2025, 5, 1), "meta", "c", "n", 1, 0, 0, 0.0, 0.0)], DAILY_SCHEMA)
    assert reports.spend_by_platform(zero).collect()[0].spend_share_pct is None


def test_roas_trend_and_rolling(spark, daily):
    trend = {r.event_date: r for r in reports.roas_trend(daily).collect()}
    assert trend[D(2025, 5, 31)].roas_all == round(58 / 12, 3) and trend[D(2025, 5, 31)].roas_snapchat == 0.0
    rolling = {(r.platform, r.event_date): r for r in reports.rolling_roas(daily).collect()}
    assert rolling[("meta", D(2025, 5, 31))].roas_7d == 4.0
    assert rolling[("tiktok", D(2025, 5, 31))].spend_7d == 2.0  # 05-20 is 11 days back


def test_budget_utilization(spark, daily):
    budgets = spark.createDataFrame([("c1", 20.0), ("c2", None)], "campaign_id string, budget_usd double")
    rows = {(r.campaign_id, r.event_date): r for r in
            reports.budget_utilization(daily, budgets, D(2025, 5, 1), D(2025, 5, 31)).collect()}
    r = rows[("c1", D(2025, 5, 31))]
    assert (r.spend, r.cumulative_spend, r.remaining_usd, r.utilization, r.over_budget) == (10.0, 15.0, 5.0, 0.75, False)
    assert rows[("c2", D(2025, 5, 24))].utilization is None and rows[("c2", D(2025, 5, 24))].over_budget is None
    assert rows[("c4", D(2025, 5, 31))].budget_usd is None


def test_recent_lists_are_capped_and_numbered(spark, daily):
    recent = reports.recent_campaigns(daily, D(2025, 5, 31), 30, 3).collect()
    assert [r.position for r in recent] == [1, 2, 3]
    assert [r.campaign_id for r in recent] == ["c1", "c4", None]
    with pytest.raises(ValueError):
        reports.recent_campaigns(daily, D(2025, 5, 31), 91)


def test_funnel_views(spark):
    funnel = spark.createDataFrame(
        [(D(2025, 5, 31), "meta", "c1", "A name that is certainly longer than 22", 100, 10, 2, 0.1, 0.2, 0.02, 90, 8, 0.9, 0.8),
         (D(2025, 5, 30), "google", "c2", "Short", 50, 0, 0, 0.0, None, 0.0, 50, 0, 1.0, None)],
        "event_date date, platform string, campaign_id string, campaign_name string, impressions bigint, "
        "clicks bigint, conversions bigint, impression_to_click_rate double, click_to_conversion_rate double, "
        "overall_conversion_rate double, dropped_at_impression bigint, dropped_at_click bigint, "
        "pct_dropped_at_impression double, pct_dropped_at_click double",
    )
    steps = [tuple(r) for r in reports.funnel_steps(funnel).collect()]
    assert steps == [(1, "Impressions", 150, 1.0, None), (2, "Clicks", 10, 10 / 150, 1 - 10 / 150),
                     (3, "Conversions", 2, 2 / 150, 1 - 2 / 10)]
    totals = reports.funnel_totals(funnel, "google").collect()[0]
    assert tuple(totals) == (50, 0, 0, 0.0, 0.0, 0.0)
    assert tuple(reports.funnel_totals(funnel.limit(0)).collect()[0]) == (0, 0, 0, 0.0, 0.0, 0.0)
    preview = reports.funnel_preview(funnel).collect()
    assert preview[0].name == "A name that is certain…" and preview[1].name == "Short"
    assert reports.funnel_for_day(funnel, D(2025, 5, 30)).count() == 1


def test_format_report(spark, daily):
    text = {r.campaign_id: r for r in reports.format_report(reports.campaign_totals(daily)).collect()}
    c1 = text["c1"]
    assert (c1.platform_label, c1.spend_text, c1.revenue_text, c1.impressions_text) == ("Meta", "$15.00", "$60.00", "1,500")
    assert (c1.ctr_text, c1.cvr_text, c1.roas_text) == ("2.0%", "10.0%", "4.00x")


def test_campaign_renames_against_brute_force(spark, tables_root):
    from collections import defaultdict

    from adpulse.operators import quality
    from adpulse.sources import tables

    raw = tables.raw_ad_events(spark, f"{tables_root}/odd")
    got = {(r.campaign_id, r.campaign_name): (r.names, r.rows) for r in quality.campaign_renames(raw).collect()}
    names, rows = defaultdict(set), defaultdict(int)
    for r in raw.select("campaign_id", "campaign_name").collect():
        if r.campaign_id is not None and r.campaign_name is not None:
            names[r.campaign_id].add(r.campaign_name)
            rows[(r.campaign_id, r.campaign_name)] += 1
    want = {(cid, n): (len(ns), rows[(cid, n)]) for cid, ns in names.items() if len(ns) > 1 for n in ns}
    assert got == want and len(want) > 0


def test_metric_series_grains(spark):
    from conftest import raw_rows, ts

    from adpulse.operators import staging

    raw = raw_rows(spark, [
        dict(event_id=f"e{i}", event_type="impression", timestamp=t, platform="meta", impressions=10,
             spend_usd=0.5, ingested_at=ts("2025-06-01T00:00:00"), topic="t", partition=0, offset=i,
             kafka_timestamp=ts("2025-06-01T00:00:00"))
        for i, t in enumerate(["2025-05-04T23:00:00Z", "2025-05-05T01:00:00Z", "2025-05-11T12:00:00Z"])
    ])
    staged = staging.stage_events(raw)
    weeks = {r.period_start: r for r in reports.metric_series(staged, D(2025, 5, 1), D(2025, 5, 31)).collect()}
    # 2025-05-04 is a Sunday (week of Monday 04-28); 05-05 and 05-11 share the week of 05-05.
    assert sorted(weeks) == [D(2025, 4, 28), D(2025, 5, 5)]
    assert weeks[D(2025, 5, 5)].total_impressions == 20 and weeks[D(2025, 5, 5)].cpm == 50.0
    days = reports.metric_series(staged, D(2025, 5, 1), D(2025, 5, 31), grain="day").count()
    assert days == 3


def test_global_positions_match_a_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("double").alias("v"), F.format_string("k%05d", "id").alias("k")
    ).repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()]
    got = reports.global_positions(df, order).select("k", "position")
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order))).select("k", "position")
    assert got.count() == 5000
    assert got.exceptAll(want).count() == 0


def test_sum_by_treats_missing_and_non_numeric_as_zero(spark):
    # Made-up measures in text form, including junk.
    df = spark.createDataFrame(
        [("a", "1.5"), ("a", None), ("a", "NaN"), ("a", "abc"), ("b", None), ("b", "2")],
        "k string, v string",
    )
    got = {r.k: r.v for r in reports.sum_by(df, ["k"], ["v"]).collect()}
    assert got == {"a": 1.5, "b": 2.0}


def test_metric_series_hour_grain_and_filters(spark):
    from conftest import raw_rows, ts

    from adpulse.operators import staging

    raw = raw_rows(spark, [
        dict(event_id=f"e{i}", event_type="click", timestamp=t, platform=p, campaign_id=c, clicks=1,
             spend_usd=0.25, ingested_at=ts("2025-06-01T00:00:00"), topic="t", partition=0, offset=i,
             kafka_timestamp=ts("2025-06-01T00:00:00"))
        for i, (t, p, c) in enumerate([
            ("2025-05-04T10:15:00Z", "meta", "c1"), ("2025-05-04T10:45:00Z", "meta", "c1"),
            ("2025-05-04T11:05:00Z", "meta", "c2"), ("2025-05-04T10:20:00Z", "google", "c1"),
        ])
    ])
    staged = staging.stage_events(raw)
    hours = reports.metric_series(staged, D(2025, 5, 1), D(2025, 5, 31), grain="hour", platform="meta").collect()
    assert sorted((r.period_start.hour, r.total_clicks, r.cpc) for r in hours) == [(10, 2, 0.25), (11, 1, 0.25)]
    one = reports.metric_series(staged, D(2025, 5, 1), D(2025, 5, 31), grain="day", campaign="c2").collect()
    assert [(r.platform, r.total_spend_usd) for r in one] == [("meta", 0.25)]
    with pytest.raises(ValueError):
        reports.metric_series(staged, D(2025, 5, 1), D(2025, 5, 31), grain="month")


def test_reports_on_an_empty_mart(spark, daily):
    empty = daily.limit(0)
    totals = reports.campaign_totals(empty)
    assert totals.count() == 0
    assert reports.sort_campaigns(totals).count() == 0
    assert reports.top_campaigns(totals).count() == 0
    assert reports.platform_roas(empty).count() == 0
    assert reports.spend_by_platform(empty).count() == 0
    assert reports.roas_trend(empty).count() == 0
    assert reports.rolling_roas(empty).count() == 0
    assert reports.recent_campaigns(empty, D(2025, 5, 31)).count() == 0
    assert reports.format_report(totals).count() == 0
    budgets = spark.createDataFrame([("c1", 10.0)], "campaign_id string, budget_usd double")
    assert reports.budget_utilization(empty, budgets, D(2025, 5, 1), D(2025, 5, 31)).count() == 0
    change = reports.kpi_period_change(empty, D(2025, 5, 31)).collect()[0]
    assert tuple(change) == (None, None, None)


def test_budget_pacing(spark, daily):
    budgets = spark.createDataFrame([("c1", 31.0), ("c2", None), ("c4", 0.0)], "campaign_id string, budget_usd double")
    rows = {(r.campaign_id, r.event_date): r for r in
            reports.budget_pacing(daily, budgets, D(2025, 5, 1), D(2025, 5, 31)).collect()}
    c1 = rows[("c1", D(2025, 5, 30))]
    # 30 of 31 days elapsed: expected 30.00; spent 5.00 so far.
    assert (c1.expected_spend, c1.pace, c1.pacing_status) == (30.0, round(5 / 30, 4), "under")
    assert rows[("c2", D(2025, 5, 24))].pacing_status is None
    assert rows[("c4", D(2025, 5, 31))].pace is None
