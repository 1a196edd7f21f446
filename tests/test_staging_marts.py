"""Staging and marts on a small hand-built history with planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import raw_rows, ts

from adpulse.operators import marts, staging

AS_OF = dt.date(2024, 1, 30)
DIMS = {
    "c1": dict(campaign_name="Winter Launch", country="US", device="mobile", ad_format="video"),
    "c2": dict(campaign_name="Cart Reminder", country="UK", device="desktop", ad_format="image"),
    "c3": dict(campaign_name="50% Off Keywords", country="DE", device="tablet", ad_format="search"),
}


def row(n, event_id, event_type, text, campaign, platform, impressions=None, clicks=None,
        conversions=None, spend=None, revenue=None):
    return dict(
        event_id=event_id, event_type=event_type, timestamp=text, campaign_id=campaign,
        platform=platform, impressions=impressions, clicks=clicks, conversions=conversions,
        spend_usd=spend, revenue_usd=revenue, ingested_at=ts(f"2024-02-01T00:00:{n:02d}"),
        topic="ad_events", partition=0, offset=n, kafka_timestamp=ts(f"2024-02-01T00:00:{n:02d}"),
        **DIMS[campaign],
    )


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        row(1, "a", "impression", "2024-01-30T10:02:00Z", "c1", "meta", 100, spend=1.00),
        row(2, "a", "impression", "2024-01-30T10:02:00Z", "c1", " META ", 200, spend=2.00),
        row(3, "b", "click", "2024-01-30T10:05:00+00:00", "c1", "meta", 200, 1, spend=1.50),
        row(4, "c", "conversion", "2024-01-30T10:58:00.123456Z", "c1", "meta", 200, 1, 1, 1.50, 15.00),
        row(5, "d", "impression", "2024-01-30T11:00:00Z", "c2", "google", 50, spend=1.005),
        row(6, "d", "impression", "2024-01-30T11:00:00Z", "c2", None, 999, spend=9.00),
        row(7, "e", "conversion", "2024-01-30T12:00:00Z", "c3", "tiktok", conversions=1, revenue=8.00),
        row(8, None, "click", "2024-01-30T12:00:00Z", "c1", "meta", clicks=1, spend=1.00),
        row(9, "f", "checkout", "2024-01-30T12:00:00Z", "c1", "meta", spend=-1.00),
        row(10, "g", "click", "not-a-time", "c1", "meta", clicks=1, spend=1.00),
        row(11, "h", "click", "2023-12-31T00:00:00Z", "c1", "meta", clicks=1, spend=0.50),
        row(12, "i", "click", "2023-12-30T23:59:59Z", "c1", "meta", clicks=1, spend=0.50),
    ]
    return raw_rows(spark, rows)


def test_staging_keeps_latest_valid_copy(history):
    staged = {r.event_id: r for r in staging.stage_events(history).collect()}
    assert sorted(staged) == ["a", "b", "c", "d", "e", "g", "h", "i"]
    assert staged["a"].impressions == 200 and staged["a"].platform == "meta"
    # The newer copy of d has no platform, so the older valid one survives.
    assert staged["d"].impressions == 50 and staged["d"].platform == "google"
    assert staged["g"].event_ts is None and staged["g"].event_date is None
    assert staged["c"].event_hour == 10
    assert staged["e"].spend_usd == 0.0 and staged["e"].impressions == 0


def test_daily_mart_values(history):
    daily = marts.campaign_performance_daily(staging.stage_events(history), AS_OF, 30, 3.0)
    got = {(r.event_date.isoformat(), r.campaign_id): r for r in daily.collect()}
    assert sorted(got) == [("2023-12-31", "c1"), ("2024-01-30", "c1"), ("2024-01-30", "c2"), ("2024-01-30", "c3")]
    c1 = got[("2024-01-30", "c1")]
    assert (c1.total_impressions, c1.total_clicks, c1.total_conversions) == (600, 2, 1)
    assert (c1.total_spend_usd, c1.total_revenue_usd) == (5.0, 15.0)
    assert (c1.ctr, c1.cvr, c1.roas, c1.cpm, c1.cpc, c1.cpa) == (0.0033, 0.5, 3.0, 8.3333, 2.5, 5.0)
    assert c1.meets_roas_target is True and c1.event_count == 3
    c2 = got[("2024-01-30", "c2")]
    # 1.005 rounds half away from zero on its decimal value.
    assert c2.total_spend_usd == 1.01 and c2.cpm == 20.1 and c2.cvr is None and c2.roas == 0.0
    c3 = got[("2024-01-30", "c3")]
    assert c3.roas is None and c3.meets_roas_target is None and c3.cpa == 0.0
    edge = got[("2023-12-31", "c1")]
    assert edge.ctr is None and edge.cvr == 0.0 and edge.cpc == 0.5 and edge.meets_roas_target is False


def test_lookback_spans_days_plus_one_dates(history):
    daily = marts.campaign_performance_daily(staging.stage_events(history), AS_OF, 7, 3.0)
    assert {r.event_date for r in daily.collect()} == {AS_OF}


def test_funnel_mart_values(history):
    funnel = marts.funnel_analysis(staging.stage_events(history))
    got = {(r.event_date, r.campaign_id): r for r in funnel.collect()}
    assert len(got) == 6
    nodate = got[(None, "c1")]
    assert (nodate.impressions, nodate.clicks, nodate.conversions) == (0, 1, 0)
    assert nodate.dropped_at_impression == -1 and nodate.pct_dropped_at_click == 1.0
    c1 = got[(AS_OF, "c1")]
    assert (c1.impressions, c1.clicks, c1.conversions) == (200, 1, 1)
    assert (c1.impression_to_click_rate, c1.click_to_conversion_rate, c1.overall_conversion_rate) == (0.005, 1.0, 0.005)
    assert (c1.pct_dropped_at_impression, c1.pct_dropped_at_click) == (0.995, 0.0)
    c3 = got[(AS_OF, "c3")]
    assert c3.dropped_at_click == -1 and c3.pct_dropped_at_click is None


def test_marts_from_stage_sums_equal_direct_marts(history):
    staged = staging.stage_events(history)
    sums = marts.segment_stage_sums(staged)
    assert sorted(marts.daily_from_stage_sums(sums, AS_OF).collect()) == sorted(
        marts.campaign_performance_daily(staged, AS_OF).collect()
    )
    assert sorted(marts.funnel_from_stage_sums(sums).collect(), key=str) == sorted(
        marts.funnel_analysis(staged).collect(), key=str
    )


def test_quarantine_reasons_and_law(history):
    q = staging.quarantine_invalid_events(history)
    reasons = sorted((r.offset, r.reason) for r in q.collect())
    assert reasons == [(1, "superseded"), (6, "missing_platform"), (8, "missing_event_id"), (9, "bad_event_type")]
    assert q.count() + staging.stage_events(history).count() == history.count()


def test_identical_replays_keep_one_copy(spark):
    base = row(1, "x", "click", "2024-01-30T10:00:00Z", "c1", "meta", clicks=1, spend=0.2)
    raw = raw_rows(spark, [base, dict(base), dict(base)])
    assert staging.stage_events(raw).count() == 1
    q = staging.quarantine_invalid_events(raw)
    assert [r.reason for r in q.collect()] == ["superseded", "superseded"]


def test_tied_copies_pick_the_same_winner_for_any_partitioning(spark):
    # Made-up copies of one delivery that tie on ingest time and position but differ.
    a = row(1, "x", "click", "2024-01-30T10:00:00Z", "c1", "meta", clicks=1, spend=0.2)
    b = dict(a, campaign_name="Renamed", spend_usd=0.3)
    c = dict(a, campaign_name=None)
    raw = raw_rows(spark, [a, b, c])
    winners = {
        tuple(staging.stage_events(raw.repartition(n)).collect()[0]) for n in (1, 2, 3, 5)
    }
    assert len(winners) == 1
    kept = staging.stage_events(raw).collect()[0]
    quarantined = staging.quarantine_invalid_events(raw).collect()
    assert len(quarantined) == 2
    assert kept.campaign_name not in {r.campaign_name for r in quarantined} or kept.campaign_name is None


def test_touched_dates_refresh_equals_full_rebuild(spark, history):
    since = ts("2024-02-01T00:00:06")
    dates = marts.touched_dates(history, since)
    # Valid rows from offset 7 on touch ids e, g, h and i; g has no readable date.
    assert sorted(r.event_date for r in dates.collect()) == [dt.date(2023, 12, 30), dt.date(2023, 12, 31), AS_OF]
    fresh = marts.daily_for_dates(history, dates, AS_OF, 30, 3.0).collect()
    full = marts.campaign_performance_daily(staging.stage_events(history), AS_OF, 30, 3.0)
    wanted = [r for r in full.collect() if r.event_date in {dt.date(2023, 12, 31), AS_OF}]
    assert sorted(fresh) == sorted(wanted)


def test_two_step_funnel_equals_one_step(history):
    staged = staging.stage_events(history)
    two_step = marts.funnel_rates(marts.pivot_funnel(marts.funnel_stage_totals(staged)))
    assert sorted(two_step.collect(), key=str) == sorted(marts.funnel_analysis(staged).collect(), key=str)


def test_single_checks_return_violations(spark, history):
    from pyspark.sql import functions as F

    from adpulse.functions.metrics import with_efficiency_metrics
    from adpulse.operators import quality

    assert quality.check_not_null(history, "event_id").count() == 1
    assert quality.check_not_null(history, "platform").count() == 1
    dup = {r.event_id: r.n_rows for r in quality.check_unique(history, "event_id").collect()}
    assert dup == {"a": 2, "d": 2}
    bad = {r.platform: r.row_count for r in quality.check_accepted_values(history, "platform", ["meta", "google", "tiktok"]).collect()}
    assert bad == {" META ": 1}
    assert [r.offset for r in quality.check_expression(history, F.col("spend_usd") >= 0).collect()] == [9]
    sums = spark.createDataFrame([(100, 4, 1, 2.0, 9.0)], "i long, c long, v long, s double, r double")
    m = with_efficiency_metrics(sums, impressions="i", clicks="c", conversions="v", spend="s", revenue="r").collect()[0]
    assert (m.ctr, m.cvr, m.roas, m.cpm, m.cpc, m.cpa) == (0.04, 0.25, 4.5, 20.0, 0.5, 2.0)


def test_staging_matches_brute_force_on_random_histories(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    types = st.sampled_from(["impression", "click", "conversion", "Click", " impression", None])
    platforms = st.sampled_from(["meta", " META ", "", None, "google"])
    rows = st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), types, platforms, st.integers(0, 5), st.integers(0, 3)),
        min_size=1, max_size=40,
    )

    @settings(max_examples=8, deadline=None)
    @given(rows)
    def check(history):
        # Made-up deliveries; positions are unique, so no two rows tie on the order.
        raw = raw_rows(spark, [
            dict(event_id=e, event_type=t, platform=p, timestamp="2025-05-01T00:00:00Z", campaign_id="c1",
                 ingested_at=ts(f"2025-05-02T00:00:0{s}"), topic=f"t{k}", partition=0, offset=n,
                 kafka_timestamp=ts("2025-05-02T00:00:00"))
            for n, (e, t, p, s, k) in enumerate(history)
        ])
        got = {r.event_id: r.platform for r in staging.stage_events(raw).collect()}
        best = {}
        for n, (e, t, p, s, k) in enumerate(history):
            if e is None or p is None or t not in ("impression", "click", "conversion"):
                continue
            key = (s, f"t{k}", 0, n)
            if e not in best or key > best[e][0]:
                best[e] = (key, p)
        assert got == {e: p.strip().lower() for e, (_, p) in best.items()}
        kept = staging.stage_events(raw).count()
        assert kept + staging.quarantine_invalid_events(raw).count() == len(history)

    check()
