"""Stored staged events, published marts and latency summaries: equal to a rebuild, whatever the order of work."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import new_database
from pyspark.sql import functions as F

from adpulse.operators import marts, monitoring, staging
from adpulse.plans import marts as jobs
from adpulse.plans import monitoring as health
from adpulse.sources import publishing, staged_store, tables


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).count() == 0 == b.select(*a.columns).exceptAll(a).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_deliveries_equal_staging_everything(spark, tables_root, tmp_path, folder):
    raw = tables.raw_ad_events(spark, f"{tables_root}/{folder}")
    database, location = new_database(), str(tmp_path)
    parts = [raw.where(F.pmod(F.xxhash64("offset", "event_type"), F.lit(3)) == k) for k in range(3)]
    staged_store.create_store(parts[2], location, database, buckets=4)
    before = staged_store.read_store(spark, database).select("event_id", "event_date").collect()
    changes = staged_store.merge_deliveries(parts[0], location, database, buckets=4).collect()
    staged_store.merge_deliveries(parts[1], location, database, buckets=4)
    assert same(staged_store.read_store(spark, database), staging.stage_events(raw))

    dates = {r.event_id: r.event_date for r in before}
    touched = {r.event_id for r in staging.filter_valid_events(parts[0]).select("event_id").collect()}
    assert {r.event_id for r in changes} == touched and len(changes) == len(touched)
    for r in changes:
        assert (r.change == "updated") == (r.event_id in dates) and r.previous_event_date == dates.get(r.event_id)

    again = staged_store.merge_deliveries(parts[0], location, database, buckets=4)
    assert {r.change for r in again.collect()} == {"updated"}
    assert same(staged_store.read_store(spark, database), staging.stage_events(raw))


def test_a_merge_moves_only_new_deliveries(spark, tables_root, tmp_path):
    raw = tables.raw_ad_events(spark, f"{tables_root}/sf0.001")
    database = new_database()
    staged_store.create_store(raw, str(tmp_path), database, buckets=4)
    stored = spark.table(f"{database}.stg_ad_events")
    changes = stored.selectExpr("concat(event_id, '') as event_id", "sent")
    plan = staged_store._replaced(stored, changes, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 4 out of 4" in plan


def test_refreshing_staged_events(spark, tables_root):
    base, database = f"{tables_root}/sf0.01", new_database()
    changes = jobs.refresh_staged_events(spark, base, database=database)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"inserted", "updated"}
    assert same(staged_store.read_store(spark, database), jobs.staged_events(spark, base))


def test_marts_are_published_together_or_not_at_all(spark, tables_root, tmp_path, monkeypatch):
    base, root, database = f"{tables_root}/sf0.001", str(tmp_path), new_database()
    report = jobs.publish_marts(spark, base, root, database).collect()
    assert [(r.failures, r.published) for r in report] == [(0, True)] * 2
    daily, funnel = (spark.table(f"{database}.{r.table_name}") for r in report)
    assert same(jobs.daily_performance(spark, base), daily) and same(jobs.funnel(spark, base), funnel)

    def stamps() -> set:
        return {
            r[0] for name in ("campaign_performance_daily", "funnel_analysis")
            for r in spark.table(f"{database}.{name}").select("built_at").distinct().collect()
        }

    first = stamps()
    doubled = marts.funnel_from_stage_sums
    with monkeypatch.context() as patch:  # a build whose funnel repeats its keys
        patch.setattr(marts, "funnel_from_stage_sums", lambda sums: doubled(sums).unionAll(doubled(sums)))
        report = jobs.publish_marts(spark, base, root, database).collect()
    assert [r.published for r in report] == [False, False] and report[0].failures == 0 < report[1].failures
    with monkeypatch.context() as patch:  # a build that stops between the marts
        patch.setattr(publishing, "repeated_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.publish_marts(spark, base, root, database)
    assert stamps() == first
    assert all(r.published for r in jobs.publish_marts(spark, base, root, database).collect())
    assert len(stamps()) == 2 and not stamps() & first


def test_rolling_latency_from_summaries(spark, tables_root, tmp_path):
    base = f"{tables_root}/sf0.01"
    raw = tables.raw_ad_events(spark, base)
    middle = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    path = f"{tmp_path}/summaries"
    monitoring.latency_summaries(raw.where(F.col("ingested_at") <= F.lit(middle))).write.parquet(path)
    found = {(r.topic, r.ingest_date): r for r in health.rolling_ingest_latency(spark, base, path).collect()}

    rows = raw.where("event_ts is not null").selectExpr(
        "topic", "to_date(ingested_at) d", "unix_micros(ingested_at) - unix_micros(event_ts) us"
    ).collect()
    assert set(found) == {(r.topic, r.d) for r in rows}
    for (topic, date), r in found.items():
        values = sorted(x.us for x in rows if x.topic == topic and dt.timedelta(0) <= date - x.d < dt.timedelta(7))
        assert r.rows == len(values) and r.max_s == values[-1] / 1e6 and r.mean_s == pytest.approx(sum(values) / len(values) / 1e6)
        for q, value in ((0.5, r.p50_s), (0.95, r.p95_s)):
            places = [i + 1 for i, v in enumerate(values) if v / 1e6 == value]
            assert places and min(abs(p - math.ceil(q * len(values))) for p in places) <= 0.01 * len(values)
    assert health.rolling_ingest_latency(spark, base, path).count() == len(found)


def test_refreshed_marts_equal_a_rebuild(spark, tables_root, tmp_path):
    raw = tables.raw_ad_events(spark, f"{tables_root}/sf0.001")
    first, last = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    middle = first + (last - first) / 2
    raw.where(F.col("ingested_at") < F.lit(middle)).write.parquet(f"{tmp_path}/early/raw_ad_events.parquet")
    raw.write.parquet(f"{tmp_path}/late/raw_ad_events.parquet")
    root, database = f"{tmp_path}/wh", new_database()
    jobs.refresh_marts(spark, f"{tmp_path}/early", first, root, database)
    for _ in range(2):  # the second time nothing changes
        report = jobs.refresh_marts(spark, f"{tmp_path}/late", middle, root, database).collect()
        for name, rebuilt in (
            ("campaign_performance_daily", jobs.daily_performance(spark, f"{tmp_path}/late")),
            ("funnel_analysis", jobs.funnel(spark, f"{tmp_path}/late")),
        ):
            stored = spark.read.parquet(f"{root}/{name}")
            assert same(rebuilt, stored)
            counts = {r.event_date: r["count"] for r in rebuilt.groupBy("event_date").count().collect()}
            assert all(counts[r.event_date] == r.rows for r in report if r.table_name == name)
