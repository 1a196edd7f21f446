"""Warehouse writes, incremental refresh, nightly build and the progress-log listener."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import new_database, raw_rows, ts
from pyspark.sql import functions as F

from adpulse.functions import timeparse
from adpulse.operators import marts
from adpulse.plans import marts as jobs
from adpulse.plans import reports
from adpulse.plans.checks import data_checks
from adpulse.sources import tables, warehouse


def scratch() -> str:
    return tempfile.mkdtemp(prefix="adpulse-wh-")


def test_create_tables_is_idempotent(spark):
    root = scratch()
    database = new_database()
    warehouse.create_tables(spark, root, database)
    warehouse.create_tables(spark, root, database)
    with pytest.raises(ValueError, match="another database"):
        warehouse.create_tables(spark, scratch(), database)
    names = {r.tableName for r in spark.sql(f"SHOW TABLES IN {database}_raw").collect()}
    assert {"raw_ad_events", "hourly_campaign_metrics", "funnel_stage_counts"} <= names
    cols = spark.table(f"{database}_raw.raw_ad_events").columns
    assert cols[-1] == "ingest_date" and "event_ts" in cols and "kafka_timestamp" in cols


def test_mart_rebuild_and_partition_replacement(spark, tables_root):
    base = f"{tables_root}/sf0.001"
    path = f"{scratch()}/daily"
    daily = jobs.daily_performance(spark, base)
    warehouse.materialize_mart(daily, path)
    stored = warehouse.read_mart(spark, path)
    assert stored.count() == daily.count() and "built_at" in stored.columns
    last = dt.date(2025, 5, 31)
    before = stored.where(F.col("event_date") != F.lit(last)).select("built_at").distinct().collect()
    warehouse.materialize_mart(daily.where(F.col("event_date") == F.lit(last)), path, dynamic=True)
    after = warehouse.read_mart(spark, path)
    assert after.count() == daily.count()
    assert after.where(F.col("event_date") != F.lit(last)).select("built_at").distinct().collect() == before
    plan = after.where(F.col("event_date") == F.lit(last))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_refresh_equals_full_rebuild(spark, tables_root):
    base = f"{tables_root}/sf0.01"
    root = scratch()
    jobs.refresh_daily_mart(spark, base, warehouse=root)  # builds, then refreshes
    full = jobs.daily_performance(spark, base)
    refreshed = spark.read.parquet(f"{root}/campaign_performance_daily").select(*full.columns)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    touched = marts.touched_dates(tables.raw_ad_events(spark, base), dt.datetime(2025, 5, 25))
    assert 0 < touched.count() < full.select("event_date").distinct().count() + 60


def test_build_marts_reports_outputs(spark, tables_root):
    root = scratch()
    out = {r.table_name: r for r in jobs.build_marts(spark, f"{tables_root}/sf0.001", warehouse=root).collect()}
    assert out["campaign_performance_daily"].rows == jobs.daily_performance(spark, f"{tables_root}/sf0.001").count()
    assert out["data_checks"].rows == 13 and out["data_checks"].failed > 0
    assert spark.table("stg_ad_events").count() > 0


def test_strict_z_is_the_narrow_rule(spark):
    df = spark.createDataFrame([("2025-05-01T10:00:00Z",), ("2025-05-01T10:00:00+00:00",)], "t string")
    got = [r.v for r in df.select(timeparse.parse_event_time("t", strict_z=True).alias("v")).collect()]
    assert got[0] == dt.datetime(2025, 5, 1, 10) and got[1] is None


def test_reports_from_stored_marts_equal_computed_reports(spark, tables_root):
    from adpulse.plans import reports as report_jobs

    base = f"{tables_root}/sf0.01"
    root = scratch()
    jobs.build_marts(spark, base, warehouse=root).collect()
    for job in (report_jobs.kpi_overview, report_jobs.campaign_totals, report_jobs.funnel_steps,
                report_jobs.weekly_metric_series, report_jobs.budget_utilization):
        stored, computed = job(spark, base, warehouse=root), job(spark, base)
        assert stored.exceptAll(computed).count() == 0 and computed.exceptAll(stored).count() == 0, job.__name__


def test_refresh_clears_a_date_that_lost_all_rows(spark):
    from conftest import raw_rows, ts

    def row(n, eid, text, ingested):
        return dict(event_id=eid, event_type="click", timestamp=text, platform="meta", campaign_id="c1",
                    clicks=1, spend_usd=0.5, ingested_at=ts(ingested), topic="t", partition=0, offset=n,
                    kafka_timestamp=ts(ingested))

    base, root = scratch(), scratch()
    # Made-up history: two events on 05-20, one on 05-21.
    first = [row(1, "a", "2025-05-20T10:00:00Z", "2025-05-20T10:00:05"),
             row(2, "b", "2025-05-20T11:00:00Z", "2025-05-20T11:00:05"),
             row(3, "c", "2025-05-21T09:00:00Z", "2025-05-21T09:00:05")]
    raw_rows(spark, first).write.parquet(f"{base}/raw_ad_events.parquet")
    jobs.refresh_daily_mart(spark, base, warehouse=root)  # builds the mart
    # Later copies move both 05-20 events to 05-22, so 05-20 loses all its rows.
    later = [row(4, "a", "2025-05-22T10:00:00Z", "2025-05-26T00:00:00"),
             row(5, "b", "2025-05-22T11:00:00Z", "2025-05-26T00:00:01")]
    raw_rows(spark, later).write.mode("append").parquet(f"{base}/raw_ad_events.parquet")
    refreshed = jobs.refresh_daily_mart(spark, base, warehouse=root)
    assert sorted(r.event_date.day for r in refreshed.collect()) == [22]
    stored = spark.read.parquet(f"{root}/campaign_performance_daily").select(*jobs.daily_performance(spark, base).columns)
    full = jobs.daily_performance(spark, base)
    assert sorted(r.event_date.day for r in stored.collect()) == [21, 22]
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_funnel_refresh_equals_full_rebuild(spark, tables_root):
    base = f"{tables_root}/odd"
    root = scratch()
    refreshed = jobs.refresh_funnel_mart(spark, base, warehouse=root)
    full = jobs.funnel(spark, base)
    stored = spark.read.parquet(f"{root}/funnel_analysis").select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    dates = marts.touched_dates(tables.raw_ad_events(spark, base), dt.datetime(2025, 5, 25), include_unknown=True)
    want = full.join(dates.withColumnRenamed("event_date", "_d"), F.col("event_date").eqNullSafe(F.col("_d")), "left_semi")
    got = refreshed.drop("built_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and got.count() > 0


def test_the_group_without_a_date_can_be_emptied(spark):
    path = f"{scratch()}/mart"
    rows = spark.createDataFrame([(None, "a", "c"), (dt.date(2025, 5, 1), "b", "c")], "event_date date, platform string, campaign_id string")
    stored = warehouse.materialize_mart(rows, path)
    warehouse.clear_partitions(spark, path, [None])
    assert [r["platform"] for r in warehouse.read_mart(spark, path, stored.schema).collect()] == ["b"]


def test_reports_cover_the_days_they_are_asked_for(spark, tmp_path):
    # Made-up impressions, one a day over a hundred days.
    day = lambda k: dt.date(2025, 5, 31) - dt.timedelta(days=k)
    rows = [
        {"event_id": f"e{k}", "event_type": "impression", "platform": "meta", "campaign_id": "c", "impressions": 1,
         "spend_usd": 1.0 if k < 30 else 2.0, "timestamp": f"{day(k)}T10:00:00Z", "ingested_at": ts("2025-06-01T00:00:00"),
         "topic": "ad_events", "partition": 0, "offset": k, "kafka_timestamp": ts("2025-06-01T00:00:00")}
        for k in range(100)
    ]
    raw_rows(spark, rows).write.parquet(f"{tmp_path}/raw_ad_events.parquet")
    assert reports.recent_campaigns(spark, f"{tmp_path}", days=90).count() == 91
    assert reports.kpi_period_change(spark, f"{tmp_path}", days=30).first()["spend_change_pct"] == -50.0

    for days in (30, 90):
        jobs.build_marts(spark, f"{tmp_path}", f"{tmp_path}/wh{days}", days=days)
    assert reports.recent_campaigns(spark, f"{tmp_path}", f"{tmp_path}/wh90", days=90).count() == 91
    assert reports.recent_campaigns(spark, f"{tmp_path}", f"{tmp_path}/wh30").count() == 31
    with pytest.raises(ValueError):
        reports.kpi_period_change(spark, f"{tmp_path}", f"{tmp_path}/wh30", days=30)


def test_checks_taken_while_writing_equal_those_of_a_scan(spark, tables_root, tmp_path):
    base = f"{tables_root}/odd"
    jobs.build_marts(spark, base, str(tmp_path))
    taken = {tuple(r)[:5] for r in spark.read.parquet(f"{tmp_path}/data_checks").drop("checked_at").collect()}
    assert taken == {tuple(r) for r in data_checks(spark, base).collect()}
    assert any(r[3] for r in taken if r[0] == "raw_ad_events")
