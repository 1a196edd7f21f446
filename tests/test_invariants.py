"""Laws the jobs must keep, and the physical plans they must produce."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import marts, staging
from adpulse.sources import tables

AS_OF = dt.date(2025, 5, 31)


@pytest.fixture(scope="module")
def raw(spark, tables_root):
    return tables.raw_ad_events(spark, f"{tables_root}/sf0.001")


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_redelivery_does_not_change_the_marts(raw):
    again = raw.sample(fraction=0.3, seed=11).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")
    )
    replayed = raw.unionByName(again)
    assert same(
        marts.campaign_performance_daily(staging.stage_events(raw), AS_OF),
        marts.campaign_performance_daily(staging.stage_events(replayed), AS_OF),
    )
    assert same(marts.funnel_analysis(staging.stage_events(raw)), marts.funnel_analysis(staging.stage_events(replayed)))


def test_funnel_identities(raw):
    funnel = marts.funnel_analysis(staging.stage_events(raw))
    assert funnel.where(
        "impressions - clicks <> dropped_at_impression OR clicks - conversions <> dropped_at_click"
    ).count() == 0


def test_kept_plus_quarantined_is_everything(raw):
    assert staging.stage_events(raw).count() + staging.quarantine_invalid_events(raw).count() == raw.count()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
