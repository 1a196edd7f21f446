"""Budget reallocation, restated days and dead letters against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import raw_rows, ts
from pyspark.sql import functions as F

from adpulse.operators.budgets import reallocate_budgets
from adpulse.operators.dead_letters import dead_letters
from adpulse.operators.restatements import daily_restatements
from adpulse.operators.staging import stage_events
from adpulse.plans import reports
from adpulse.schemas import ENVELOPE_SCHEMA
from adpulse.sources import tables


def test_budgets_move_to_the_highest_roas(spark):
    daily = spark.createDataFrame(
        [("a", 10.0, 50.0), ("b", 10.0, 20.0), ("c", 10.0, 20.0), ("d", 0.0, 9.0), ("other", 1.0, 1.0)],
        "campaign_id string, total_spend_usd double, total_revenue_usd double",
    )
    schema = "campaign_id string, budget_usd double"
    budgets = spark.createDataFrame([("a", 100.0), ("b", 300.0), ("c", 100.0), ("d", 100.0), ("e", None), ("f", 0.0), (None, 5.0)], schema)
    found = {r.campaign_id: r.proposed_usd for r in reallocate_budgets(daily, budgets, 0.2).collect()}
    # 120 are freed: 40 raise a to its upper limit, the other 80 go to b.
    assert found == pytest.approx({"a": 120.0, "b": 320.0, "c": 80.0, "d": 80.0})
    assert reallocate_budgets(daily, budgets.where("false")).collect() == []


def test_reallocation_keeps_the_total_and_the_order(spark, tables_root):
    rows = reports.budget_reallocation(spark, f"{tables_root}/sf0.01").collect()
    assert sum(r.proposed_usd for r in rows) == pytest.approx(sum(r.budget_usd for r in rows))
    gains = [r.proposed_usd / r.budget_usd for r in sorted(rows, key=lambda r: (-r.roas, r.campaign_id))]
    assert all(a >= b - 1e-12 for a, b in zip(gains, gains[1:]))
    assert sum(0.8 + 1e-9 < g < 1.2 - 1e-9 for g in gains) <= 1


def event(key, day, ingested, spend, offset, platform="meta"):
    return {
        "event_id": key, "event_type": "click", "timestamp": day and f"2025-05-{day:02}T10:00:00Z", "ingested_at": ingested and ts(ingested),
        "platform": platform, "spend_usd": spend, "revenue_usd": 2.0, "topic": "t", "partition": 0, "offset": offset,
    }


def restated(raw) -> dict:
    """Every build by itself: stage what is known at each midnight and sum the date that ended."""
    def build(known, day=None):
        rows = stage_events(known).where("event_date IS NOT NULL")
        rows = rows if day is None else rows.where(F.col("event_date") == F.lit(day))
        sums = rows.groupBy("event_date", "platform").agg(F.count("*").alias("n"), F.round(F.sum("spend_usd"), 2).alias("s"))
        return {(r.event_date, r.platform): (r.n, r.s) for r in sums.collect()}

    first, final = {}, build(raw)
    for day in [r.event_date for r in stage_events(raw.withColumn("event_id", F.expr("uuid()"))).select("event_date").distinct().collect()]:
        if day:
            midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            first |= build(raw.where(F.col("ingested_at") < F.lit(midnight)), day)
    return {k: (*first.get(k, (0, 0.0)), *final.get(k, (0, 0.0))) for k in first.keys() | final.keys()}


def test_restatements_equal_separate_builds(spark):
    raw = raw_rows(spark, [
        event("on time", 1, "2025-05-01T10:01:00", 1.5, 1),
        event("late", 1, "2025-05-02T00:00:00", 2.0, 2),
        event("corrected", 1, "2025-05-01T11:00:00", 1.0, 3), event("corrected", 1, "2025-05-03T11:00:00", 4.0, 4),
        event("twice a day", 1, "2025-05-01T11:00:00", 1.0, 5), event("twice a day", 1, "2025-05-01T12:00:00", 7.0, 6),
        event("moved", 1, "2025-05-01T11:00:00", 1.0, 7), event("moved", 2, "2025-05-01T12:00:00", 1.0, 8),
        event("moved later", 1, "2025-05-01T11:00:00", 1.0, 9), event("moved later", 2, "2025-05-04T12:00:00", 1.0, 10),
        event("only moved away", 3, "2025-05-03T11:00:00", 1.0, 11, "x"), event("only moved away", 2, "2025-05-05T12:00:00", 1.0, 12, "x"),
        event("no time", None, "2025-05-01T11:00:00", 1.0, 13), event("never", 1, None, 1.0, 14), event(None, 1, "2025-05-01T11:00:00", 1.0, 15),
    ])
    found = daily_restatements(raw).collect()
    got = {(r.event_date, r.platform): (r.first_events, r.first_spend_usd, r.final_events, r.final_spend_usd) for r in found}
    assert got == restated(raw)
    changes = {(r.event_date.day, r.platform): r.spend_change_pct for r in found}
    assert changes[3, "x"] == -100 and changes[2, "x"] is None
    assert daily_restatements(raw.where("false")).collect() == []


def test_final_restatements_equal_the_staged_table(spark, tables_root):
    raw = tables.raw_ad_events(spark, f"{tables_root}/odd")
    staged = stage_events(raw).where("event_date IS NOT NULL").groupBy("event_date", "platform").count().collect()
    found = daily_restatements(raw).where("final_events > 0").collect()
    assert {(r[0], r[1], r[2]) for r in staged} == {(r.event_date, r.platform, r.final_events) for r in found}


# Made-up message values, some deliberately broken.
VALUES = {
    None: "no_value", "": "bad_json", " ": "bad_json", '{"event_id": "a"': "bad_json", "[1]": "bad_json", "7": "bad_json", "null": "bad_json",
    '{"clicks": 1} {"clicks": 2}': "bad_json", '{"clicks": 1}, {"clicks": 2}': "bad_json", '{"clicks": 1}]': "bad_json", "{'clicks': 1}": "bad_json",
    '{"roas": NaN}': "bad_json", '{"clicks": "1"}': "bad_measure", '{"roas": true}': "bad_measure", '{"cpm": {}}': "bad_measure",
    '{"cpc": []}': "bad_measure", '{"spend_usd": "n/a", "event_id": 3}': "bad_measure",
    "{}": None, ' {"clicks": null, "roas": 1.5e3}\n': None, '{"Clicks": "1", "extra": [1, {"clicks": "x"}]}': None,
    '{"impressions": 123456789012345678901234567890, "timestamp": "?"}': None, '{"impressions": 1.5, "event_type": "other"}': None,
    '{"event_id": "t"},0]': "bad_json", '{"event_id": "t"},"end":0}': "bad_json", '{"clicks": "1", "clicks": 1, "x": {"y": 1, "y": 2}}': None,
}


def test_reasons_of_dead_letters(spark):
    rows = [(None, v and v.encode(), "ad_events", 0, i, ts("2025-05-01T00:00:00")) for i, v in enumerate(VALUES)]
    rows[1] = (b"k", b"", *rows[1][2:])
    found = {r.offset: r.reason for r in dead_letters(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()}
    assert found == {i: reason for i, reason in enumerate(VALUES.values()) if reason}
