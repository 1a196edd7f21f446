"""Lost offsets, streamed against landed metrics, and the whole path from messages to a report."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from conftest import raw_rows, ts

from adpulse.functions import ratios
from adpulse.operators import landing, quality
from adpulse.plans import ingest as ingest_jobs
from adpulse.plans import monitoring
from adpulse.schemas import ENVELOPE_SCHEMA, HOURLY_METRICS, RAW_SCHEMA


@pytest.mark.parametrize("stretch", [3, 1000])
def test_missing_offsets_equal_a_walk_over_all(spark, stretch):
    landed = {("a", 0): [1, 2, 2, 5, 6, 12, 30], ("a", 1): [7], ("b", 0): [0, 2]}
    at = lambda n: ts("2025-05-01T00:00:00") + dt.timedelta(seconds=n)
    rows = raw_rows(spark, [
        {"topic": t, "partition": p, "offset": o, "kafka_timestamp": at(o)} for (t, p), all_ in landed.items() for o in all_
    ])
    want = {("a", 0, 3, 4), ("a", 0, 7, 11), ("a", 0, 13, 29), ("b", 0, 1, 1)}
    found = landing.missing_offsets(rows, stretch).collect()
    assert {tuple(r[:4]) for r in found} == want and len(found) == 4
    assert all(r["missing"] == r["last_offset"] - r["first_offset"] + 1 for r in found)


def test_drift_law_on_the_tables(spark, tables_root):
    drift = monitoring.stream_drift(spark, f"{tables_root}/sf0.01")
    rows = drift.collect()
    assert rows and all(r["landed_events"] - r["streamed_events"] == r["missing_events"] for r in rows)
    assert sum(r["missing_events"] for r in rows) >= 0
    assert landing.stream_drift(spark.createDataFrame([], HOURLY_METRICS), spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def test_ratio_rule(spark):
    rows = spark.createDataFrame([(5, 10), (None, 10), (None, 0), (5, None), (5, -1)], "n int, d int")
    assert [r[0] for r in rows.select(ratios.ratio_if_positive("n", "d")).collect()] == [0.5, None, 0.0, 0.0, 0.0]


def test_money_too_large_to_sum_raises(spark):
    rows = spark.createDataFrame([(1e13,), (float("nan"),)], "m double")
    with pytest.raises(Exception, match="beyond"):
        rows.agg(ratios.exact_sum("m")).collect()
    assert rows.where("isnan(m)").agg(ratios.exact_sum("m")).first()[0] is None


def test_a_missing_name_is_no_rename(spark):
    rows = raw_rows(spark, [{"campaign_id": "x", "campaign_name": n} for n in ("one", None)])
    assert quality.campaign_renames(rows).count() == 0


def folder(spark, messages: list[tuple]) -> str:
    """A folder holding made-up broker messages."""
    base = tempfile.mkdtemp(prefix="adpulse-messages-")
    spark.createDataFrame(messages, ENVELOPE_SCHEMA).write.parquet(f"{base}/ad_messages.parquet")
    return base


def message(k: int, time: str, **fields) -> tuple:
    event = {"event_id": f"e{k}", "event_type": "impression", "platform": "meta", "campaign_id": "c", "timestamp": time,
             "impressions": 1, "spend_usd": 2.0, **fields}
    return (b"c", bytearray(json.dumps(event).encode()), "impressions", 0, k, ts(time))


def test_no_messages_give_empty_readable_tables(spark):
    base = folder(spark, [])
    for job in (
        ingest_jobs.ingest_to_marts, ingest_jobs.raw_stream_replay, ingest_jobs.hourly_stream_replay,
        ingest_jobs.funnel_stream_replay, ingest_jobs.hourly_dedup_stream_replay,
    ):
        assert job(spark, base).count() == 0
    assert {r["rows"] for r in ingest_jobs.ingest_fanout_replay(spark, base).collect()} == {0}
