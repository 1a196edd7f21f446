"""Stream-health reports on small made-up progress logs and status samples."""

from __future__ import annotations

import json

import numpy as np
from conftest import raw_rows, ts

from adpulse import schemas
from adpulse.operators import monitoring


def progress(batch, end, latest, watermark=None):
    p = {
        "id": "q1", "runId": "r1", "name": "hourly", "timestamp": "2025-05-01T00:00:10.000Z",
        "batchId": batch, "numInputRows": 5, "inputRowsPerSecond": 1.5, "processedRowsPerSecond": 9.0,
        "durationMs": {"addBatch": 70, "triggerExecution": 100},
        "sources": [{"description": "kafka", "endOffset": end, "latestOffset": latest}],
    }
    if watermark:
        p["eventTime"] = {"watermark": watermark}
    return json.dumps(p)


def test_batch_status_lag_duplicates_and_bad_json(spark):
    # Made-up listener log rows.
    good = progress(0, {"t": {"0": 10, "1": 5}}, {"t": {"0": 12, "1": 9}}, "2025-05-01T00:00:00.000Z")
    no_latest = progress(1, {"t": {"0": 10}}, None)
    log = spark.createDataFrame(
        [
            (ts("2025-05-01T00:00:10"), "progress", "q1", "r1", "hourly", 0, good, None),
            (ts("2025-05-01T00:00:11"), "progress", "q1", "r1", "hourly", 0, good, None),
            (ts("2025-05-01T00:00:20"), "progress", "q1", "r1", "hourly", 1, no_latest, None),
            (ts("2025-05-01T00:00:30"), "progress", "q1", "r1", "hourly", 2, good[:40], None),
            (ts("2025-05-01T00:00:00"), "started", "q1", "r1", "hourly", None, None, None),
        ],
        schemas.PROGRESS_LOG_SCHEMA,
    )
    rows = {r.batch_id: r for r in monitoring.batch_status(log).collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0].kafka_lag == 6 and rows[0].trigger_ms == 100 and rows[0].add_batch_ms == 70
    assert rows[0].watermark == ts("2025-05-01T00:00:00").replace(tzinfo=None)
    assert rows[1].kafka_lag is None and rows[1].watermark is None


def test_run_history_states(spark):
    log = spark.createDataFrame(
        [
            (ts("2025-05-01T00:00:00"), "started", "q", "r1", "raw", None, None, None),
            (ts("2025-05-01T00:01:00"), "progress", "q", "r1", "raw", 0, "{}", None),
            (ts("2025-05-01T00:02:00"), "progress", "q", "r1", "raw", 1, "{}", None),
            (ts("2025-05-01T00:03:00"), "terminated", "q", "r1", "raw", None, None, "Boom: lost broker\n\tat x"),
            (ts("2025-05-01T01:00:00"), "started", "q", "r2", "raw", None, None, None),
            (ts("2025-05-01T01:01:00"), "progress", "q", "r2", "raw", 1, "{}", None),
            (ts("2025-05-01T02:00:00"), "started", "q", "r3", "raw", None, None, None),
            (ts("2025-05-01T02:05:00"), "terminated", "q", "r3", "raw", None, None, None),
        ],
        schemas.PROGRESS_LOG_SCHEMA,
    )
    runs = {r.run_id: r for r in monitoring.query_run_history(log).collect()}
    assert (runs["r1"].state, runs["r1"].batches, runs["r1"].error_line) == ("error", 2, "Boom: lost broker")
    assert (runs["r2"].state, runs["r2"].first_batch_id, runs["r2"].ended_at) == ("running", 1, None)
    assert (runs["r3"].state, runs["r3"].batches, runs["r3"].last_batch_id) == ("stopped", 0, None)


def status(spark, rows):
    return spark.createDataFrame(rows, schemas.STATUS_SCHEMA)


def test_health_classification_three_valued(spark):
    s = status(spark, [
        (ts("2025-05-01T00:00:00"), "q", "running", 499, 26.0, 100, None),
        (ts("2025-05-01T00:00:01"), "q", "running", 500, 25.0, 100, None),
        (ts("2025-05-01T00:00:02"), "q", "RUNNING", 10, 16.0, 100, None),
        (ts("2025-05-01T00:00:03"), "q", "stopped", None, None, 100, None),
        (ts("2025-05-01T00:00:04"), "q", "running", None, 15.0, 100, None),
    ])
    got = [(r.healthy, r.lag_warning, r.rate_band) for r in monitoring.classify_health(s).orderBy("sampled_at").collect()]
    assert got == [(True, True, "green"), (False, True, "amber"), (False, False, "amber"),
                   (False, None, None), (None, None, "red")]


def test_latest_samples_and_summary(spark):
    rows = [(ts(f"2025-05-01T00:{m:02d}:00"), "q", "running", m, float(m), 2 * m, None) for m in range(40)]
    rows.append(rows[-1])  # a repeated sample takes its own position
    rows.append((ts("2025-05-01T00:00:00"), "other", "running", None, None, None, None))
    s = status(spark, rows)
    latest = monitoring.latest_samples(s, 30).collect()
    q = sorted((r.position, r.kafka_lag) for r in latest if r.query_name == "q")
    assert len(q) == 30 and q[0] == (1, 39) and q[1] == (2, 39) and q[-1] == (30, 11)
    summary = {r.query_name: r for r in monitoring.pipeline_summary(s, 30).collect()}
    vals = [39] + list(range(39, 10, -1))
    assert summary["q"].avg_events_per_second == int(np.floor(np.mean(vals) + 0.5))
    assert summary["q"].events_per_hour == summary["q"].avg_events_per_second * 3600
    assert tuple(summary["other"])[1:] == (1, 0, 0, 0, 0)
    current = {r.query_name: r for r in monitoring.current_health(s).collect()}
    assert current["q"].kafka_lag == 39 and current["q"].healthy is True


def test_ingest_latency_percentiles(spark):
    rng = np.random.default_rng(7)
    delays = rng.integers(0, 5_000, 400)
    rows = [
        dict(topic="impressions", event_ts=ts("2025-05-01T00:00:00"),
             ingested_at=ts("2025-05-01T00:00:00").replace(second=0) + np.timedelta64(int(d), "s").item(),
             offset=i, partition=0, kafka_timestamp=ts("2025-05-01T00:00:00"))
        for i, d in enumerate(delays)
    ]
    rows.append(dict(topic="impressions", event_ts=None, ingested_at=ts("2025-05-01T00:00:00"), offset=999,
                     partition=0, kafka_timestamp=ts("2025-05-01T00:00:00")))
    out = monitoring.ingest_latency(raw_rows(spark, rows)).collect()
    total = sum(r.rows for r in out)
    assert total == 400
    for r in out:
        group = np.sort(np.array([float(d) for d in delays if int(d) // 3600 == r.ingest_hour.hour]))
        assert r.rows == len(group) and r.max_s == group[-1]
        assert abs(r.mean_s - group.mean()) < 1e-9
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            target = int(np.ceil(q * len(group)))
            ranks = np.nonzero(group == v)[0] + 1
            assert any(abs(k - target) <= max(1, 0.01 * len(group)) for k in ranks)


def test_lateness_profile_brute_force(spark, tables_root):
    from collections import defaultdict

    from adpulse.sources import tables

    raw = tables.raw_ad_events(spark, f"{tables_root}/odd")
    got = {r.topic: r for r in monitoring.lateness_profile(raw).collect()}
    delays = defaultdict(list)
    for r in raw.where("event_ts IS NOT NULL AND kafka_timestamp IS NOT NULL").select(
        "topic", "kafka_timestamp", "event_ts"
    ).collect():
        delays[r.topic].append((r.kafka_timestamp - r.event_ts).total_seconds())
    assert set(got) == set(delays)
    for topic, ds in delays.items():
        row = got[topic]
        assert row.rows == len(ds)
        assert abs(row.late_15m_share - sum(d > 900 for d in ds) / len(ds)) < 1e-12
        assert abs(row.late_1d_share - sum(d > 86400 for d in ds) / len(ds)) < 1e-12
        assert abs(row.max_delay_s - max(ds)) < 1e-6
