"""Queries without a SQL statement: exact round trips and brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F
from adpulse.operators import monitoring
from adpulse.sources import tables


def test_ingest_latency_against_exact_percentiles(spark, tables_root):
    raw = tables.raw_ad_events(spark, f"{tables_root}/sf0.01")
    got = {(r.topic, r.ingest_hour): r for r in monitoring.ingest_latency(raw).collect()}
    groups = defaultdict(list)
    for r in raw.where("event_ts IS NOT NULL").select(
        "topic", F.date_trunc("hour", "ingested_at").alias("h"),
        ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1e6).alias("s"),
    ).collect():
        groups[(r.topic, r.h)].append(r.s)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        r = got[key]
        n = len(values)
        assert r.rows == n and r.max_s == values[-1]
        assert math.isclose(r.mean_s, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
