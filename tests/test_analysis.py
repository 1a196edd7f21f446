"""Campaign analysis and message contents against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import statistics
from collections import defaultdict

import pytest
from conftest import ts

from adpulse import schemas
from adpulse.operators import campaign_analysis, message_contents
from adpulse.plans import checks, marts, reports
from adpulse.sources import tables

START, END = dt.date(2025, 5, 1), dt.date(2025, 5, 31)


def test_alerts_against_plain_python(spark, tables_root):
    base = f"{tables_root}/odd"
    staged = [r for r in marts.staged_events(spark, base).collect() if r.event_date and START <= r.event_date <= END]
    sums = defaultdict(lambda: defaultdict(int))
    for r in staged:
        for m, unit in campaign_analysis.WATCHED.items():
            sums[r.campaign_id, m][r.event_date] += round(r[m] * unit)
    got = {(r.campaign_id, r.event_date, r.metric): r for r in reports.campaign_alerts(spark, base).collect()}
    days = [START + dt.timedelta(days=k) for k in range(31)]
    assert len(got) == len(sums) * 24
    for (campaign, m), per_day in sums.items():
        for at in range(7, 31):
            past, r = [per_day[d] for d in days[at - 7 : at]], got[campaign, days[at], m]
            unit = campaign_analysis.WATCHED[m]
            assert r.value == per_day[days[at]] / unit and r.expected == pytest.approx(sum(past) / 7 / unit)
            if len(set(past)) == 1:
                assert r.score is None and r.alert == "none"
            else:
                score = (per_day[days[at]] - statistics.mean(past)) / statistics.stdev(past)
                assert r.score == pytest.approx(score, abs=6e-5)
                assert r.alert == ("high" if r.score > 3 else "low" if r.score < -3 else "none")
    assert {r.alert for r in got.values()} == {"high", "none"} | ({"low"} if any(r.alert == "low" for r in got.values()) else set())


def test_marginal_roas_and_its_error(spark, tables_root):
    base = f"{tables_root}/sf0.01"
    points = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in marts.daily_performance(spark, base).collect():
        at = points[r.campaign_id][r.event_date]
        at[0] += r.total_spend_usd
        at[1] += r.total_revenue_usd
    got = {r.campaign_id: r for r in reports.marginal_roas(spark, base).collect()}
    assert set(got) == set(points)
    for campaign, days in points.items():
        r, (x, y) = got[campaign], zip(*days.values())
        assert r.days == len(x)
        assert r.roas == (pytest.approx(sum(y) / sum(x), abs=1e-6) if sum(x) else None)
        if len(x) < 3 or max(x) - min(x) < 1e-9:
            assert r.marginal_roas is None and r.slope_error is None
            continue
        slope, intercept = statistics.linear_regression(x, y)
        spread = sum((a - statistics.mean(x)) ** 2 for a in x)
        error = (sum((b - intercept - slope * a) ** 2 for a, b in zip(x, y)) / (len(x) - 2) / spread) ** 0.5
        assert (r.marginal_roas, r.slope_error) == pytest.approx((slope, error), abs=2e-6)


def test_change_drivers_add_up(spark, tables_root):
    base = f"{tables_root}/sf0.01"
    rows = reports.roas_change_drivers(spark, base).collect()
    spend = {p: sum(r[f"{p}_spend"] for r in rows) for p in ("previous", "current")}
    overall = {p: sum(r[f"{p}_revenue"] for r in rows) / spend[p] for p in spend}
    assert sum(r.effect for r in rows) == pytest.approx(overall["current"] - overall["previous"], abs=1e-6 * len(rows))
    for r in rows:
        assert r.effect == pytest.approx(r.rate_effect + r.mix_effect, abs=2e-6)
        if not r.previous_spend or not r.current_spend:
            assert r.rate_effect == 0
        else:
            share = (r.previous_spend / spend["previous"] + r.current_spend / spend["current"]) / 2
            change = r.current_revenue / r.current_spend - r.previous_revenue / r.previous_spend
            assert r.rate_effect == pytest.approx(share * change, abs=1e-6)
    # A period without spend explains nothing.
    early = reports.roas_change_drivers(spark, base, as_of=dt.date(2025, 5, 7)).collect()
    assert early and all(r.effect is r.rate_effect is r.mix_effect is None for r in early)


def test_field_profile_against_plain_python(spark, tables_root):
    base = f"{tables_root}/sf0.01"
    expected, totals = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for m in tables.ad_messages(spark, base).collect():
        try:
            fields = json.loads(m.value or b"")
        except ValueError:
            continue
        totals[m.topic] += 1
        for name, value in fields.items():
            number = isinstance(value, (int, float)) and not isinstance(value, bool)
            kind = "text" if isinstance(value, str) else "number" if number else "null" if value is None else "other"
            expected[m.topic, name][f"{kind}_values"] += 1
    got = {(r.topic, r.field): r for r in checks.message_field_profile(spark, base).collect()}
    assert set(got) == set(expected) | {(t, f) for t in totals for f in schemas.EVENT_FIELDS}
    for (topic, field), r in got.items():
        counts = expected[topic, field]
        assert [r[k] for k in message_contents.KINDS] == [counts[k] for k in message_contents.KINDS]
        assert r.messages == sum(counts.values()) and r.missing == totals[topic] - r.messages
        assert r.declared == (field in schemas.EVENT_FIELDS) and (r.first_seen is None) == (r.messages == 0)


def test_field_profile_of_odd_values(spark):
    # Made-up messages: a repeated name, an empty name, nested and missing values.
    values = ['{"event_id": 1, "event_id": "a", "": [1], "x": {"y": 1}}', '{"event_id": null, "x": true}', '{"x": 1', None, "[]", "{}"]
    rows = [(None, v and v.encode(), "t", 0, i, ts("2025-05-01T00:00:00")) for i, v in enumerate(values)]
    found = {r.field: r for r in message_contents.field_profile(spark.createDataFrame(rows, schemas.ENVELOPE_SCHEMA)).collect()}
    assert (found["event_id"].text_values, found["event_id"].null_values, found["event_id"].missing) == (1, 1, 1)
    assert found["x"].other_values == 2 and found[""].other_values == 1 and found["roas"].missing == 3
