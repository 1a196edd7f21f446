"""Column functions: time parsing, trimming, ratio rules, rounding and display text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions import formatting, ratios, text, timeparse


def one(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0].v


def test_strict_and_lenient_event_time(spark):
    cases = {
        "2025-05-01T10:00:00Z": (dt.datetime(2025, 5, 1, 10), dt.datetime(2025, 5, 1, 10)),
        "2025-05-01T10:00:00.5+02:00": (dt.datetime(2025, 5, 1, 8, 0, 0, 500000),) * 2,
        "2025-05-01 10:00:00": (None, dt.datetime(2025, 5, 1, 10)),
        "2025-05-01T10:00:00": (None, dt.datetime(2025, 5, 1, 10)),
        "2025-13-01T10:00:00Z": (None, None),
        "2025": (None, None),
        "10:00:00": (None, None),
        "not-a-time": (None, None),
        "": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t",
        timeparse.parse_event_time("t").alias("strict"),
        timeparse.parse_event_time("t", lenient=True).alias("lenient"),
    )
    for r in df.collect():
        strict, lenient = cases[r.t]
        assert r.strict == strict, r.t
        assert r.lenient == lenient, r.t


def test_strip_space_handles_tabs_and_unicode_spaces(spark):
    assert one(spark, text.clean_lower(F.lit("  Meta\t"))) == "meta"
    assert one(spark, text.clean_upper(F.lit(" us  "))) == "US"
    assert one(spark, text.clean_lower(F.lit(""))) == ""
    assert one(spark, text.clean_lower(F.lit("\u00a0\u3000TikTok\u2009\x1f"))) == "tiktok"
    assert one(spark, text.clean_lower(F.lit("Snap chat"))) == "snap chat"
    assert one(spark, text.clean_lower(F.lit("\u200bmeta"))) == "\u200bmeta"  # zero width space is not white space


def test_zero_denominator_rules_differ(spark):
    assert one(spark, ratios.ratio_or_null(F.lit(1), F.lit(0), 4)) is None
    assert one(spark, ratios.safe_ratio(F.lit(1), F.lit(0))) == 0.0
    assert one(spark, ratios.safe_ratio(F.lit(None).cast("double"), F.lit(2))) is None
    assert one(spark, ratios.ratio_if_positive(F.lit(1.0), F.lit(-2.0))) == 0.0
    assert one(spark, ratios.ratio_if_positive(F.lit(None).cast("double"), F.lit(2.0))) is None
    assert one(spark, ratios.ratio_floored(F.lit(3), F.lit(0), 1)) == 3.0
    assert one(spark, ratios.pct_change(F.lit(110), F.lit(100), 2)) == 10.0
    assert one(spark, ratios.pct_change(F.lit(110), F.lit(0), 2)) is None


def test_rounding_is_half_away_from_zero(spark):
    assert one(spark, ratios.ratio_or_null(F.lit(1), F.lit(8), 2)) == 0.13
    assert one(spark, ratios.ratio_or_null(F.lit(-1), F.lit(8), 2)) == -0.13
    assert one(spark, ratios.round_half_away(ratios.money(F.lit(1.005)), 2)) == 1.01
    assert one(spark, ratios.ratio_or_null(F.lit(2), F.lit(3), 4)) == 0.6667


def test_exact_sums_do_not_depend_on_order(spark):
    vals = [0.1, 0.2, 0.3, 1e-6, 12.345678]
    df = spark.createDataFrame([(v,) for v in vals * 50], "x double")
    a = df.agg(ratios.exact_sum("x").alias("s")).collect()[0].s
    b = df.repartition(7).agg(ratios.exact_sum("x").alias("s")).collect()[0].s
    assert a == b and str(a) == "647.283950"


def test_display_text(spark):
    assert one(spark, formatting.usd_text(F.lit(1234.5))) == "$1,234.50"
    assert one(spark, formatting.usd_text(F.lit(-0.005))) == "-$0.01"
    assert one(spark, formatting.grouped_int(F.lit(1234567))) == "1,234,567"
    assert one(spark, formatting.percent_text(F.lit(0.0125))) == "1.3%"
    assert one(spark, formatting.multiple_text(F.lit(3))) == "3.00x"
    assert one(spark, formatting.signed_change_text(F.lit(4.25))) == "+4.3%"
    assert one(spark, formatting.platform_label(F.lit("tiktok"))) == "TikTok"
    assert one(spark, formatting.platform_label(F.lit("bing"))) == "bing"
    assert one(spark, formatting.clamp(F.lit(None).cast("double"), 0.0, 1.0)) is None
    assert one(spark, formatting.clamp(F.lit(7.0), 0.0, 1.0)) == 1.0


def test_rounded_ratios_match_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6), st.sampled_from([0, 1, 2, 3, 4, 6])),
        min_size=1, max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        # Numerators and denominators in millionths, as money sums are.
        df = spark.createDataFrame(rows, "n long, d long, dp int")
        got = {}
        for dp in sorted({r[2] for r in rows}):
            part = df.where(F.col("dp") == dp).select(
                "n", "d", ratios.ratio_or_null(F.col("n") / F.lit(10**6), F.col("d") / F.lit(10**6), dp).alias("q")
            )
            got.update({(r.n, r.d, dp): r.q for r in part.collect()})
        for n, d, dp in rows:
            want = None if d == 0 else float(
                (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-dp), rounding=ROUND_HALF_UP)
            )
            assert got[(n, d, dp)] == want, (n, d, dp)

    check()
