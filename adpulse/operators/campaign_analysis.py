"""Why campaign figures moved, what a campaign's next dollar brings, and which campaigns broke from their past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ratios import exact_sum, micros

#: Measures that are watched, and how many units of a sum make one of the measure (money is summed in millionths).
WATCHED = {"impressions": 1, "clicks": 1, "conversions": 1, "spend_usd": 1_000_000, "revenue_usd": 1_000_000}


def campaign_alerts(staged: DataFrame, start: dt.date, end: dt.date, history: int = 7, limit: float = 3.0) -> DataFrame:
    """Each campaign's daily figures against the ``history`` days before, from ``start + history`` to ``end``.

    ``score`` is the distance from their mean in sample standard deviations, NULL when they are
    all equal; beyond ``limit`` the day is ``high`` or ``low``. Days without events count as 0, so
    a campaign that stops delivering is noticed.

    Sums, squares and deviations are whole numbers, so that equal days have no deviation at
    all and no figure depends on the order of rows.
    """
    within = staged.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    sums = {m: F.sum(micros(m) if unit > 1 else F.col(m)).alias(m) for m, unit in WATCHED.items()}
    daily = within.groupBy("campaign_id", "event_date").agg(*sums.values())
    every_day = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date")
    idle = daily.select("campaign_id").distinct().select("campaign_id", every_day, *[F.lit(0).cast("bigint").alias(m) for m in WATCHED])
    full = daily.unionByName(idle).groupBy("campaign_id", "event_date").agg(*[F.sum(m).alias(m) for m in WATCHED])

    before = Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(-history, -1)  # a row per day

    def judged(measure: str, unit: int) -> Column:
        value = F.col(measure).cast("decimal(18, 0)")
        total = F.sum(value).over(before).cast("decimal(19, 0)")
        squares = F.sum((value * value).cast("decimal(37, 0)")).over(before)
        spread = (history * squares - total * total).cast("double")  # history * (history - 1) times the variance
        score = (history * value - total).cast("double") * F.sqrt(F.lit((history - 1) / history)) / F.sqrt(spread)
        return F.struct(
            F.lit(measure).alias("metric"),
            (value.cast("double") / unit).alias("value"),
            (total.cast("double") / (history * unit)).alias("expected"),
            F.when(spread > 0, F.round(score, 4)).alias("score"),
        )

    rows = full.select("campaign_id", "event_date", F.array(*[judged(m, unit) for m, unit in WATCHED.items()]).alias("all"))
    rows = rows.where(F.col("event_date") >= F.lit(start + dt.timedelta(days=history)))
    alert = F.when(F.col("score") > limit, "high").when(F.col("score") < -limit, "low").otherwise("none")
    return rows.select("campaign_id", "event_date", F.inline("all")).withColumn("alert", alert)


def marginal_roas(daily: DataFrame) -> DataFrame:
    """What one more dollar a day brings each campaign: the slope of revenue over spend across its days.

    ``slope_error`` is the slope's standard error. Both are NULL with fewer than three days or
    equal spend on all. ``roas`` is the average over all days, NULL without spend.
    """
    x, y = F.col("x"), F.col("y")
    days = daily.groupBy("campaign_id", "event_date").agg(
        exact_sum("total_spend_usd").alias("spend"), exact_sum("total_revenue_usd").alias("revenue")
    ).withColumns({"x": F.col("spend").cast("double"), "y": F.col("revenue").cast("double")})
    fitted = days.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("revenue").cast("double").alias("revenue"),
        ((F.count(F.lit(1)) > 2) & (F.min("x") < F.max("x"))).alias("known"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"),
    )
    slope = F.col("sxy") / F.col("sxx")
    residual = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    known = lambda value: F.when(F.col("known"), F.round(value, 6))
    return fitted.select(
        "campaign_id", "days",
        F.round(F.try_divide("revenue", "spend"), 6).alias("roas"),
        known(slope).alias("marginal_roas"),
        known(F.sqrt(residual / (F.col("days") - 2) / F.col("sxx"))).alias("slope_error"),
    )


def roas_change_drivers(daily: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The change of overall ROAS between the last ``days`` dates and those before, by platform and campaign.

    ``effect`` is a campaign's part of the change, and all of them add up to it. ``rate_effect``
    comes from its better or worse return, ``mix_effect`` from spend that moved to or from it.
    NULL when a period has no spend at all.
    """
    first, middle = as_of - dt.timedelta(days=2 * days - 1), as_of - dt.timedelta(days=days - 1)
    now = F.col("event_date") >= F.lit(middle)
    within = daily.where(F.col("event_date").between(F.lit(first), F.lit(as_of)))
    sums = [
        F.coalesce(exact_sum(F.when(when, F.col(f"total_{measure}_usd"))), F.lit(0)).cast("double").alias(f"{period}_{measure}")
        for measure in ("spend", "revenue") for period, when in (("previous", ~now), ("current", now))
    ]
    total = within.agg(F.struct(*sums)).scalar()  # one row, looked up once
    drivers = within.groupBy("platform", "campaign_id").agg(*sums).withColumn("all", total)
    part = lambda name, of: F.try_divide(F.col(name), F.col(f"all.{of}_spend"))
    share = {p: part(f"{p}_spend", p) for p in ("previous", "current")}
    overall = sum(part(f"all.{p}_revenue", p) for p in share) / 2
    effect = part("current_revenue", "current") - part("previous_revenue", "previous") - overall * (share["current"] - share["previous"])
    returns = F.try_divide("current_revenue", "current_spend") - F.try_divide("previous_revenue", "previous_spend")
    rate = (share["current"] + share["previous"]) / 2 * F.coalesce(returns, F.lit(0.0))
    return drivers.select(
        "platform", "campaign_id", "previous_spend", "current_spend", "previous_revenue", "current_revenue",
        F.round(effect, 6).alias("effect"), F.round(rate, 6).alias("rate_effect"), F.round(effect - rate, 6).alias("mix_effect"),
    )
