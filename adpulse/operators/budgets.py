"""Moving campaign budgets to where they return the most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ratios import exact_sum
from adpulse.session import new_run_folder

_BUDGET = "decimal(30,14)"


def with_running_totals(df: DataFrame, amount: str, order: list[Column]) -> DataFrame:
    """Add ``_ahead``, the exact sum of ``amount`` over all rows earlier in ``order`` (a total order), and ``_total``.

    Rows are dealt out by ranges of the order and stored with their range, so no task sees more
    than one range; only each range's sum, one row per partition, is added up across ranges.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "running-total")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    earlier = F.sum("_sum").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = dealt.groupBy("_range").agg(F.sum(amount).alias("_sum")).select(
        "_range", earlier.alias("_before"), F.sum("_sum").over(Window.partitionBy()).alias("_total")
    )
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        dealt.withColumn("_within", within)
        .join(before, "_range")
        .withColumn("_ahead", F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0)))
        .drop("_range", "_within", "_before")
    )


def reallocate_budgets(daily: DataFrame, budgets: DataFrame, max_change: float = 0.2) -> DataFrame:
    """New budgets with the same total that return the most revenue at each campaign's present ROAS.

    Each budget may fall or grow by the share ``max_change``. All start at their lower limit, and
    what that frees goes to the campaigns in order of ROAS (equal ones by id), each up to its upper
    limit. Since every campaign frees half of what it can take, the order's first half of the total
    budget ends at the upper limit and the second half at the lower one.

    One row per campaign id with a budget above 0; without daily rows its ROAS is 0. Of rows that
    repeat an id the largest budget counts; rows without an id are left out.
    """
    results = daily.groupBy("campaign_id").agg(
        exact_sum("total_spend_usd").cast("double").alias("spend_usd"),
        exact_sum("total_revenue_usd").cast("double").alias("revenue_usd"),
    )
    spend, revenue = (F.coalesce(c, F.lit(0.0)) for c in ("spend_usd", "revenue_usd"))
    campaigns = (
        budgets.where((F.col("budget_usd") > 0) & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.max("budget_usd").alias("budget_usd"))
        .join(results, "campaign_id", "left")
        .select(
            "campaign_id", "budget_usd", spend.alias("spend_usd"), revenue.alias("revenue_usd"),
            F.when(spend > 0, revenue / spend).otherwise(0.0).alias("roas"),
            F.col("budget_usd").cast(_BUDGET).alias("_budget"),
        )
    )
    ranked = with_running_totals(campaigns, "_budget", [F.col("roas").desc(), F.col("campaign_id").asc()])
    budget = F.col("budget_usd")
    # How much of this budget lies in the first half of the total.
    raised = (F.col("_total") - F.col("_ahead") * 2).cast("double") / 2
    proposed = (
        F.when(raised >= budget, budget * (1 + max_change))
        .when(raised <= 0, budget * (1 - max_change))
        .otherwise(budget * (1 - max_change) + raised * (2 * max_change))
    )
    return ranked.select(
        "campaign_id", "budget_usd", "spend_usd", "revenue_usd", "roas", proposed.alias("proposed_usd")
    )
