"""How far late events move a day's figures after its first nightly build."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ratios import exact_sum, ratio_or_null
from adpulse.operators.staging import derive_event_time, fill_measures, filter_valid_events, latest_first, normalize_dimensions


def daily_restatements(raw: DataFrame) -> DataFrame:
    """Events, spend and revenue per date and platform: in the date's first build and in the final one.

    A date is first built at the midnight (UTC) that ends it, from the rows ingested before; the
    final build knows all rows. Both stage their rows as ``stage_events`` does. A missing side is
    0, a change from 0 is NULL, and events without a readable time are left out.

    All builds run at midnight, so of an event's copies only the last of each ingest day can be
    staged by any of them. That leaves a row per event and ingest day, however often one event
    was delivered, and a build stages the row whose next newer one it doesn't know yet.
    """
    by_day = Window.partitionBy("event_id", "_day").orderBy(*latest_first(raw.columns))
    last_of_day = (
        filter_valid_events(raw)
        .withColumn("_day", F.to_date("ingested_at"))
        .withColumn("_copy", F.row_number().over(by_day))
        .where(F.col("_copy") == 1)
    )
    newer = F.lag("ingested_at").over(Window.partitionBy("event_id").orderBy(F.col("_day").desc_nulls_last()))
    staged = derive_event_time(fill_measures(normalize_dimensions(last_of_day.withColumn("_newer", newer))))
    build = F.date_add("event_date", 1).cast("timestamp")
    first = (F.col("ingested_at") < build) & (F.col("_newer").isNull() | (F.col("_newer") >= build))
    marked = staged.where(F.col("event_date").isNotNull()).withColumns(
        {"_first": F.coalesce(first, F.lit(False)), "_final": F.col("_newer").isNull()}
    )
    sums = marked.where("_first OR _final").groupBy("event_date", "platform").agg(
        *[F.count_if(f"_{side}").alias(f"{side}_events") for side in ("first", "final")],
        *[
            F.coalesce(exact_sum(F.when(F.col(f"_{side}"), F.col(money))), F.lit(0)).alias(f"_{side}_{money}")
            for side in ("first", "final")
            for money in ("spend_usd", "revenue_usd")
        ],
    )

    def change(money: str):
        before, after = F.col(f"_first_{money}"), F.col(f"_final_{money}")
        return ratio_or_null((after - before) * 100, before, 2)

    return sums.select(
        "event_date", "platform", "first_events", "final_events",
        *[
            F.round(f"_{side}_{money}", 2).cast("double").alias(f"{side}_{money}")
            for money in ("spend_usd", "revenue_usd")
            for side in ("first", "final")
        ],
        change("spend_usd").alias("spend_change_pct"),
        change("revenue_usd").alias("revenue_change_pct"),
    )
