"""Hourly metrics of windows that a running stream hasn't emitted yet, read from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators.windows import PARTIAL_SUMS, windows_from_sums

#: The operator that keeps a stream's windows, as Spark names it.
WINDOW_STATE = "stateStoreSave"


def open_windows(spark: SparkSession, checkpoint: str, size_s: int = 3600) -> DataFrame:
    """Figures so far of every window in the state of an hourly metrics stream.

    ``checkpoint`` is that of ``hourly_campaign_metrics`` or ``hourly_metrics_deduplicated``,
    running or stopped. The last finished micro-batch counts. Reading changes nothing, so the
    stream resumes and emits the same windows when they close.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where(F.col("operatorName") == WINDOW_STATE).first()
    state = spark.read.format("statestore").option("operatorId", operator["operatorId"]).load(checkpoint)
    sums = ", ".join(f"{name}: bigint" for name in PARTIAL_SUMS)  # the aggregates' buffers, in their order
    return windows_from_sums(
        state.select(
            F.col("key.window.start").alias("window_start"),
            *[F.col(f"key.{k}").alias(k) for k in schemas.HOURLY_KEYS],
            F.col("value").cast(f"struct<{sums}>").alias("value"),
        ).select("window_start", *schemas.HOURLY_KEYS, "value.*"),
        size_s,
    )
