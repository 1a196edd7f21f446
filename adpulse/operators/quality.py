"""Data checks on landed, windowed and staged events.

``check_*`` return the violations (no rows means the check passes). ``run_checks``
evaluates a list of checks with one conditional aggregate per table for the
row-level checks and one grouping per uniqueness check, and reports one row per
check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.ratios import exact_sum


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    test: str  # not_null | unique | accepted_values | expression_is_true
    values: tuple[str, ...] = ()
    expression: str | None = None

    def violation(self) -> Column:
        """Row-level violation flag (not used for ``unique``)."""
        c = F.col(self.column)
        if self.test == "not_null":
            return c.isNull()
        if self.test == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.test == "expression_is_true":
            return F.coalesce(~F.expr(self.expression), F.lit(False))
        raise ValueError(f"not a row-level test: {self.test}")


# The checks declared for the raw, hourly and staged event tables.
DECLARED_CHECKS = [
    Check("raw_ad_events", "event_id", "not_null"),
    Check("raw_ad_events", "event_id", "unique"),
    Check("raw_ad_events", "event_type", "not_null"),
    Check("raw_ad_events", "event_type", "accepted_values", tuple(schemas.EVENT_TYPES)),
    Check("raw_ad_events", "platform", "not_null"),
    Check("raw_ad_events", "platform", "accepted_values", tuple(schemas.PLATFORMS)),
    Check("raw_ad_events", "spend_usd", "not_null"),
    Check("raw_ad_events", "spend_usd", "expression_is_true", expression="spend_usd >= 0"),
    Check("hourly_campaign_metrics", "campaign_id", "not_null"),
    Check("hourly_campaign_metrics", "roas", "not_null"),
    Check("stg_ad_events", "event_id", "not_null"),
    Check("stg_ad_events", "event_id", "unique"),
    Check("stg_ad_events", "event_type", "accepted_values", tuple(schemas.EVENT_TYPES)),
]


def _row_level(table: str, checks: list[Check]) -> list[Check]:
    return [c for c in checks if c.table == table and c.test != "unique"]


def watch(df: DataFrame, table: str, checks: list[Check] = DECLARED_CHECKS) -> tuple[DataFrame, Observation]:
    """``df`` with the table's row-level checks taken while a job reads it, at no scan of their own.

    Give the observation to ``run_checks`` once that job is done. Work that is repeated after a
    lost executor can count a failing row again, but never fails a check that passes.
    """
    observation = Observation()
    counts = [F.count_if(c.violation()).alias(f"c{i}") for i, c in enumerate(_row_level(table, checks))]
    return df.observe(observation, *counts), observation


def run_checks(
    tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS, watched: dict[str, Observation] | None = None
) -> DataFrame:
    """One row per check: table_name, column_name, test, failures, passed.

    Row-level checks of a table share a single scan (one conditional count each), or
    need none if the table was ``watched``; a uniqueness check counts distinct values held by
    more than one row.
    """
    parts = []
    for name, df in tables.items():
        mine = [c for c in checks if c.table == name]
        row_level = _row_level(name, checks)
        if row_level:
            if watched and name in watched:
                counts = df.sparkSession.range(1).select(*[F.lit(n).alias(c) for c, n in watched[name].get.items()])
            else:
                counts = df.agg(*[F.count_if(c.violation()).alias(f"c{i}") for i, c in enumerate(row_level)])
            stacked = F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.table).alias("table_name"),
                            F.lit(c.column).alias("column_name"),
                            F.lit(c.test).alias("test"),
                            F.col(f"c{i}").alias("failures"),
                        )
                        for i, c in enumerate(row_level)
                    ]
                )
            )
            parts.append(counts.select(stacked))
        for c in (c for c in mine if c.test == "unique"):
            parts.append(
                check_unique(df, c.column)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.test).alias("test"),
                    "failures",
                )
            )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


REQUIRED_RAW_FIELDS = ["event_id", "event_type", "platform", "spend_usd"]


def null_required_fields(raw: DataFrame, required: list[str] = REQUIRED_RAW_FIELDS) -> DataFrame:
    """One row per raw row and required column that is NULL there (an empty string is not NULL)."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return raw.select(
        F.explode(missing).alias("column_name"), "topic", "partition", "offset", "event_id", "ingested_at"
    )


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids held by more than one raw row, with copy counts and ingest span.

    Rows are grouped by id and broker position, then by id and topic, then by id: each
    step counts what the one before made distinct, and all are partial before their shuffle.
    """
    span = [F.min("first_ingested_at").alias("first_ingested_at"), F.max("last_ingested_at").alias("last_ingested_at")]
    return (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id", "topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .groupBy("event_id", "topic")
        .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_positions"), *span)
        .groupBy("event_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("topic").alias("n_topics"),
            F.sum("n_positions").alias("n_positions"),
            *span,
        )
        .where(F.col("n_rows") > 1)
    )


def unaccepted_values(
    raw: DataFrame,
    event_types: list[str] = schemas.EVENT_TYPES,
    platforms: list[str] = schemas.PLATFORMS,
) -> DataFrame:
    """Event types and platforms outside the accepted lists (exact match), with row counts."""
    failing = F.filter(
        F.array(
            F.when(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*event_types),
                   F.struct(F.lit("event_type").alias("column_name"), F.col("event_type").alias("value"))),
            F.when(F.col("platform").isNotNull() & ~F.col("platform").isin(*platforms),
                   F.struct(F.lit("platform").alias("column_name"), F.col("platform").alias("value"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(F.explode(failing).alias("f"))
        .groupBy(F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def negative_spend_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose spend is negative (NULL spend is not listed)."""
    return raw.where(F.col("spend_usd") < 0).select(
        "topic", "partition", "offset", "event_id", "event_type", "campaign_id", "spend_usd"
    )


def row_fingerprint(columns: list[str]) -> Column:
    """Two independent 64- and 32-bit hashes of a whole row, NULLs marked.

    Spark's hashes skip NULL values, so the NULL flags are hashed too; otherwise
    (NULL, 'a') and ('a', NULL) in two columns would hash alike.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("x"), F.hash(*values).alias("m"))


def replayed_deliveries(raw: DataFrame) -> DataFrame:
    """Broker positions landed more than once, as after a restart replays a batch.

    ``identical`` tells whether all rows of the position are equal in every column
    (NULLs equal). Rows are compared by a 96-bit fingerprint, so the shuffle
    carries the position, ingest time and fingerprint instead of whole rows; two
    different rows agree on it with probability about 2^-96.
    """
    fp = row_fingerprint(schemas.RAW_COLUMNS)
    return (
        raw.select("topic", "partition", "offset", "ingested_at", fp.alias("_fp"))
        .groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ingested_at").alias("n_ingest_times"),
            F.min("_fp").alias("_lo"),
            F.max("_fp").alias("_hi"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "topic", "partition", "offset", "n_rows", "n_ingest_times",
            (F.col("_lo") == F.col("_hi")).alias("identical"),
        )
    )


def measure_sums_by_type(raw: DataFrame) -> DataFrame:
    """Per topic and raw event type: row count and measure sums with NULL and NaN as 0.

    Money is summed exactly over values taken to 6 decimals.
    """
    def zero_if_missing(c: str) -> Column:
        return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0))

    return raw.groupBy("topic", "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in schemas.COUNT_MEASURES],
        *[F.coalesce(exact_sum(zero_if_missing(c)), F.lit(0)).cast("double").alias(c) for c in ("spend_usd", "revenue_usd")],
    )


def campaign_renames(raw: DataFrame) -> DataFrame:
    """Campaign ids that carry more than one name in the landed events; a missing name is none.

    One row per such id and name: rows carrying it and the first and last event
    time it was seen. Names are copied onto events at send time, so a rename
    mid-period splits a campaign's rows across names in every grouped report.
    The count per id runs over the (id, name) aggregate, a few rows per id.
    """
    from pyspark.sql import Window

    names = (
        raw.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull())
        .groupBy("campaign_id", "campaign_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    per_id = Window.partitionBy("campaign_id")
    return (
        names.withColumn("names", F.count(F.lit(1)).over(per_id))
        .where(F.col("names") > 1)
        .select("campaign_id", "campaign_name", "names", "rows", "first_seen", "last_seen")
    )
