"""Warehouse jobs: staged events, the two marts, quarantine and incremental refresh.

Each job reads the landed tables below ``base`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import marts, restatements, staging
from adpulse.plans import settings as S
from adpulse.session import use_utc
from adpulse.sources import tables


def staged_events(spark: SparkSession, base: str) -> DataFrame:
    """One clean row per event id from the landed raw table."""
    use_utc(spark)
    return staging.stage_events(tables.raw_ad_events(spark, base))


def staged_events_view(spark: SparkSession, base: str, name: str = "stg_ad_events") -> DataFrame:
    """The staged events, published as a view readable by name (``spark.table(name)``)."""
    from adpulse.sources.warehouse import publish_view

    publish_view(staged_events(spark, base), name)
    return spark.table(name)


def daily_performance(
    spark: SparkSession,
    base: str,
    as_of=S.AS_OF,
    days: int = S.LOOKBACK_DAYS,
    target: float = S.ROAS_TARGET,
) -> DataFrame:
    """The daily campaign performance mart (without the build stamp)."""
    return marts.campaign_performance_daily(staged_events(spark, base), as_of, days, target)


def daily_performance_built(
    spark: SparkSession, base: str, warehouse: str | None = None,
    as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS, target: float = S.ROAS_TARGET,
) -> DataFrame:
    """Rebuild the daily mart (partitioned by event date, stamped) and read it back."""
    from adpulse.session import new_run_folder
    from adpulse.sources.warehouse import materialize_mart

    path = f"{warehouse or new_run_folder(spark, 'daily-mart')}/campaign_performance_daily"
    return materialize_mart(daily_performance(spark, base, as_of, days, target), path).select(*marts.DAILY_COLUMNS, "built_at")


def funnel(spark: SparkSession, base: str) -> DataFrame:
    """The funnel mart (without the build stamp)."""
    return marts.funnel_analysis(staged_events(spark, base))


def funnel_built(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the funnel mart (partitioned by event date, stamped) and read it back."""
    from adpulse.session import new_run_folder
    from adpulse.sources.warehouse import materialize_mart

    path = f"{warehouse or new_run_folder(spark, 'funnel-mart')}/funnel_analysis"
    return materialize_mart(funnel(spark, base), path).select(*marts.FUNNEL_COLUMNS, "built_at")


def quarantined_events(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Write every landed row staging drops, with the reason, to a quarantine table; read it back."""
    from adpulse.session import new_run_folder

    use_utc(spark)
    path = f"{warehouse or new_run_folder(spark, 'quarantine')}/quarantined_ad_events"
    staging.quarantine_invalid_events(tables.raw_ad_events(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_daily_mart(
    spark: SparkSession, base: str, since=S.REFRESH_SINCE, warehouse: str | None = None,
    as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS, target: float = S.ROAS_TARGET,
) -> DataFrame:
    """Incrementally refresh the daily mart: replace only the dates touched since ``since``.

    Without an existing mart at ``warehouse`` one is built first. The touched
    dates' rows are recomputed from the ids that can land on them and written with
    dynamic partition overwrite, so other dates stay as they are; a touched date
    left with no rows is overwritten with none. Returns the refreshed rows as
    stored.
    """
    from adpulse.session import new_run_folder, path_exists
    from adpulse.sources.warehouse import clear_partitions, materialize_mart, read_mart

    use_utc(spark)
    run = new_run_folder(spark, "daily-refresh")
    path = f"{warehouse or run}/campaign_performance_daily"
    if not path_exists(spark, path):
        materialize_mart(daily_performance(spark, base, as_of, days, target), path)
    raw = tables.raw_ad_events(spark, base)
    # Intermediate tables of this run cut the lineage; they live in the run folder.
    marts.touched_dates(raw, since).write.parquet(f"{run}/touched_dates")
    dates = spark.read.parquet(f"{run}/touched_dates")
    marts.daily_for_dates(raw, dates, as_of, days, target).write.parquet(f"{run}/refreshed_rows")
    fresh = spark.read.parquet(f"{run}/refreshed_rows")
    stored = materialize_mart(fresh, path, dynamic=True)
    # Touched dates inside the lookback that have no rows now: bounded by the calendar.
    emptied = [
        r.event_date
        for r in marts.lookback(dates, as_of, days)
        .join(fresh.select("event_date").distinct(), "event_date", "left_anti")
        .collect()
    ]
    clear_partitions(spark, path, emptied)
    stored = read_mart(spark, path, stored.schema).join(F.broadcast(dates), "event_date", "left_semi")
    return stored.select(*marts.DAILY_COLUMNS, "built_at")


def daily_restatements(spark: SparkSession, base: str) -> DataFrame:
    """What late events changed in each day's spend and revenue after its first nightly build."""
    use_utc(spark)
    return restatements.daily_restatements(tables.raw_ad_events(spark, base))


def build_marts(
    spark: SparkSession, base: str, warehouse: str | None = None,
    as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS, target: float = S.ROAS_TARGET, database: str | None = None,
) -> DataFrame:
    """Nightly build: stage, rebuild both marts, then run the data checks.

    The events are deduplicated once and the staged table is written below the
    warehouse root; it is aggregated to per-segment, per-type partial sums (also
    written, cutting lineage), both marts are derived from that small table and
    written partitioned by event date, and the checks read the staged table and
    the streamed hourly table in the warehouse (or its backfill when absent). Returns one row per
    output: the two marts with their row counts, and the data checks with the
    number that failed. With a ``database``, the marts are readable as
    ``<database>_marts.<name>`` too.
    """
    from pyspark.sql import functions as F

    from adpulse.operators import quality
    from adpulse.operators.windows import hourly_campaign_metrics
    from adpulse.session import new_run_folder, path_exists
    from adpulse.sources import warehouse as wh

    use_utc(spark)
    run = new_run_folder(spark, "marts")
    root = warehouse or f"{run}/warehouse"
    raw = tables.raw_ad_events(spark, base)
    # Deduplicate once: the staged events feed both the partial sums and the checks.
    staged_path = f"{root}/stg_ad_events"
    # The row-level checks of both are taken on the way.
    seen, raw_checks = quality.watch(raw, "raw_ad_events")
    stage, staged_checks = quality.watch(staging.stage_events(seen), "stg_ad_events")
    stage.write.mode("overwrite").parquet(staged_path)
    staged = wh.publish_view(wh.read_mart(spark, staged_path, stage.schema), "stg_ad_events")

    sums_path = f"{run}/segment_stage_sums"
    marts.segment_stage_sums(staged).write.parquet(sums_path)
    sums = spark.read.parquet(sums_path)

    daily_path, funnel_path = f"{root}/campaign_performance_daily", f"{root}/funnel_analysis"
    daily = wh.materialize_mart(marts.daily_from_stage_sums(sums, as_of, days, target), daily_path)
    wh.note_mart_start(spark, root, as_of - dt.timedelta(days=days))
    funnel_mart = wh.materialize_mart(marts.funnel_from_stage_sums(sums), funnel_path)
    if database:
        wh.name_mart(spark, daily, daily_path, "campaign_performance_daily", database)
        wh.name_mart(spark, funnel_mart, funnel_path, "funnel_analysis", database)

    # Check the hourly table the ingest stream landed when there is one; else its backfill.
    streamed = f"{root}/hourly_campaign_metrics"
    landed = path_exists(spark, streamed)
    hourly = wh.read_mart(spark, streamed, schemas.HOURLY_METRICS) if landed else hourly_campaign_metrics(raw)
    checks = quality.run_checks(
        {"raw_ad_events": raw, "hourly_campaign_metrics": hourly, "stg_ad_events": staged},
        watched={"raw_ad_events": raw_checks, "stg_ad_events": staged_checks},
    )
    checks_path = f"{root}/data_checks"
    checks.withColumn("checked_at", F.current_timestamp()).write.mode("overwrite").parquet(checks_path)

    def summary(name: str, stored: DataFrame) -> DataFrame:
        return stored.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(None).cast("bigint").alias("failed")
        )

    checked = spark.read.parquet(checks_path).agg(
        F.lit("data_checks").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("passed")).alias("failed"),
    )
    return summary("campaign_performance_daily", daily).unionByName(
        summary("funnel_analysis", funnel_mart)
    ).unionByName(checked)


def publish_marts(
    spark: SparkSession, base: str, warehouse: str | None = None, database: str | None = None,
    as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS, target: float = S.ROAS_TARGET,
) -> DataFrame:
    """Build both marts beside the published ones, check them, and publish them together.

    A build that stops midway or has a repeated key leaves the published marts as they are.
    Returns a row per mart as it is published now, and the ``failures`` of this build.
    """
    from adpulse.session import new_run_folder
    from adpulse.sources.publishing import publish_build, read_published, repeated_keys, store_build

    use_utc(spark)
    run = new_run_folder(spark, "published-marts")
    root = warehouse or run
    database = database or f"marts_{run.rpartition('-')[2]}"
    marts.segment_stage_sums(staged_events(spark, base)).write.parquet(f"{run}/segment_stage_sums")
    sums = spark.read.parquet(f"{run}/segment_stage_sums")
    built = {
        "campaign_performance_daily": marts.daily_from_stage_sums(sums, as_of, days, target),
        "funnel_analysis": marts.funnel_from_stage_sums(sums),
    }
    keys = {"campaign_performance_daily": schemas.DAILY_KEYS, "funnel_analysis": schemas.FUNNEL_KEYS}
    build = store_build(root, built)
    failures = {name: repeated_keys(spark.read.parquet(f"{root}/{name}/build={build}"), keys[name]) for name in built}
    sound = not any(failures.values())
    if sound:
        publish_build(spark, root, build, list(built), database)
    current = read_published(spark, root, list(built))
    reports = [
        current.get(name, built[name].limit(0)).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("event_date").alias("event_dates"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.lit(failures[name]).cast("bigint").alias("failures"),
            F.lit(sound).alias("published"),
        )
        for name in built
    ]
    return reports[0].unionByName(reports[1])


def refresh_staged_events(
    spark: SparkSession, base: str, since=S.REFRESH_SINCE, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Merge the deliveries landed at or after ``since`` into the stored staged events.

    Returns the events that were added or replaced. The first run of a ``database`` stores
    what had landed before ``since``. The store is readable as ``<database>.stg_ad_events`` and,
    as the staged events are, through ``staged_store.read_store``.
    """
    from adpulse.session import new_run_folder
    from adpulse.sources.staged_store import NAME, create_store, merge_deliveries

    use_utc(spark)
    run = new_run_folder(spark, "staged-store")
    location, database = warehouse or run, database or f"staged_{run.rpartition('-')[2]}"
    raw = tables.raw_ad_events(spark, base)
    if not spark.catalog.tableExists(f"{database}.{NAME}"):
        create_store(raw.where(F.col("ingested_at") < F.lit(since)), location, database)
    return merge_deliveries(raw.where(F.col("ingested_at") >= F.lit(since)), location, database)


def refresh_marts(
    spark: SparkSession, base: str, since=S.REFRESH_SINCE, warehouse: str | None = None, database: str | None = None,
    as_of=S.AS_OF, days: int = S.LOOKBACK_DAYS, target: float = S.ROAS_TARGET,
) -> DataFrame:
    """Bring the stored staged events and both marts up to date with what landed at or after ``since``.

    The merge of the new deliveries tells which events changed, and so which dates: those they
    are on now and were on before. Only these are summed again, from the stored staged events, so
    the raw history is not read at all. Marts that don't exist yet are built in full.
    Returns the rows that each mart now has on each of the dates.
    """
    from adpulse.session import new_run_folder, path_exists
    from adpulse.sources.staged_store import read_store
    from adpulse.sources.warehouse import materialize_mart, read_mart, replace_dates

    run = new_run_folder(spark, "marts-refresh")
    root, database = warehouse or run, database or f"staged_{run.rpartition('-')[2]}"
    changes = refresh_staged_events(spark, base, since, root, database)
    were = F.when(F.col("change") == "updated", F.array("event_date", "previous_event_date")).otherwise(F.array("event_date"))
    changes.select(F.explode(were).alias("event_date")).distinct().write.parquet(f"{run}/touched_dates")
    dates = spark.read.parquet(f"{run}/touched_dates")
    staged = read_store(spark, database)
    on_dates = F.broadcast(dates.withColumnRenamed("event_date", "touched"))

    paths = {name: f"{root}/{name}" for name in ("campaign_performance_daily", "funnel_analysis")}
    exists = all(path_exists(spark, path) for path in paths.values())
    if exists:
        staged = staged.join(on_dates, F.col("event_date").eqNullSafe(F.col("touched")), "left_semi")
    marts.segment_stage_sums(staged).write.parquet(f"{run}/segment_stage_sums")
    sums = spark.read.parquet(f"{run}/segment_stage_sums")
    built = {
        "campaign_performance_daily": (marts.daily_from_stage_sums(sums, as_of, days, target), marts.lookback(dates, as_of, days)),
        "funnel_analysis": (marts.funnel_from_stage_sums(sums), dates),
    }
    reports = []
    for name, (fresh, of_dates) in built.items():
        if exists:
            fresh.write.parquet(f"{run}/{name}_dates")
            replace_dates(spark.read.parquet(f"{run}/{name}_dates"), paths[name], of_dates)
        else:
            materialize_mart(fresh, paths[name])
        rows = read_mart(spark, paths[name], fresh.schema).join(on_dates, F.col("event_date").eqNullSafe(F.col("touched")), "left_semi")
        reports.append(rows.groupBy(F.lit(name).alias("table_name"), "event_date").agg(F.count(F.lit(1)).alias("rows")))
    return reports[0].unionByName(reports[1])


def refresh_funnel_mart(
    spark: SparkSession, base: str, since=S.REFRESH_SINCE, warehouse: str | None = None
) -> DataFrame:
    """Incrementally refresh the funnel mart: replace only the dates touched since ``since``.

    As ``refresh_daily_mart``, with the NULL date (rows whose time is unreadable)
    treated as one more date when a touched id has such a copy. Returns the
    refreshed rows as stored.
    """
    from adpulse.session import new_run_folder, path_exists
    from adpulse.sources.warehouse import clear_partitions, materialize_mart, read_mart

    use_utc(spark)
    run = new_run_folder(spark, "funnel-refresh")
    path = f"{warehouse or run}/funnel_analysis"
    if not path_exists(spark, path):
        materialize_mart(funnel(spark, base), path)
    raw = tables.raw_ad_events(spark, base)
    marts.touched_dates(raw, since, include_unknown=True).write.parquet(f"{run}/touched_dates")
    dates = spark.read.parquet(f"{run}/touched_dates")
    marts.funnel_for_dates(raw, dates).write.parquet(f"{run}/refreshed_rows")
    fresh = spark.read.parquet(f"{run}/refreshed_rows")
    stored = materialize_mart(fresh, path, dynamic=True)
    emptied = [
        r.event_date
        for r in dates.join(
            fresh.select(F.col("event_date").alias("_d")).distinct(), F.col("event_date").eqNullSafe(F.col("_d")), "left_anti"
        ).collect()
    ]
    clear_partitions(spark, path, emptied)
    stored = read_mart(spark, path, stored.schema)
    on_dates = stored.join(
        F.broadcast(dates.select(F.col("event_date").alias("_d"))), F.col("event_date").eqNullSafe(F.col("_d")), "left_semi"
    )
    return on_dates.select(*marts.FUNNEL_COLUMNS, "built_at")


def compact_raw_table(spark: SparkSession, warehouse: str, file_bytes: int = 512 << 20) -> DataFrame:
    """Merge the small files of the raw table that the ingest stream keeps in ``warehouse``.

    One row per ingest date: rows and event ids, read again afterwards, and the number of files
    before and after.
    """
    from adpulse.sources.compaction import compact_stream_table, compaction_report
    from adpulse.sources.warehouse import table_location

    use_utc(spark)
    table = table_location(warehouse, "raw_ad_events")
    return compaction_report(spark, table, compact_stream_table(spark, table, file_bytes=file_bytes))
