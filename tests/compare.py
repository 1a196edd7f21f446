"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["raw_ad_events", "ad_messages", "campaigns", "query_progress", "stream_status"]
SKIP_COLUMNS = {"built_at", "ingested_at", "ingest_date", "checked_at"}


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str, skip=SKIP_COLUMNS):
    """Return a list of differences (empty when the multisets of rows agree)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    keep = [c for c in s_cols if c not in skip]
    if [c for c in d_cols if c not in skip] != keep:
        return [f"columns differ: spark={s_cols} duckdb={d_cols}"]
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    a = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    b = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    if a == b:
        return []
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return [f"rows spark={len(s_rows)} duckdb={len(d_rows)}", f"only in spark: {only_s}", f"only in duckdb: {only_d}"]
