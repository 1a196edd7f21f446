from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from adpulse import schemas


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("adpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="adpulse-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def new_database() -> str:
    """A database name for one test's warehouse."""
    return f"test_{uuid.uuid4().hex[:12]}"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def raw_rows(spark, rows: list[dict]):
    """A raw_ad_events DataFrame from partial dicts (missing columns are NULL)."""
    names = schemas.RAW_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.RAW_SCHEMA)
