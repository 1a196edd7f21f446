"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import new_run_folder

#: One white-space character as the operators understand it (ASCII only), as a regular expression class.
SPACE = r"\x20\x09-\x0D"


def text_of(name: str) -> Column:
    """The text column, a NULL read as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside higher-order functions an expression named twice is evaluated twice (or
    once per element); binding it to a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later reads survive lost executors without recomputing.
    """
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_size(texts: list[str], most_chars: int = 1_000_000) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``most_chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
