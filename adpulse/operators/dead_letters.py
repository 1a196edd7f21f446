"""Broker messages that can't be decoded in full, with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas

#: Variant types of a JSON number or null.
_NUMERIC = r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def complete_json(value: Column) -> Column:
    """The bytes of one whole JSON value as a variant; NULL if it is cut short or text follows it.

    Spark's parser stops at the end of the first value. What follows it can't continue both
    an array and an object, so a value that may stand in either ends where its text does.
    """
    text = value.cast("string")
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    return F.when(item.isNotNull() & field.isNotNull(), F.try_parse_json(text))


def keep_repeated_fields(spark: SparkSession) -> None:
    """Read an object that repeats a field name by the name's last value, instead of rejecting it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def fault_of(value: Column) -> Column:
    """Why a message can't be decoded in full, NULL when it can.

    ``no_value``: there is none. ``bad_json``: it isn't one complete JSON object.
    ``bad_measure``: a measure holds something other than a number or null.
    """
    kind = lambda path: F.schema_of_variant(F.try_variant_get(complete_json(value), path, "variant"))
    is_object = kind("$").startswith("OBJECT")
    measures = [~kind(f"$.{m}").rlike(_NUMERIC) for m in schemas.COUNT_MEASURES + schemas.MONEY_MEASURES]
    bad_measure = reduce(Column.__or__, [F.coalesce(m, F.lit(False)) for m in measures])
    return (
        F.when(value.isNull(), "no_value")
        .when(~F.coalesce(is_object, F.lit(False)), "bad_json")
        .when(bad_measure, "bad_measure")
    )


def dead_letters(envelopes: DataFrame) -> DataFrame:
    """The messages (of a batch or a stream) with a fault, byte for byte, and its ``reason``."""
    keep_repeated_fields(envelopes.sparkSession)
    columns = schemas.ENVELOPE_SCHEMA.names
    return envelopes.select(*columns, fault_of(F.col("value")).alias("reason")).where(F.col("reason").isNotNull())
