"""What producers really send: fields outside the declared schema, and events sent again with other content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators.dead_letters import complete_json, keep_repeated_fields

#: Variant types of a JSON number.
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
KINDS = ["text_values", "number_values", "null_values", "other_values"]


def field_profile(envelopes: DataFrame) -> DataFrame:
    """Per topic and top-level JSON field: how many messages hold it, with values of which type, and when.

    Declared fields are listed for every topic, sent or not, so that a field that producers drop or
    rename stands out beside the one that took its place. Messages that aren't one whole JSON
    object are left out.
    """
    keep_repeated_fields(envelopes.sparkSession)
    fields = F.try_variant_get(complete_json(F.col("value")), "$", "map<string, variant>")
    # Each message is counted once more under no field, which gives the topic's messages in the same scan.
    names = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("kind"))), F.transform(
        F.map_entries("fields"),
        lambda e: F.struct(e["key"].alias("field"), F.coalesce(F.schema_of_variant(e["value"]), F.lit("VOID")).alias("kind")),
    ))
    sent = envelopes.select("topic", "timestamp", fields.alias("fields")).where("fields is not null").select("topic", "timestamp", F.inline(names))
    kind = (
        F.when(F.col("kind") == "STRING", "text_values").when(F.col("kind").rlike(_NUMBER), "number_values")
        .when(F.col("kind") == "VOID", "null_values").otherwise("other_values")
    )
    counts = sent.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(kind == k).alias(k) for k in KINDS],
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))  # a row per field
    counts = counts.withColumn("total", total)
    unsent = counts.where("field is null").select(
        "topic", F.explode(F.array(*map(F.lit, schemas.EVENT_FIELDS))).alias("field"), "total",
        *[F.lit(0).cast("bigint").alias(k) for k in ("messages", *KINDS)],
        *[F.lit(None).cast("timestamp").alias(k) for k in ("first_seen", "last_seen")],
    )
    listed = counts.where("field is not null").unionByName(unsent).groupBy("topic", "field").agg(
        *[F.sum(k).alias(k) for k in ("messages", *KINDS)],
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("total").alias("total"),
    )
    return listed.select(
        "topic", "field", F.col("field").isin(schemas.EVENT_FIELDS).alias("declared"), "messages",
        (F.col("total") - F.col("messages")).alias("missing"), *KINDS, "first_seen", "last_seen",
    )


def event_corrections(decoded: DataFrame) -> DataFrame:
    """Events whose messages differ in content: what changed, and money by their first and last message.

    Messages are grouped by content first, so an event sent very often leaves each task as a
    row per content.
    """
    fields = [f for f in schemas.EVENT_FIELDS if f != "event_id"]
    order = [F.col(c) for c in ("kafka_timestamp", "topic", "partition", "offset")]
    versions = decoded.where("event_id is not null").groupBy("event_id", *fields).agg(
        F.count(F.lit(1)).alias("messages"), F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last")
    )
    with_money = lambda at: F.struct(f"{at}.*", "spend_usd", "revenue_usd")
    changed = F.array(*[
        F.when((F.min(f) != F.max(f)) | (F.count(f).between(1, F.count(F.lit(1)) - 1)), F.lit(f)) for f in sorted(fields)
    ])
    events = versions.groupBy("event_id").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("versions"),
        F.array_join(changed, ",").alias("changed_fields"),
        F.min(with_money("first")).alias("first"), F.max(with_money("last")).alias("last"),
    )
    return events.where("versions > 1").select(
        "event_id", "messages", "versions", "changed_fields",
        *[F.col(f"{at}.{m}_usd").alias(f"{at}_{m}_usd") for m in ("spend", "revenue") for at in ("first", "last")],
        F.col("first.kafka_timestamp").alias("first_sent_at"), F.col("last.kafka_timestamp").alias("last_sent_at"),
    )
