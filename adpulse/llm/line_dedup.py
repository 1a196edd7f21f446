"""Lines that an earlier document already has, as a bitmap of the lines to keep per document."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import stored, text_of

#: White space that doesn't count at either end of a line.
BLANKS = " \t\n\v\f\r"
#: The most frequent lines, which are settled before the shuffle: at most so many.
FREQUENT = 100
DOCUMENT = ["id", "tie"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``id, tie, line, h1, h2``: place and 128-bit hash of each line that is long enough."""
    keys = F.transform(_lines(F.translate("text", ascii_uppercase, ascii_lowercase)), lambda x: F.btrim(x, F.lit(BLANKS)))
    hashed = F.transform(keys, lambda x: F.when(F.length(x) >= least_chars, F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(F.lit(1), x).alias("h2"))))
    return docs.select(*DOCUMENT, F.posexplode(hashed).alias("line", "hash")).where("hash is not null").select(*DOCUMENT, "line", "hash.*")


def _later_lines(lines: DataFrame) -> DataFrame:
    """Those of the hashed lines that a document with a smaller id has too."""
    document = F.struct(F.col("id").isNull().alias("unnamed"), *DOCUMENT)
    found = lines.agg(F.expr(f"approx_top_k(h1, {FREQUENT}, {FREQUENT * 100})").alias("top")).first()["top"] or []
    frequent = F.col("h1").isin([x["item"] for x in found])

    # A frequent line's first document is found by a minimum per task, and its rows stay where they are.
    first = lines.where(frequent).groupBy("h1", "h2").agg(F.min(document).alias("first"))
    settled = lines.where(frequent).join(F.broadcast(first), ["h1", "h2"])
    # The others are dealt out by ranges of their hash and read in the order of document and place.
    in_order = Window.partitionBy("h1", "h2").orderBy(document, "line")
    streamed = lines.where(~frequent).repartitionByRange("h1", "h2").withColumn("first", F.first(document).over(in_order))
    columns = [*DOCUMENT, "line"]
    return settled.where(document > F.col("first")).select(*columns).unionByName(streamed.where(document > F.col("first")).select(*columns))


def mark_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10) -> DataFrame:
    """One row per input row: ``id_col, text_col, n_lines, n_dropped, keep``.

    A line counts without white space at its ends, A-Z in lower case; lines of fewer than
    ``least_chars`` characters always stay. A line found in several documents stays in the one
    with the smallest id, wherever it stands there, and goes from all others.

    ``keep`` is a bitmap in words of 64 lines (``word, bits``, the lowest bit first); words
    whose lines all stay are left out. ``kept_text`` applies it. Until then only hashes and
    places of lines are shuffled; a caller that doesn't select ``text_col`` never moves a text.

    A NULL text counts as empty, which is one line. A NULL id comes last. Rows that repeat an
    id with another text are documents of their own, ordered by the hash of their text; rows
    that repeat both are one document and lose the same lines. No rows give no rows; other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("tie"), "text")
    lines = stored(spark, _hashed_lines(texts, least_chars), "hashed-lines")
    line = F.col("line").cast("long")
    words = _later_lines(lines).groupBy(*DOCUMENT, F.shiftright(line, 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line & 63)"))).alias("bits")
    )
    bitmaps = words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    bitmaps = bitmaps.select(F.col("id").alias("_id"), F.col("tie").alias("_tie"), "keep")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie"))
    return texts.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long")).join(bitmaps, same, "left").select(
        F.col("id").alias(id_col),
        F.col("text").alias(text_col),
        "n_lines",
        F.coalesce(F.aggregate("keep", F.lit(0).cast("long"), lambda n, w: n + 64 - F.bit_count(w["bits"])), F.lit(0)).alias("n_dropped"),
        F.coalesce("keep", F.expr("cast(array() as array<struct<word: bigint, bits: bigint>>)")).alias("keep"),
    )


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` leaves out."""
    bits = F.sequence(F.lit(0), F.lit(63))
    dropped = F.flatten(F.transform(keep, lambda w: F.transform(F.filter(bits, lambda b: F.getbit(w["bits"], b) == 0), lambda b: (w["word"] * 64 + b).cast("int"))))
    places = F.array_except(F.sequence(F.lit(0), F.size(_lines(text)) - 1), dropped)
    lines = F.transform(F.array(_lines(text)), lambda all_lines: F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n"))
    return F.when(F.size(keep) == 0, text).otherwise(F.get(lines, F.lit(0)))
