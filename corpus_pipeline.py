"""From raw documents to packed training sequences, in five stages.

Quality rules, exact deduplication, near-duplicates, masking of secrets, packing. ``run``
applies them to the ``documents`` table of a folder; each stage's result is written to the
shared checkpoint folder and read again, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import stored, text_of
from adpulse.llm.exact_dedup import find_copies
from adpulse.llm.packing import pack_documents
from adpulse.llm.quality_rules import keep_good
from adpulse.llm.queries import tokenizer_file
from adpulse.llm.secret_ledger import mask_spans, scan_versions
from adpulse.llm.simhash import find_near_copies
from adpulse.session import new_run_folder
from adpulse.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _one_each(spark: SparkSession, docs: DataFrame, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``kept`` chooses.

    It gets the documents and the name of a column that no two rows share, in the order of doc_id,
    NULL last, and returns that column of the rows that stay. The numbers are stored, so
    every later read sees the same ones.
    """
    number, row = _unused(docs, "number"), _unused(docs, "row")
    numbered = stored(spark, docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("name"), F.col(number).alias("number"))
    chosen = kept(numbered.withColumn(row, key), row).select(F.col(row)["number"].alias(number))
    return numbered.join(chosen, number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, NULL and empty texts among them."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of exact copies, whether or not its id is missing or used again."""
    return _one_each(spark, docs, lambda rows, row: find_copies(rows, row).where("kept"))


def distant_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest id."""
    return _one_each(spark, docs, lambda rows, row: find_near_copies(rows, row).where(F.col(row) == F.col("component_id")))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each secret by ``[secret]``; all documents stay, and n_chars follows the text."""
    found = scan_versions(docs, f"{new_run_folder(spark, 'secret-ledger')}/scans", ["doc_id"])
    blob, spans = _unused(docs, "blob"), _unused(docs, "findings")
    secrets = found.where(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"]).toDF(blob, spans)
    masked = F.when(F.col(blob).isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col(spans)))
    changed = {"text": masked, "n_chars": F.when(F.col(blob).isNull(), F.col("n_chars")).otherwise(F.length(masked).cast("long"))}
    return docs.join(secrets, F.unhex(F.sha2(text_of("text"), 256)) == F.col(blob), "left").select(
        *[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns]
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens: one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicates", distant_documents),
    ("secret scans", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
