"""Text jobs over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    exact_dedup, language_spans, line_dedup, merge_replay, packing, page_text, phrases, quality_rules, secret_ledger, simhash,
    token_alignment, token_planes,
)
from adpulse.llm.common import stored
from adpulse.session import new_run_folder
from adpulse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_planes(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as compressed planes; place, count and checksum of each, as read back."""
    path = new_run_folder(spark, "token-planes")
    documents = read_table(spark, base, "documents")
    token_planes.write_token_planes(documents, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_planes.read_token_planes(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def span_list(findings: Column, kinds: list[str] | None = None) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    chosen = findings if kinds is None else F.filter(findings, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document. With the ``ledger`` of an earlier run, only new contents are scanned."""
    ledger = ledger or f"{new_run_folder(spark, 'secret-ledger')}/scans"
    found = secret_ledger.scan_versions(read_table(spark, base, "documents"), ledger, ["doc_id"])
    kinds = [r.kind for r in secret_ledger.RULES]
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(span_list(F.col("findings"), kinds), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary and decode it again.

    The ids are stored in between, so that a core never runs both at once.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = stored(spark, merge_replay.encode_documents(read_table(spark, base, "documents"), ranks), "document-ids")
    return merge_replay.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language and language spans of every document; a fifth of them is held out of training."""
    documents = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_spans.train(documents.where(~held_out))
    return language_spans.label_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, base, "pages")
    return page_text.extract_text(pages, page_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents, white space aside."""
    return exact_dedup.find_copies(read_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(read_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that link within two bits."""
    return simhash.find_near_copies(read_table(spark, base, "documents"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language of the documents."""
    return phrases.find_phrases(read_table(spark, base, "documents"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without the lines that an earlier one already has."""
    marked = line_dedup.mark_repeated_lines(read_table(spark, base, "documents"))
    kept = line_dedup.kept_text(F.col("text"), F.col("keep"))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"), "keep")


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a sentencepiece model lie over every document."""
    documents = read_table(spark, base, "documents")
    aligned = token_alignment.align_documents(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
