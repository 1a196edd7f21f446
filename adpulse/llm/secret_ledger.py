"""Secret scans with a ledger: each distinct content is scanned once per rule version."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import let, stored, text_of
from adpulse.session import path_exists


class SecretRule(NamedTuple):
    """A kind of secret. ``group`` of a match must have ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: Assigned credentials, cloud access keys and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign", 1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)

#: Matches whose places are worked out in one array.
AT_ONCE = 500
_SPANS = "array<struct<start:int,end:int>>"
_LEDGER = f"blob binary, scans array<struct<kind:string,version:int,spans:{_SPANS}>>"


def match_spans(text: Column, rule: SecretRule) -> Column:
    """Spans (characters, end exclusive) of a rule's leftmost non-overlapping matches.

    Splitting the text at the matches gives the gaps between them; the running length of
    gaps and matches is each match's place. Adding to an array copies it, so a text with more than
    ``AT_ONCE`` matches is gone through in parts of that many, each from where the last one ended.
    """
    length = lambda x: F.length(x["gap"]) + F.length(x["hit"])

    def placed(steps: Column, first: Column) -> Column:
        """Spans of the matches in ``steps``, which begin at ``first``."""
        start = lambda done, x: done["at"] + F.length(x["gap"])
        return F.aggregate(
            steps,
            F.struct(first.alias("at"), F.array().cast(_SPANS).alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + length(x)).alias("at"),
                F.when(
                    F.length(x["value"]) >= rule.least,
                    F.concat(done["spans"], F.array(F.struct(start(done, x).alias("start"), (done["at"] + length(x)).alias("end")))),
                ).otherwise(done["spans"]).alias("spans"),
            ),
            lambda done: done["spans"],
        )

    def in_parts(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda n, x: n + length(x)))
        firsts = F.aggregate(sizes, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(firsts, 1, F.size(parts)), placed))

    def spans(hits: Column) -> Column:
        steps = F.slice(
            F.arrays_zip(
                F.split(text, rule.pattern, -1).alias("gap"),
                hits.alias("hit"),
                F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
            ), 1, F.size(hits),
        )
        parts = lambda found: F.transform(
            F.sequence(F.lit(1), F.size(hits), F.lit(AT_ONCE)), lambda at: F.slice(found, at, AT_ONCE)
        )
        return F.when(F.size(hits) <= AT_ONCE, placed(steps, F.lit(0))).otherwise(let(let(steps, parts), in_parts))

    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return let(found, lambda hits: F.when(F.size(hits) > 0, spans(hits)).otherwise(F.array().cast(_SPANS)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The scans recorded at ``path``; empty if there is no ledger yet."""
    if path_exists(spark, path):
        return spark.read.schema(_LEDGER).parquet(path)
    return spark.createDataFrame([], _LEDGER)


def _content(text_col: str) -> Column:
    return F.unhex(F.sha2(text_of(text_col), 256))


def scan_versions(
    versions: DataFrame, ledger: str, key_cols: Sequence[str], text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan what the ledger hasn't seen, record it there, and report every version's findings.

    ``versions`` has a row per stored version of a file (or a document), named by
    ``key_cols``. Its content is addressed by SHA-256. For each content new to the ledger,
    or new to a rule version, one version is chosen to be scanned, so copies cost a digest
    only and texts are joined on unique keys, without skew. The ledger then holds one more
    row for each of these contents; a later run with the same rules scans nothing of it.

    Returns ``key_cols``, ``blob`` and ``findings`` (an array of kind, start, end by start
    and rule), one row per input row. NULL text counts as empty; NULL keys and repeated rows
    are reported like any other; no rows give no rows; other columns are ignored.
    """
    spark = versions.sparkSession
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(key_cols)]
    names = [f"key{i}" for i in range(len(keys))]
    paths = stored(spark, versions.select(*keys, _content(text_col).alias("blob")), "blob-paths")

    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    seen = read_ledger(spark, ledger).select("blob", F.explode("scans").alias("scan")).groupBy("blob").agg(
        F.collect_set(F.struct("scan.kind", "scan.version")).alias("seen")
    )
    unseen = (
        paths.groupBy("blob").agg(F.min(F.struct(*names)).alias("at"))
        .join(seen, "blob", "left")
        .select("blob", "at", F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen")).alias("todo"))
        .where(F.size("todo") > 0)
        .select(F.col("blob").alias("new_blob"), F.col("at"), F.col("todo"))
    )
    texts = versions.select(*keys, text_of(text_col).alias("text"))
    here = F.sha2("text", 256) == F.lower(F.hex("new_blob"))
    for name in names:
        here = F.col(name).eqNullSafe(F.col(f"at.{name}")) & here
    scans = F.array(*[
        F.when(
            F.array_contains("todo", F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))),
            F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                     match_spans(F.col("text"), rule).alias("spans")),
        )
        for rule in rules
    ])
    texts.join(unseen, here).select(
        F.col("new_blob").alias("blob"), F.filter(scans, lambda s: s.isNotNull()).alias("scans")
    ).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    findings = (
        read_ledger(spark, ledger).select("blob", F.explode("scans").alias("scan"))
        .where(F.array_contains(wanted, F.struct("scan.kind", "scan.version")))
        .where(F.size("scan.spans") > 0)
        .select("blob", F.transform("scan.spans", lambda s: F.struct(
            s["start"].alias("start"), order[F.col("scan.kind")].alias("rule"), s["end"].alias("end"),
            F.col("scan.kind").alias("kind"))).alias("spans"))
        .groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("findings"))
        .select("blob", F.transform("findings", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    findings = stored(spark, findings, "blob-findings")  # a frequent blob's paths can then be split over tasks
    return paths.join(findings, "blob", "left").select(
        *[F.col(n).alias(c) for n, c in zip(names, key_cols)], "blob", F.coalesce("findings", none).alias("findings")
    )


def mask_spans(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mask``; overlapping findings give one mask."""
    done = F.aggregate(
        findings,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= a["at"]),
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)),
            ).otherwise(a["out"]).alias("out"),
        ),
    )
    return F.when(F.size(findings) == 0, text).otherwise(
        let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    )
