"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import SPACE, let, text_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in a is that for with on was by it as be are this at from or an not
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
de la le et les en un du une que est pour qui dans par au sur pas avec il elle
el los las y del se por para con no su al lo como más pero
""".split()


class Threshold(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open.

    Texts of fewer than ``least_words`` words pass without being measured, and so do texts of
    ``most_bytes`` or more bytes a character: these are in scripts that the measure doesn't know.
    """

    measure: str
    low: float | None
    high: float | None
    least_words: int = 0
    most_bytes: float | None = None


#: Loose limits that ordinary prose of any of the languages keeps. At least one word in six of
#: such prose is a stop word, so 25 words have none by chance in one text of a hundred; fewer
#: words without any say little. Repeated lines count by their characters: a short heading that
#: returns below a long text is no sign of junk. The stop words are of languages in Latin script, in
#: which hardly a text takes 1.4 bytes a character in UTF-8; Greek, Cyrillic or Chinese ones take more.
THRESHOLDS = (
    Threshold("n_words", 10, None),
    Threshold("repeat_word_ratio", None, 0.2),
    Threshold("mean_word_chars", 2, 14),
    Threshold("symbol_ratio", None, 0.2),
    Threshold("stop_word_ratio", 0.02, None, least_words=25, most_bytes=1.4),
    Threshold("dup_line_char_ratio", None, 0.3),
)

#: Words in a window that is looked for again in the same text.
WINDOW = 5


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Windows are sorted by a 64-bit hash, so equal ones become neighbours; the words
    covered follow from the gaps between their sorted positions.
    """
    last = F.size(words) - WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(
            F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")
        ),
    )

    def positions(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, j: x["hash"].eqNullSafe(F.get(ordered, j - 1)["hash"])
            | x["hash"].eqNullSafe(F.get(ordered, j + 1)["hash"]),
        )
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(
            at, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - x, F.lit(WINDOW)))
        )
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return F.when(last < 1, F.lit(0)).otherwise(let(let(F.sort_array(windows), positions), covered))


def text_measures(text: Column) -> Column:
    """Struct of counts of one text; words are runs of anything but ASCII white space."""
    words = F.filter(F.split(text, f"[{SPACE}]+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    chars = lambda parts: F.length(F.array_join(parts, "")).cast("long")
    stops = sorted({w for s in STOP_WORDS for w in (s, s.capitalize(), s.upper())})
    return let(
        words,
        lambda w: let(
            lines,
            lambda ls: let(
                F.array_distinct(ls),
                lambda once: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    chars(w).alias("word_chars"),
                    (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                    (F.size(ls) - F.size(once)).cast("long").alias("n_dup_lines"),
                    _repeat_words(w).cast("long").alias("n_repeat_words"),
                    F.size(ls).cast("long").alias("n_lines"),
                    F.size(F.filter(w, lambda x: x.isin(stops))).cast("long").alias("n_stop_words"),
                    chars(ls).alias("line_chars"),
                    (chars(ls) - chars(once)).alias("dup_line_chars"),
                    (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).alias("bytes_per_char"),
                ),
            ),
        ),
    )


def ratios(m: Column) -> dict[str, Column]:
    """What a threshold can name, from the struct of ``text_measures``; 0 for an empty text."""
    per = lambda n, d: F.when(m[d] > 0, m[n] / m[d]).otherwise(0.0)
    return {
        "n_words": m["n_words"],
        "bytes_per_char": m["bytes_per_char"],
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "word_chars"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "dup_line_char_ratio": per("dup_line_chars", "line_chars"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
    }


def compile_thresholds(table: Sequence[Threshold], measures: dict[str, Column]) -> Column:
    """The threshold table as one boolean expression; an empty table passes everything."""
    passes = F.lit(True)
    for rule in table:
        short = measures["n_words"] < rule.least_words if rule.least_words else F.lit(False)
        if rule.most_bytes is not None:
            short |= measures["bytes_per_char"] >= rule.most_bytes
        if rule.low is not None:
            passes &= short | (measures[rule.measure] >= rule.low)
        if rule.high is not None:
            passes &= short | (measures[rule.measure] <= rule.high)
    return passes


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
) -> DataFrame:
    """One row per input row: the id, its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    five-word windows. ``kept``: passes that and every threshold. It is one narrow
    projection over the scan: no shuffle, no user function.

    NULL text counts as no words and fails; NULL ids and repeated rows are judged like
    any other; other columns are ignored.
    """
    judged = docs.select(F.col(f"`{id_col}`").alias("id"), text_measures(text_of(text_col)).alias("m"))
    m = F.col("m")
    return judged.select(
        F.col("id").alias(id_col),
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & compile_thresholds(thresholds, ratios(m))).alias("kept"),
        m["n_lines"].alias("n_lines"),
        m["n_stop_words"].alias("n_stop_words"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns: a filter within the scan."""
    passes = lambda m: ~base_failed(m) & compile_thresholds(thresholds, ratios(m))
    return docs.where(let(text_measures(text_of(text_col)), passes))
