"""Collocations: the phrases of two and three words that each language's texts hold together most firmly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import by_size, stored, text_of

#: Characters that no phrase crosses, and what stands for them: a byte that UTF-8 never has.
BREAKS, BREAK = b".,;:!?\n\v\f\r", b"\xff"
FOLD = bytes(0xFF if b in BREAKS else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
WORDS = ["w1", "w2", "w3"]
#: Bits of a sieve: 16 MB, whatever it holds. Too full a sieve lets more through, which costs time only.
SIEVE_BITS = 27
#: A phrase goes if a longer one around it has this share of its occurrences.
COVERED = 0.5


def _turned(value, by: int = 21):
    """A 64-bit hash turned left, as a column or an array."""
    if isinstance(value, Column):
        return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))
    return value << np.uint64(by) | value >> np.uint64(64 - by)


def sieve(phrases: DataFrame, size: int) -> Broadcast:
    """A bit for each phrase of the first ``size`` word columns, by its hash; a fixed size for any number of phrases."""
    place = F.xxhash64("lang", "w1")
    if size == 2:
        place = place.bitwiseXOR(_turned(F.xxhash64("lang", "w2")))
    place = place.bitwiseAND((1 << SIEVE_BITS) - 1)
    pages = phrases.groupBy(F.shiftright(place, 15).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND(0x7FFF)).alias("bits"))
    bits = np.zeros((1 << SIEVE_BITS - 15, 4096), np.uint8)
    for row in pages.toLocalIterator():
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << SIEVE_BITS) - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def count_phrases(texts: DataFrame, size: int, sieves: list[Broadcast], block_bytes: int = 8_000_000) -> DataFrame:
    """``lang, w1 .. w<size>, n``: how often each phrase occurs within the pieces of all ``texts(lang, text)``.

    Of two and three words only phrases that pass the sieves are counted: each word the
    first, each pair of three words the second, and the pair they begin with the third. With single
    words comes a row per language whose ``w1`` is empty: the number of all its words.

    Each task counts a block of texts at a time, so that a frequent phrase leaves it as one row.
    """
    names = WORDS[:size]

    def counted(lang: str, bodies: list[bytes]) -> pa.RecordBatch:
        number: dict[bytes, int] = defaultdict(count().__next__)
        number[BREAK]
        parts = (BREAK.join([*bodies[part], b""]).translate(FOLD).replace(BREAK, b" \xff ").split() for part in by_size(bodies, 500_000))
        line = np.concatenate([np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in parts]).astype(np.int64)
        known = list(number)
        if size == 1:
            n = np.bincount(line, minlength=len(known))
            n[0] = n[1:].sum()
            return rows(lang, [b"", *known[1:]], [np.arange(len(known))], n)
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in known), np.uint64, len(known))
        good = _passes(sieves[0].value, hashes)
        good[0] = False
        at = np.flatnonzero(good[line[:-1]] & good[line[1:]])
        if size == 3:
            pair = hashes[line[at]] ^ _turned(hashes[line[at + 1]])
            sound = np.zeros(len(line) + 1, bool)
            sound[at[_passes(sieves[1].value, pair)]] = True
            at = at[_passes(sieves[2].value, pair) & sound[at] & sound[at + 1]]
        code = line[at]
        for k in range(1, size):  # the phrases' numbers, a word at a time, so that they never pass 64 bits
            found, code = np.unique(code * len(known) + line[at + k], return_inverse=True)
        place = np.zeros(len(found), np.int64)
        place[code] = at
        return rows(lang, known, [line[place + k] for k in range(size)], np.bincount(code, minlength=len(found)))

    def rows(lang: str, known: list[bytes], places: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        known = pa.array([b"" if w == BREAK else w for w in known], pa.binary()).cast(pa.string())
        columns = [pa.array([lang] * len(n), pa.string()), *(known.take(pa.array(p)) for p in places), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", *names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = defaultdict(list), 0
        for batch in batches:
            for lang, body in zip(*(c.to_pylist() for c in batch.columns)):
                held[lang].append(body)
                held_bytes += len(body)
                if held_bytes >= block_bytes:
                    yield from (counted(*x) for x in held.items())
                    held, held_bytes = defaultdict(list), 0
        yield from (counted(*x) for x in held.items())

    columns = ", ".join(f"{w} string" for w in names)
    parts = texts.select("lang", F.col("text").cast("binary")).mapInArrow(run, f"lang string, {columns}, n bigint")
    return parts.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def _score(a: str, l: str, r: str) -> Column:
    """Millionths of a*a / (l*r), rounded down; exact, since decimals hold the products."""
    return F.expr(f"cast(1000000 as decimal(8, 0)) * cast({a} as decimal(15, 0)) * {a} div (cast({l} as decimal(18, 0)) * {r})")


def _limits(scored: DataFrame, rank: int) -> DataFrame:
    """``lang, least``: the score of each language's ``rank``-th phrase, 0 if it has fewer."""
    # A row per score, of which there are a million and one at most.
    below = Window.partitionBy("lang").orderBy(F.desc("score"))
    tally = scored.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(below))
    return tally.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("upto") >= rank, F.col("score"))), F.lit(0)).alias("least"))


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """Each language's first ``top`` phrases with their ``rank``; found among parts of the language first."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    parts = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = 2000, least: int = 10) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's first ``top`` phrases of two or three words.

    Texts are cut at ``.,;:!?`` and line ends into pieces and those at white space into words, A-Z in
    lower case. A phrase that occurs ``a`` times, ``least`` at least, and whose two parts
    occur ``l`` and ``r`` times has the score a*a / (l*r) in millionths, at the cut where it
    is lowest. ``n`` counts the language's words. A phrase goes if a longer one around it
    has half its occurrences or more. Equal scores are ordered by ``a``, then the phrase.

    The search is best-first. Pairs of frequent words are counted first. A phrase that
    begins with the pair (u, v) can't score more than f(u v) / f(u), so only pairs whose bound
    reaches the score of a language's best pairs are grown to three words, with those that
    could be part of what covers one of these. If fewer than ``top`` phrases above that score
    are left, it is lowered and the search goes on, in the end to every pair.

    A NULL language is ``und``; NULL texts count as empty; repeated rows count each time; no rows give
    no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), text_of(text_col).alias("text"))

    words = stored(spark, count_phrases(texts, 1, []).where((F.col("n") >= least) | (F.col("w1") == "")), "word-counts")
    total = words.where("w1 = ''").select("lang", F.col("n").alias("n_words"))
    words = words.where("w1 != ''")
    sieves = [sieve(words, 1)]
    pairs = count_phrases(texts, 2, sieves).where(F.col("n") >= least)
    pairs = pairs.join(words.withColumnRenamed("n", "l"), ["lang", "w1"]).join(words.toDF("lang", "w2", "r"), ["lang", "w2"])
    pairs = stored(spark, pairs.withColumn("score", _score("n", "l", "r")), "pair-counts")
    sieves.append(sieve(pairs, 2))

    for rank in (2 * top, 20 * top, None):
        limits = _limits(pairs, rank) if rank else pairs.select("lang", F.lit(0).cast("long").alias("least")).distinct()
        limits = stored(spark, limits, "phrase-limits")
        open_pairs = pairs.join(limits, "lang")
        # What covers (u, v) as (x, u, v) begins with a pair (x, u) that is half as frequent at least.
        followed = open_pairs.where("score >= least").groupBy("lang", F.col("w1").alias("w2")).agg(F.min("n").alias("rarest"))
        reach = open_pairs.join(followed, ["lang", "w2"], "left")
        grown = reach.where((F.expr("1000000 * n div l") >= F.col("least")) | (F.col("n") >= COVERED * F.col("rarest")))
        triples = stored(spark, count_phrases(texts, 3, [*sieves, sieve(grown, 2)]).where(F.col("n") >= least), "triple-counts")
        best = stored(spark, _first(_surviving(pairs, triples, limits), top), "best-phrases")
        short = limits.where("least > 0").join(best.groupBy("lang").count(), "lang", "left").where(F.coalesce("count", F.lit(0)) < top)
        if short.isEmpty():
            break
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")


def _surviving(pairs: DataFrame, triples: DataFrame, limits: DataFrame) -> DataFrame:
    """The phrases that reach their language's limit and that no longer one covers."""
    around = triples.select("lang", "w1", "w2", "n").unionByName(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))
    around = around.groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer"))
    two = pairs.join(around, ["lang", "w1", "w2"], "left").where(F.coalesce("longer", F.lit(0)) < COVERED * F.col("n"))
    two = two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), "l", "r", "score")

    head = pairs.select("lang", "w1", "w2", F.col("l").alias("l1"), F.col("n").alias("l2"))
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("r1"), F.col("r").alias("r2"))
    cut = lambda k: F.struct(_score("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    three = triples.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"]).select(
        "lang", F.concat_ws(" ", *WORDS).alias("phrase"), F.col("n").alias("a"), F.least(cut(1), cut(2)).alias("cut")
    )
    three = three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return two.unionByName(three).join(limits, "lang").where("score >= least").drop("least")
