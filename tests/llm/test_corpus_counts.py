"""Repeated lines, phrases and aligned tokens against plain loops over small, made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from adpulse.llm import line_dedup, phrases, token_alignment

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PIECES = [
    "é", "é", "漢字", "龘", "\U0001F600", "  ", "   ", "\n", "\n ", "\t", " ", "a", "The", "wörld", "½", "▁", "\xa0",
    "<|endoftext|>", "</s>", "\x00", "'s", "\r\n", ";\r", "\x1c", "\x85", "12345", "....", "x" * 40,
]


def random_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", "\n", *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(n)), "long word " * 4000, "y" * 30_000]


# --- lines -------------------------------------------------------------------------------


def kept_lines(texts: list[str | None]) -> list[tuple[int, int, str]]:
    key = lambda line: line.translate(LOWER).strip(" \t\n\v\f\r")
    first: dict[str, int] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    found = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        found.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def test_repeated_lines_equal_a_loop(spark, monkeypatch):
    rng = random.Random(3)
    pool = [f"{'Line' if k % 2 else 'LINE'} number {k // 2} of many" for k in range(60)] + ["short", "", "ÉTÉ une ligne", "été une ligne"]
    texts = [None, "", "\n", *("\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"]) for _ in range(rng.choice([1, 5, 150]))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, keep string").repartition(5)
    want = kept_lines(texts)
    for frequent in (100, 3):  # all lines settled before the shuffle, or nearly none
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        marked = line_dedup.mark_repeated_lines(docs).withColumn("kept", line_dedup.kept_text(F.col("text"), F.col("keep")))
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in marked.collect()} == dict(enumerate(want))


def test_repeated_lines_with_missing_and_repeated_ids(spark):
    line = "a line that repeats"
    rows = [(None, line), (7, line), (7, line), (9, f"own\n{line}"), (9, f"other\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"] or 99, r["n_lines"], r["n_dropped"]) for r in line_dedup.mark_repeated_lines(docs).collect()))
    assert found == [(7, 1, 0), (7, 1, 0), (9, 2, 1), (9, 2, 1), (99, 1, 1)]
    assert line_dedup.mark_repeated_lines(docs.limit(0)).count() == 0


# --- phrases -----------------------------------------------------------------------------


def best_phrases(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in times.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in good.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= good[q]}
        scored = []
        for p, a in good.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_phrases_equal_a_count_of_all(spark, top):
    rng = random.Random(top)
    words = ["a", "B", "b", "ça", "new", "york", "city", "of", "x", "İ", "日本"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1f ", "\xa0"]
    rows = [(rng.choice(["en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.choice([4, 60])))) for _ in range(150)]
    rows += [("en", None), ("de", ""), ("fr", "new york city " * 2000), *[("en", "of the new york city")] * 30]
    docs = spark.createDataFrame([(l, t, "w") for l, t in rows], "lang string, text string, w1 string").repartition(4)
    assert sorted(map(tuple, phrases.find_phrases(docs, top=top).collect())) == best_phrases(rows, top, 10)


def test_a_phrase_score_is_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_001, 4_000_000_007, 5_000_000_029
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score("a", "l", "r").alias("s")).first()
    assert row["s"] == 1_000_000 * a * a // (l * r)


def test_no_documents_have_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


# --- aligned tokens ----------------------------------------------------------------------


def aligned(known: token_alignment.Aligner, text: str | None) -> tuple[str, list[tuple[int, int]], int, int]:
    """Groups, links and numbers of tokens of a whole text, from its tokens' decoded bytes alone."""
    if not text:
        return "", [], 0, 0
    a, b = known.a.encode(f" {text}", add_special_tokens=False).ids, known.b.encode(text)
    ends, raw = [], []
    for ids, table in ((a, known.a_bytes), (b, known.b_bytes)):
        parts = [table[i] for i in ids]
        raw.append(b"".join(parts))
        ends.append([sum(map(len, parts[: k + 1])) for k in range(len(parts))] if len(parts) < 500 else list(_running(parts)))
    if not raw[0] == raw[1] == f" {text}".encode():
        return "", [], 0, 0
    links, groups, i, j, low = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = ends[0][i], ends[1][j]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[low[0] : i], b[low[1] : j])))
            low = (i, j)
    return ";".join(groups), links, len(a), len(b)


def _running(parts: list[bytes]):
    size = 0
    for part in parts:
        size += len(part)
        yield size


def test_aligned_tokens_equal_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = random_texts(11, 600)
    docs = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    with open(files[0], encoding="utf-8") as vocabulary, open(files[1], "rb") as model:
        known = token_alignment.Aligner(vocabulary.read(), model.read())
    want = [aligned(known, t) for t in texts]
    times = Counter(pair for _, links, _, _ in want for pair in links)
    best: Counter = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    found = {r["doc_id"]: r for r in token_alignment.align_documents(docs, *files, block_chars=2000).collect()}
    assert len(found) == len(texts)
    for i, (groups, links, n_a, n_b) in enumerate(want):
        row = found[i]
        assert (row["groups"], row["n_a"], row["n_b"], row["n_links"]) == (groups, n_a, n_b, len(links)), repr(texts[i][:80])
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(times[p] for p in links)
        assert row["n_best"] == sum(times[p] == best[p[1]] for p in links)


def test_alignment_needs_ids_alone():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        known = token_alignment.Aligner(vocabulary.read(), model.read())
    encode = known.b.encode
    known.b = SimpleNamespace(encode=lambda texts, out_type, num_threads: encode(texts, out_type=out_type, num_threads=num_threads))
    known.words("spans cost as much as the ids: naïve 寿司")
    known.learn()
    assert known.counts.all()


def test_no_text_has_no_tokens(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, None), (None, ""), (3, "▁")], "doc_id long, text string")
    rows = token_alignment.align_documents(docs, *files).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["groups"]) for r in rows) == [(0, 0, ""), (0, 0, ""), (3, 0, "")]
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0
