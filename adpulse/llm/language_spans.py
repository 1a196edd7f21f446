"""Languages of texts, word by word: scripts narrow the candidates, Viterbi labels spans."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import by_size, text_of

#: Code point ranges of scripts: name, first, last. Letters elsewhere count as "other".
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("gurmukhi", 0x0A00, 0x0A7F), ("gujarati", 0x0A80, 0x0AFF), ("tamil", 0x0B80, 0x0BFF), ("telugu", 0x0C00, 0x0C7F),
    ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("ethiopic", 0x1200, 0x137F),
    ("khmer", 0x1780, 0x17FF), ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x323AF),
)
_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]

BUCKETS = 1 << 16
#: A language is a candidate for a script that has at least this share of its training letters.
LEAST_SHARE = 0.01


class Model(NamedTuple):
    """Log probability of hashed letter trigrams and usual scripts, per language."""

    languages: list[str]
    grams: np.ndarray  # buckets x languages
    usual: np.ndarray  # scripts x languages


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form (itself where that has several), and its script, -1 if no letter."""
    lower, script = np.arange(0x110000, dtype=np.uint32), np.full(0x110000, -1, np.int8)
    for code in range(0x20000):
        char = chr(code)
        if char.isalpha():
            script[code] = 0
            if len(small := char.lower()) == 1:
                lower[code] = ord(small)
    script[0x20000:0x32400] = 0
    for name, first, last in SCRIPTS:
        part = script[first : last + 1]
        part[part == 0] = _NAMES.index(name)
    return lower, script


class Words(NamedTuple):
    """The words (runs of letters) of some texts, end to end."""

    text: np.ndarray  # which text a word is in
    start: np.ndarray  # in characters of that text
    length: np.ndarray
    script: np.ndarray
    grams: np.ndarray  # a hashed trigram around each letter
    first: np.ndarray  # each word's first place in grams


def split_words(texts: list[str]) -> Words:
    lower, script = _letters()
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = script[codes]
    inside = kind >= 0
    code = np.where(inside, lower[codes], 0).astype(np.uint64)
    at = np.flatnonzero(inside)
    padded = np.concatenate([[0], code, [0]]).astype(np.uint64)
    mixed = padded[at] * np.uint64(0x9E3779B97F4A7C15) ^ padded[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ padded[at + 2] * np.uint64(0x165667B19E3779F9)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    begins = np.cumsum(sizes) - sizes
    text = np.searchsorted(begins, at[first], "right") - 1
    return Words(
        text, at[first] - begins[text], np.diff(first, append=len(at)), kind[at[first]],
        (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS, first,
    )


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 4000
) -> Model:
    """Learn from a sample of about ``per_language`` rows of each language (all, if it has fewer).

    Rows are chosen by a hash of id and text. Rows without a language are ignored.
    """
    rows = labelled.where(F.col(f"`{lang_col}`").isNotNull()).select(
        F.col(f"`{lang_col}`").cast("string").alias("lang"), text_of(text_col).alias("text"), F.col(f"`{id_col}`").alias("id")
    )
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / totals[lang]))])
    part = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / (1 << 20)
    sample = rows.where(part < rate[F.col("lang")]).select("lang", "text").repartition(8)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros((len(languages), BUCKETS), np.int64), np.zeros((len(languages), len(_NAMES)), np.int64)
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for slot in by_size(texts):
                words = split_words(texts[slot])
                row = np.array([languages.index(x) for x in langs[slot]])[words.text]
                np.add.at(grams, (np.repeat(row, words.length), words.grams), 1)
                np.add.at(scripts, (row, words.script), words.length)
        yield pa.RecordBatch.from_arrays([pa.array([grams.tobytes()]), pa.array([scripts.tobytes()])], ["grams", "scripts"])

    found = sample.mapInArrow(counted, "grams binary, scripts binary").collect()
    add = lambda name, width: sum(np.frombuffer(r[name], np.int64).reshape(len(languages), width) for r in found)
    grams, scripts = add("grams", BUCKETS) + 0.1, add("scripts", len(_NAMES))
    usual = scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), (usual & (scripts > 0)).T)


def word_scores(model: Model, words: Words) -> np.ndarray:
    """Log probability of each word per language; a language that doesn't use its script is out of the running.

    Words in a script that no language uses tell nothing.
    """
    scores = np.add.reduceat(model.grams[words.grams], words.first, axis=0)
    usual = model.usual[words.script]
    return np.where(usual.any(axis=1, keepdims=True), np.where(usual, scores, scores - 1e4), 0)


def best_labels(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over the words of each text: the labels with the highest score, less ``penalty`` per switch.

    All texts advance together, longest first, so a step is one operation over those that
    still have words.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    counts = np.diff(starts, append=len(text))
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # texts with more than t words
    stay, best = np.ones(scores.shape, bool), np.zeros(len(text), np.int64)
    total = np.zeros((len(starts), scores.shape[1]))
    for t, n in enumerate(alive):
        at, now = starts[:n] + t, total[:n]
        if t:
            best[at] = now.argmax(axis=1)
            switched = now.max(axis=1, keepdims=True) - penalty
            stay[at] = now >= switched
            now = np.maximum(now, switched)
        total[:n] = now + scores[at]
    labels = np.empty(len(text), np.int64)
    state = total.argmax(axis=1)
    for t in range(len(alive) - 1, -1, -1):
        at, now = starts[: alive[t]] + t, state[: alive[t]]
        labels[at] = now
        state[: alive[t]] = np.where(stay[at, now], now, best[at])
    return labels


def label_texts(model: Model, texts: list[str], penalty: float) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """Language, its share of the letters, and spans (start, end, language) of each text."""
    out: list = [("und", 0.0, [])] * len(texts)
    words = split_words(texts)
    if not len(words.text) or not model.languages:
        return out
    labels = best_labels(word_scores(model, words), words.text, penalty)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (words.text, labels), words.length)
    share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
    new = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(new[1:], len(labels)) - 1
    spans: dict[int, list] = {}
    for text, start, end, label in zip(
        words.text[new].tolist(), words.start[new].tolist(), (words.start + words.length)[last].tolist(), labels[new].tolist()
    ):
        spans.setdefault(text, []).append((start, end, model.languages[label]))
    for text, found in spans.items():
        out[text] = (model.languages[int(letters[text].argmax())], float(share[text]), found)
    return out


def label_languages(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0
) -> DataFrame:
    """One row per input row: ``id_col, lang_pred, score, spans`` of its whole text.

    ``spans`` are stretches of words (start and end in characters) in one language;
    ``lang_pred`` is the language with most letters and ``score`` its share of them. Only the
    text is looked at.

    NULL text, and text without a letter, gives ``und``, 0 and no spans, as does a model
    trained on nothing. NULL ids and repeated rows are labelled like any other; no rows give
    no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [x for slot in by_size(texts, 2_000_000) for x in label_texts(shared.value, texts[slot], penalty)]
            spans = [[dict(zip(("start", "end", "lang"), s)) for s in x[2]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()), pa.array(spans, span)],
                ["id", "lang_pred", "score", "spans"],
            )

    key = rows.schema["id"].dataType.simpleString()
    schema = f"id {key}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
