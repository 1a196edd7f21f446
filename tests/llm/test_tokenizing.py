"""Token planes, packing and merge replay against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from adpulse.llm import merge_replay, packing, token_planes
from adpulse.llm.vocabulary import WordEncoder, read_definition

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "  two  spaces ", "tab\t and\n line \n\n x", "the the\x1c \x1c it's  ", " lead", "aaaaaaa aaa", "ÉÀ é́ ß ſ İ",
    "　wide  space  x", "日本語 テスト 🎉🎉 <|endoftext|> 12345", "x" * 3000, "long text " * 4000,
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice("ab  \n\t'sthe.é9") for _ in range(rng.randrange(60))) for _ in range(n)]


def docs(spark, texts):
    """Rows in mixed order, with columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)


def reference(name: str, texts, end_id: int) -> list[list[int]]:
    made = Tokenizer.from_file(f"{FOLDER}/{name}")
    made.encode_special_tokens = True
    return [e.ids + [end_id] for e in made.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_are_the_texts_ids(name):
    texts = [t or "" for t in ODD] + random_texts(500)
    with open(f"{FOLDER}/{name}", encoding="utf-8") as file:
        found = WordEncoder(file.read()).encode(texts, 7)
    assert [f.tolist() for f in found] == reference(name, texts, 7)


@pytest.mark.parametrize("bits", [False, True])
def test_token_planes_round_trip_in_id_order(spark, tmp_path, bits):
    texts = ODD + random_texts(40)
    token_planes.write_token_planes(
        docs(spark, texts), f"{tmp_path}/t", f"{FOLDER}/word_bpe_49k.json", 2, block_ids=64, bits=bits
    )
    rows = sorted(token_planes.read_token_planes(spark, f"{tmp_path}/t", 64).collect())
    want, place = reference("word_bpe_49k.json", texts, 2), 0
    assert [r["id"] for r in rows] == list(range(len(texts)))
    for row, ids in zip(rows, want):
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (place, ids)
        place += len(ids)
    index = spark.read.parquet(f"{tmp_path}/t/index").orderBy("start").collect()
    assert sum(r["n_ids"] for r in index) == place and index[0]["start"] == 0


def test_token_planes_of_repeated_and_missing_ids_and_of_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (None, "a"), (3, "c"), (3, "c")], "doc_id long, text string")
    token_planes.write_token_planes(rows, f"{tmp_path}/a", f"{FOLDER}/word_bpe_49k.json", 2)
    found = token_planes.read_token_planes(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r["id"] for r in found] == [None, None, 3, 3]
    token_planes.write_token_planes(rows.limit(0), f"{tmp_path}/b", f"{FOLDER}/word_bpe_49k.json", 2)
    assert token_planes.read_token_planes(spark, f"{tmp_path}/b").count() == 0


def test_packing_places_every_id_once_without_gaps(spark):
    texts = ODD + random_texts(200)
    packed = packing.pack_documents(docs(spark, texts), f"{FOLDER}/byte_bpe_50k.json", 0, longest=64, window=4).toPandas()
    want = reference("byte_bpe_50k.json", texts, 0)
    for key, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == want[key]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert set(pieces["doc_tokens"]) == {len(want[key])}
    assert set(packed["doc_id"]) == set(range(len(texts)))
    sizes = packed.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 64 and (sizes < 64).sum() <= 3 * 4  # only in the last window of each of three tasks
    for _, pieces in packed.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
    assert packing.pack_documents(docs(spark, texts).limit(0), f"{FOLDER}/byte_bpe_50k.json", 0).count() == 0


def test_packing_balances_cost():
    pieces = [(k, 0, n) for k, n in enumerate([64] * 4 + [32] * 8 + [8] * 32)]
    found = list(packing.balance(pieces, 12, 64))
    assert len(found) == len(pieces)  # nothing had to be cut
    assert {p[3] for p in found} == set(range(12))


def test_merge_replay_equals_the_library(spark):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(300)
    encoded = merge_replay.encode_documents(docs(spark, texts), path, block_chars=20_000)
    rows = merge_replay.decode_documents(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert merge_replay.encode_documents(docs(spark, texts).limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together_keep_their_own_ids(name):
    encoder = WordEncoder(read_definition(os.path.join(FOLDER, name)))
    # Made-up texts: loose spaces, control characters, combining accents, a special token's string.
    texts = ["", "  ", "a  b ", "x\0y z\0 \0", "\n a\n\n b  \n", "e ́a", "one <|endoftext|> two", "​ x 　", "so, so. (so)!"]
    texts.append(" ".join(f"word{i}," for i in range(250)))
    plain = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for group in ([t] for t in texts), [texts]:
        encoder.forget()
        found = [ids.tolist() for part in group for ids in encoder.encode(part, 7)]
        assert found == [ids + [7] for ids in plain]


class WithoutPlaces:
    """A tokenizer that refuses to track where in a text each token was found, which is slow."""

    def __init__(self, tokenizer):
        self.__dict__["tokenizer"] = tokenizer

    def __getattr__(self, name):
        assert name != "encode_batch"
        return getattr(self.tokenizer, name)

    def __setattr__(self, name, value):
        setattr(self.tokenizer, name, value)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_told_apart_without_their_tokens_places(name):
    encoder = WordEncoder(read_definition(os.path.join(FOLDER, name)))
    encoder.tokenizer = WithoutPlaces(encoder.tokenizer)
    texts = [t or "" for t in ODD] + random_texts(300) + ["a\0b \0 c", "Å ﬁ ǅ e\u0301\u0323 \u0301x \x85 \u2028y"]  # made up
    assert [f.tolist() for f in encoder.encode(texts, 7)] == reference(name, texts, 7)
