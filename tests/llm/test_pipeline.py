"""The corpus pipeline over odd rows, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string"


WORDS = """the of and to in a is that for with road river house wood people years town small before under light stone
north water garden letter winter answer morning table paper""".split()


def prose_of(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=150))


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    prose, other = prose_of(1), prose_of(2)
    rows = [
        (1, prose, "en", "s", len(prose), None), (2, prose.replace(" ", "  "), None, None, None, None),
        (3, other + " token = abcdefghijklmnop", "en", "s", 0, "b"),  # a made-up credential
        (4, None, None, None, None, None), (5, "", "en", "s", 0, None), (None, "### " * 50, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = []
    for k, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "blob"]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[1, 2, 3], [2, 3], [2, 3], [2, 3]]
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert texts[3]["text"].endswith(" [secret]") and texts[3]["n_chars"] == len(texts[3]["text"])
    assert texts[2]["text"] == rows[1][1]
    packed = pipeline.packed_sequences(spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {2, 3}


def test_copies_go_whatever_their_ids(spark):
    one, two, three = prose_of(1), prose_of(2), prose_of(3)
    spaced = lambda text: text.replace(" ", "  ", 1)
    rows = [(7, one), (7, one), (None, one), (None, two), (None, two), (None, spaced(two)), (7, three), (8, three), (8, three)]
    docs = spark.createDataFrame([(i, t, None, None, len(t), None) for i, t in rows], SCHEMA).repartition(3)
    left = lambda stage: sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, "").collect())
    assert left(pipeline.distinct_documents) == sorted([(7, one), (0, spaced(two)), (7, three)])
    found = left(pipeline.distant_documents)
    assert [(i, t.replace("  ", " ")) for i, t in found] == sorted([(7, one), (0, two), (7, three)])


def test_columns_named_like_those_of_a_stage(spark):
    rows = [(k, prose_of(k % 3) + " token = abcdefghijklmnop", None, None, 1, "b", k, "r", "f") for k in range(6)]  # made up
    docs = spark.createDataFrame(rows, f"{SCHEMA}, number long, Row string, findings string")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert docs.columns[5:] == ["blob", "number", "Row", "findings"]
    assert sorted(r[5:] for r in docs.collect()) == [("b", k, "r", "f") for k in range(3)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
