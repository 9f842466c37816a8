"""The document pipeline and single-partition cases of the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from cohortflow.llm import context_mixing, passages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _passages string, a int, size int"


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)) + "."


def _folder(spark, path, texts, labels):
    """Documents with columns whose names the operators use themselves, and their ratings."""
    rows = [(i, t, "xx", "s", len(t or ""), "mine", 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_keeps_clean_texts_once(spark, tmp_path):
    good, shared = [_prose(s, 120) for s in range(40)], _prose(99, 70)
    junk = [" ".join(["click", "$$$", "buy"] * 30) + str(i) for i in range(40)]
    rude = [f"{_prose(200 + i, 30)} you utter blockhead {_prose(300 + i, 30)}" for i in range(40)]
    copies = [good[0], good[0] + " more"]
    holders = [f"{_prose(400 + i, 60)}\n{shared}\n{_prose(500 + i, 60)}" for i in range(3)]
    texts = [*good, *junk, *rude, *copies, *holders, None, "", " \n"]
    labels = [(i, int(not 40 <= i < 80), int(80 <= i < 120)) for i in range(120)]
    root = _folder(spark, tmp_path, texts, labels)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == SCHEMA.replace(",", "").split()[::2], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(40)) <= set(kept)
    assert not set(kept) & set(range(40, 122))
    assert all(kept[i] == t for i, t in enumerate(good))
    assert sum(shared in kept[i] for i in (122, 123, 124)) == 1
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).count() == 0


def test_likelihood_of_a_partition_of_blanks(spark):
    rows = [(i, None if i % 2 else " \n") for i in range(6)]
    blanks = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    words = spark.createDataFrame([(9, "some words here")], "doc_id bigint, text string")
    for docs, n in ((blanks, 6), (blanks.union(words), 7)):
        scored = context_mixing.score_texts(docs, F.lit(True)).collect()
        assert len(scored) == n and all(r.score < 0 for r in scored)
        assert {r.n_tokens for r in scored if r.doc_id < 9} == {1}


def test_passages_are_cut_beside_a_column_of_that_name(spark):
    shared = _prose(7, 80)
    texts = [f"{_prose(i, 30)} {shared}" for i in range(2)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, _passages string")
    cut = passages.cut_passages(docs, passages.repeated_passages(docs))
    assert cut.columns == docs.columns
    assert sum(shared in r.text for r in cut.collect()) == 1
