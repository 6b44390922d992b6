"""Stages of the corpus pipeline on rows that lack labels or an id of their own; all texts are made up here."""

import random

import pytest

import corpus_pipeline


def words(n, seed):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(5000)}" for _ in range(n))


@pytest.fixture()
def docs(spark):
    shared = words(60, 1)
    rows = [(1, shared), (1, shared), (2, shared), (3, shared), (3, words(80, 2)), (None, shared), (None, words(70, 3)), (4, f"{shared} {words(90, 4)}")]
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")


def test_all_documents_stay_without_labels(spark, docs, scratch):
    spark.createDataFrame([(1, None), (99, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.accept_by_model(spark, docs, scratch).count() == docs.count()


def test_rows_without_an_own_id_stay(spark, docs, scratch):
    rows = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    expected = sorted({r for r in rows if r[0] != 2})
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == expected
    cut = corpus_pipeline.cut_shared_passages(spark, kept, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == sorted((i, words(90, 4) if i == 4 else t) for i, t in expected)
    assert corpus_pipeline.pack_sequences(spark, cut, scratch).count() == len(expected)
