import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_decisions_hold(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data).checkpoint()
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= rows
        docs, rows = kept, kept.count()
    tokens = corpus_pipeline.encode_documents(spark, docs, data)
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert {(r.doc_id, r.text) for r in tokens.collect()} == texts


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _found int, node string"


def texts(docs):
    return sorted((r.doc_id or 0, r.text or "") for r in docs.collect())


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    """A made-up text shares its id with a copy of another: only the copy goes."""
    first, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, first), (2, first + " end"), (2, other), (3, None), (3, None), (None, "alone " * 9), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 1, "x") for i, t in rows], COLUMNS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.dtypes == docs.dtypes
    assert texts(got) == sorted((i or 0, t or "") for i, t in rows if t != first + " end")


def test_leaks_go_but_short_items_delete_nothing(spark, tmp_path):
    item = "what is the tallest made up mountain"
    spark.createDataFrame([(1, item), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {item} then"), (2, "the end"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 1, "x") for i, t in rows], COLUMNS)
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert got.dtypes == docs.dtypes and texts(got) == [(2, "the end"), (3, ""), (4, "")]


def test_stages_take_an_empty_table(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("_found", F.lit(1)).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0
