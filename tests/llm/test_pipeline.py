"""The stages one after another over rows made up for this test, and the smallest tables."""

import os

import corpus_pipeline
from orderlens.sources.tables import read_table

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_all_but_the_last_stage_return_documents(spark):
    docs = read_table(spark, ODD, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, ODD), name)
        assert kept.columns == columns and kept.dtypes == docs.dtypes
        assert 0.8 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    assert docs.count() < count
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, ODD)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents_pass_every_stage(spark):
    docs = read_table(spark, ODD, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, ODD).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"term{i}" for i in range(300))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "a"), (None, text, "a"), (None, text, "a"), (1, other, "a"), (None, "own words only", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text, "a"), (1, other, "a"), (None, "own words only", None)], key=str)
