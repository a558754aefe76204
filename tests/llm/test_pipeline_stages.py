"""Pipeline stages return the caller's columns as they were, also on empty tables and without ids."""

import pytest

import corpus_pipeline
from tests.llm import brute

EXTRA = ["_items", "_ranges", "_repeats", "n_words", "_quality", "credentials", "hit_items", "other_columns", "digest"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 9)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, brute.sentence(900, 30)), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_other_columns_pass_through(spark, folder, name, stage):
    texts = [brute.sentence(i, 60) for i in range(8)] + [None, ""]
    table = [(*r[:2], None, None, None, *[f"{c}{r[0]}" for c in EXTRA]) for r in brute.rows(texts, [*range(1, 9), None, None])]
    docs = spark.createDataFrame(table, f"{brute.SCHEMA}, {', '.join(f'{c} string' for c in EXTRA)}")
    out = stage(spark, docs, folder)
    assert out.columns[: len(docs.columns)] == docs.columns
    rows = out.collect()
    assert rows
    for r in rows:
        assert [r[c] for c in EXTRA] == [f"{c}{r['doc_id']}" for c in EXTRA]
    assert stage(spark, docs.limit(0), folder).count() == 0
