"""Every document operator on empty tables and on odd rows with clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barworks.llm import credentials, decontamination, mixing, quality, repeats, similar, tokens
from tests.llm import brute


def benchmark(spark):
    return spark.createDataFrame([(1, brute.sentence(2, 20)), (None, None), (2, "")], "item_id long, text string")


def scored(spark, docs):
    labels = spark.createDataFrame([(4, 1, 0), (6, 0, 0), (None, 1, 1), (5, None, 0)], "doc_id long, quality int, toxic int")
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


OPERATORS = {
    "quality": scored,
    "repeats": lambda spark, docs: repeats.remove_repeats(docs),
    "similar": lambda spark, docs: similar.similar_classes(docs),
    "credentials": lambda spark, docs: credentials.mask_credentials(credentials.find_credentials(docs)),
    "decontamination": lambda spark, docs: decontamination.find_passages(docs, benchmark(spark)),
    "mixing": lambda spark, docs: mixing.mix_sources(docs),
    "tokens": lambda spark, docs: tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_gets_a_result(spark, name):
    table, schema = brute.odd_documents()
    assert OPERATORS[name](spark, spark.createDataFrame([], schema)).collect() == []
    out = OPERATORS[name](spark, spark.createDataFrame(table, schema)).collect()
    assert sorted(str(r["doc_id"]) for r in out) == sorted(str(r[0]) for r in table)


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch):
    texts = [brute.sentence(i, 80) for i in range(40)] + [brute.sentence(3, 80) + " more"] + ["Intro " + brute.sentence(900, 30)]
    # a made-up credential
    texts.append(brute.sentence(901, 50) + " password = abcdefgh12345678 " + brute.sentence(902, 50))
    spark.createDataFrame(brute.rows(texts), brute.SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, brute.sentence(900, 25))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(out) == set(range(1, 41)) | {43}
    assert "abcdefgh12345678" not in out[43]["text"] and out[43]["n_chars"] == len(out[43]["text"])
    assert out[1]["text"] == texts[0]
    assert {"size", "target", "taken"} <= set(out[1].asDict())
    assert spark.read.parquet(f"{scratch}/documents.parquet").where(F.col("doc_id") == 1).first()["text"] == texts[0]
