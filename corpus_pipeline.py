"""Turn a table of raw documents into a training mix.

Each stage takes (spark, docs, data_dir), works on every document that the one before
kept, and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import credentials, decontamination, mixing, quality, similar
from barworks.session import new_folder
from barworks.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """Let further columns of the caller, whatever their names, pass ``stage`` as they are."""
    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")
        done = stage(spark, docs.select(*[c for c in docs.columns if c in COLUMNS], packed), data_dir)
        return done.select(*[F.col("other_columns")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return kept


@keeping_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scored = quality.score_quality(docs, quality.fit_on_tables(spark, docs, data_dir), "_quality")
    return scored.where(F.col("_quality") >= quality.THRESHOLD).select(*docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return similar.keep_one_of_each(docs)


@keeping_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark; a short item inside a longer text is no such passage."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~F.col("repeats_benchmark")).select(*docs.columns)


@keeping_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live credentials inside texts, not widely copied examples; every document stays."""
    found = credentials.find_credentials(docs)
    live = F.filter("credentials", lambda s: s["live"])
    return credentials.mask_credentials(found.withColumn("credentials", live)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how many words of each document the mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each written to the shared folder before the next."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
