"""Bursts of quotes per symbol, kept current while messages arrive in any order.

A burst is a row of messages that follow each other within half an hour.  Each micro-batch
merges its own bursts into the stored ones, so a late message, however old, extends,
joins or adds bursts at its own time.  What a micro-batch merged is committed with its
name: one that Spark replays after a stop is not merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barworks.operators import quotes
from barworks.sources import committed
from barworks.streaming.arrivals import micros
from barworks.streaming.quotes import EVERY_TWO_SECONDS

GAP_MINUTES = 30
BUCKETS = 64  # that the symbols are spread over; a micro-batch rewrites the buckets it touches


def batch_bursts(messages: DataFrame) -> DataFrame:
    """symbol, start_ts, end_ts and n_messages of messages (symbol, at) in the same half hour of the clock.

    They surely belong to one burst.  Adding them up before anything is sorted
    leaves a busy symbol with as many rows as there are half hours.
    """
    slot = F.floor(micros(F.col("at")) / (GAP_MINUTES * 60_000_000))
    return messages.groupBy("symbol", slot.alias("slot")).agg(
        F.min("at").alias("start_ts"), F.max("at").alias("end_ts"), F.count(F.lit(1)).alias("n_messages")
    ).drop("slot")


def joined_bursts(bursts: DataFrame) -> DataFrame:
    """``bursts`` with those joined that overlap or follow each other within the gap."""
    by_start = Window.partitionBy("symbol").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(micros(F.col("start_ts")) - micros(reached) > GAP_MINUTES * 60_000_000, F.lit(True))
    numbered = bursts.withColumn("_apart", apart).withColumn(
        "_burst", F.count_if("_apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("symbol", "_burst").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_messages").alias("n_messages")
    ).drop("_burst")


def merge_bursts(messages: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch (symbol, at) into the table, unless the table has it."""
    spark, name = messages.sparkSession, f"messages-{batch_id}"
    log = committed.commits(spark, table_dir)
    if log is not None and not log.filter(F.col("source_load") == name).isEmpty():
        return
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int")
    new = batch_bursts(messages).withColumn("bucket", bucket).persist()
    try:
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        stored = committed.current_partitions(spark, table_dir, "bucket")
        both = new if stored is None else new.unionByName(stored.filter(F.col("bucket").isin(touched)).select(*new.columns))
        committed.write_partitions(joined_bursts(both).withColumn("bucket", bucket), table_dir, "bucket", touched, name)
    finally:
        new.unpersist()


def start_sessions(
    messages: DataFrame, table_dir: str, checkpoint_dir: str, header: str = quotes.DEFAULT_HEADER, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the bursts of accepted messages with a symbol current at ``table_dir``.

    A message counts at its event time, or at its arrival where it has none.
    """
    judged = quotes.judge_messages(messages, header).filter("reason is null and msg_key is not null")
    timed = judged.select(F.col("msg_key").alias("symbol"), F.coalesce("event_ts", "arrived_at").alias("at"))
    return (
        timed.writeStream.foreachBatch(lambda batch, batch_id: merge_bursts(batch, batch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or EVERY_TWO_SECONDS)).start()
    )


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """symbol, start_ts, end_ts, n_messages and gap_seconds, the silence before each burst (null for the first)."""
    bursts = committed.current_partitions(spark, table_dir, "bucket")
    if bursts is None:
        raise FileNotFoundError(f"no bursts under {table_dir}")
    before = F.lag("end_ts").over(Window.partitionBy("symbol").orderBy("start_ts"))
    gap = (micros(F.col("start_ts")) - micros(before)) / 1_000_000
    return bursts.select("symbol", "start_ts", "end_ts", "n_messages", gap.alias("gap_seconds"))
