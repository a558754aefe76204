"""Yearly figures that follow the current bars load by load.

Each load of files passes three tables, in this order: it is merged into the current bars, the
change log gets what the merge changed, and the yearly figures take the changes over.  The merge
notes the changes in the version that it writes, so bars are read and compared once per load.  Every
table records the load together with its rows, so a run that stopped anywhere
is continued without applying a load twice or leaving one out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.changes import KEYS, PRICES_TYPE, STATS, bar_changes, follow_changes, merge_with_changes, readable, yearly_stats
from barworks.plans import jobs, prices
from barworks.session import new_folder
from barworks.sources import committed, tables

# what the change log takes from merged bars
MERGED = f"symbol string, trade_date date, high double, low double, close double, changed boolean, before {PRICES_TYPE}"
WHOLE_EVERY = 16  # updates, after which all figures are written, so that readers open no older ones


def _append(spark: SparkSession, rows: DataFrame, table_dir: str, load_id: str, **facts: int) -> None:
    """Append ``rows`` to ``table_dir``/rows and record ``load_id`` as their source."""
    attempt = committed.new_load_id()
    rows.withColumn("load_id", F.lit(attempt)).write.mode("append").parquet(f"{table_dir}/rows")
    about = spark.range(1).select(F.lit(load_id).alias("source_load"), *[F.lit(v).alias(k) for k, v in facts.items()])
    committed.commit(spark, table_dir, attempt, about)


def log_changes(spark: SparkSession, bars_dir: str, log_dir: str, load_id: str) -> None:
    """Write what merging load ``load_id`` into the current bars has changed."""
    merged = committed.version_of(spark, bars_dir, load_id, MERGED)
    _append(spark, bar_changes(merged), log_dir, load_id)


def logged_changes(spark: SparkSession, log_dir: str, load_id: str) -> DataFrame:
    """The changes that load ``load_id`` made to the current bars."""
    loads = committed.commits(spark, log_dir).filter(F.col("source_load") == load_id).select("load_id")
    return spark.read.parquet(f"{log_dir}/rows").join(loads, "load_id", "left_semi").drop("load_id")


def current_stats(spark: SparkSession, stats_dir: str) -> DataFrame | None:
    """The latest figures of every symbol and year; None before the first load."""
    log = committed.commits(spark, stats_dir)
    if log is None:
        return None
    start = log.agg(F.max(F.when(F.col("whole") == 1, F.col("step")))).first()[0]
    rows = spark.read.parquet(f"{stats_dir}/rows").join(log.filter(F.col("step") >= (start or 0)).select("load_id", "step"), "load_id")
    return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*STATS), "step").alias("_s")).select(*KEYS, "_s.*")


def update_stats(spark: SparkSession, changes: DataFrame, bars_dir: str, stats_dir: str, load_id: str) -> None:
    """Take the changes of one load over into the yearly figures.

    Only the figures of symbols and years that changed are written.  Bars are read
    only for those whose stored figures do not suffice.
    """
    stats, log = current_stats(spark, stats_dir), committed.commits(spark, stats_dir)
    updated = follow_changes(stats, changes).checkpoint()
    result = updated.filter(~F.col("rescan")).select(*KEYS, *STATS)
    open_keys = updated.filter("rescan").select(*KEYS)
    years = [int(r[0]) for r in open_keys.select("year").distinct().collect()]
    if years:
        bars = committed.current_partitions(spark, bars_dir, "year").filter(F.col("year").isin(years))
        bars = bars.withColumn("year", F.col("year").cast("string")).join(open_keys, KEYS, "left_semi").drop("year")
        result = result.unionByName(yearly_stats(bars))
    step = 1 if log is None else log.agg(F.max("step")).first()[0] + 1
    whole = step % WHOLE_EVERY == 0
    if whole and stats is not None:
        result = result.unionByName(stats.join(updated, KEYS, "left_anti"))
    _append(spark, result, stats_dir, load_id, step=step, whole=int(whole))


def follow_loads(spark: SparkSession, root: str) -> None:
    """Take every load under ``root``/ingest through the current bars, the change log and the figures."""
    ingest_dir, log_dir, bars_dir, stats_dir = (f"{root}/{name}" for name in ("ingest", "changes", "current", "stats"))
    unlogged, unmerged = (set(jobs.waiting_loads(spark, ingest_dir, table)) for table in (log_dir, bars_dir))
    for load_id in jobs.waiting_loads(spark, ingest_dir, stats_dir):
        if load_id in unmerged:
            jobs.upsert(spark, jobs.committed_bars(spark, ingest_dir, load_id), bars_dir, load_id, merge_with_changes)
        if load_id in unlogged:
            log_changes(spark, bars_dir, log_dir, load_id)
        update_stats(spark, logged_changes(spark, log_dir, load_id), bars_dir, stats_dir, load_id)


def run_incremental_stats(
    spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, n_batches: int, headers: DataFrame | None = None
) -> DataFrame:
    """Load files in landing order and keep the yearly figures under ``root`` current.

    A run that stopped anywhere is continued by the next one with the same ``root``, and
    files that landed since then are added.  Returns symbol, year, n, avg_close, widest_date and widest_swing.
    """
    follow_loads(spark, root)
    for _ in jobs.ingest_batches(spark, lines, files, f"{root}/ingest", n_batches, headers):
        follow_loads(spark, root)
    stats = current_stats(spark, f"{root}/stats")
    if stats is None:
        raise FileNotFoundError("no landed files to load")
    return readable(stats)


def incremental_yearly_stats(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Mean close and widest day of every symbol and year, kept up over ``n_batches`` loads."""
    return run_incremental_stats(
        spark, prices.lines(spark, data_dir), tables.price_files(spark, data_dir), new_folder(spark, "yearly_stats"), n_batches,
        prices.file_headers(spark, data_dir),
    )
