"""Load price files as a stream while they land in a folder.

The file source hands over each new file whole, so a file is judged with its
own header (its first line) exactly as the batch load judges it.  A file
is named for its id.  Its symbol and landing time come from the landing manifest and its
line ids from the landing sequence, both read anew in every micro-batch.  A file that
lands before its rows there is set aside and tried again with every later
micro-batch and whenever the stream starts.

Every load appends its rows under a fresh load id and commits last, with the
files that it covered.  Readers see committed loads only and committed files are never loaded
again, so a stop at any point neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barworks.operators.load import judged_bars, loaded, quarantined
from barworks.sources import committed
from barworks.sources.text_files import file_number, split_lines


def watch_folder(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``root`` as a stream of whole files (path, content)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(root, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def with_landing_rows(arrived: DataFrame, files: DataFrame, line_ids: DataFrame) -> DataFrame:
    """``arrived`` (path, content) with file_id, symbol, landed_at, its ``lines`` and their ``ids``.

    ``ready`` tells whether the manifest knows the file and every line has its id.
    """
    named = arrived.select("*", file_number(F.col("path")).alias("file_id"), split_lines(F.col("content")).alias("lines"))
    # file ids rise with time, so a range skips most of the landing sequence
    first, last = named.agg(F.min("file_id"), F.max("file_id")).first()
    near = line_ids.filter(F.col("file_id").between(F.lit(first), F.lit(last)))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line_id"))), lambda e: e["line_id"])
    ids = near.join(named.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(in_order.alias("ids"))
    known = named.join(files.select("file_id", "symbol", "landed_at"), "file_id", "left").join(ids, "file_id", "left")
    n_ids = F.when(F.col("ids").isNull(), 0).otherwise(F.size("ids"))
    return known.withColumn("ready", F.col("landed_at").isNotNull() & (n_ids >= F.size("lines")))


def load_files(
    spark: SparkSession, arrived: DataFrame | None, files: DataFrame, line_ids: DataFrame, out_dir: str
) -> None:
    """Load whole files (path, content), and those set aside earlier, into ``out_dir``.

    ``files`` is the manifest (file_id, symbol, landed_at) and ``line_ids`` the landing
    sequence (file_id, line_no, line_id).  Bars go to ``bars``, other lines to
    ``quarantine``, and files without their rows yet to ``waiting``.
    """
    waiting = committed.read_or_none(spark, f"{out_dir}/waiting")
    sources = [df.withColumn("waited", F.lit(df is waiting)) for df in (waiting, arrived) if df is not None]
    if not sources:
        return
    new = sources[0] if len(sources) == 1 else sources[0].unionByName(sources[1])
    done = committed.commits(spark, out_dir)
    if done is not None:
        new = new.join(done.select("path"), "path", "left_anti")
    # a stop may have set a file aside twice
    new = new.groupBy("path").agg(F.first("content").alias("content"), F.max("waited").alias("waited"))
    new = new.persist(StorageLevel.DISK_ONLY)  # opens each file once
    batch = with_landing_rows(new, files, line_ids)
    # a ready file goes on as its lines
    batch = batch.withColumn("content", F.when(~F.col("ready"), F.col("content"))).persist(StorageLevel.DISK_ONLY)
    late = batch.filter(~F.col("ready") & ~F.col("waited")).select("path", "content")
    ready = batch.filter("ready")
    lines = ready.select("file_id", "symbol", "ids", F.posexplode("lines").alias("line_no", "line_text")).select(
        F.get("ids", F.col("line_no")).alias("line_id"), "file_id", "symbol", "line_no", "line_text"
    )
    judged = judged_bars(lines).persist(StorageLevel.DISK_ONLY)
    try:
        if not late.isEmpty():
            late.write.mode("append").parquet(f"{out_dir}/waiting")
        if not ready.isEmpty():
            load_id = committed.new_load_id()
            for name, rows in (("bars", loaded(judged, files)), ("quarantine", quarantined(judged))):
                rows.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{out_dir}/{name}")
            committed.commit(spark, out_dir, load_id, ready.select("path"))
    finally:
        judged.unpersist()
        batch.unpersist()
        new.unpersist()


def start_landed_files(
    spark: SparkSession,
    root: str,
    read_files: Callable[[], DataFrame],
    read_line_ids: Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch ``root`` and load each new file into ``out_dir`` (see ``load_files``).

    ``read_files`` and ``read_line_ids`` open the manifest and the landing sequence as they
    are at that moment.
    """
    def load(arrived: DataFrame | None) -> None:
        load_files(spark, arrived, read_files(), read_line_ids(), out_dir)

    load(None)
    return (
        watch_folder(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: load(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_loaded(spark: SparkSession, out_dir: str, part: str = "bars") -> DataFrame:
    """What ``start_landed_files`` committed: ``bars`` or ``quarantine``."""
    rows = committed.committed_rows(spark, out_dir, part)
    if rows is None:
        raise FileNotFoundError(f"nothing committed under {out_dir}")
    return rows.drop("load_id")
