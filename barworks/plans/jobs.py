"""End-to-end jobs: they read the landed tables, write their outputs and
return the main result.

Every job takes its input folder and an output folder.  The ``*_job``
functions with the signature ``(spark, data_dir)`` pick a fresh output folder
under the cluster's shared checkpoint folder, for runs that only need the
returned rows.

A job with several outputs parses its input once and writes that result before
anything else reads it, so the outputs read a written table instead of recomputing
the parse, and a lost executor costs only the tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.dates import calendar_year
from barworks.functions.maps import get
from barworks.functions.numbers import daily_swing, exact_mean, is_number, to_double
from barworks.operators import parse, records, swings, validate, yearly
from barworks.operators.load import INGEST_COLUMNS, judged_bars, loaded, merge_bars, quarantined
from barworks.plans import prices, profiles
from barworks.session import new_folder
from barworks.sources import committed, tables


class StrictValueError(ValueError):
    """A value the strict setting does not accept (a bad number or date)."""


def _require(**paths: str | None) -> None:
    missing = [name for name, value in paths.items() if not value]
    if missing:
        raise ValueError(f"missing location(s): {', '.join(missing)}")


def _parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    # outputs that repeat the lines are large; zstd leaves a third less of them than the default codec
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# -- line checks -------------------------------------------------------------------


def run_line_checks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Check landed lines once and write kept and rejected ones side by side.

    Writes ``outcome=clean`` and ``outcome=rejected`` (with the first check that
    a line fails as ``reason``) under ``output_dir``.  Returns the rejected
    lines, read back.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    checked = prices.checked(spark, input_dir).select(
        "line_id", "file_id", "line_no", "line_text", "reason", outcome.alias("outcome")
    )
    _parquet(checked, output_dir, ["outcome"])
    written = spark.read.schema(checked.schema).parquet(output_dir)
    return written.filter(F.col("outcome") == "rejected").drop("outcome")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail a check, written beside the clean ones in a fresh folder."""
    return run_line_checks(spark, data_dir, new_folder(spark, "checked_lines"))


# -- yearly averages ---------------------------------------------------------------


def run_yearly_averages(
    spark: SparkSession, input_dir: str, output_dir: str, strict_numbers: bool = False, csv_files: bool = False
) -> DataFrame:
    """Validate landed lines, parse closes and write the yearly figures.

    Writes ``rejected`` (lines with their reason), ``yearly`` (unsorted),
    ``yearly_sorted`` (by symbol, then year as text) and ``yearly_nested``
    (year, (year, record)).  With ``strict_numbers`` a valid line whose Close
    is not a number stops the job before any output is written; a file without a
    Close column does not.  With ``csv_files`` the input is a folder of price files.
    Returns symbol, year, n, avg_close, first_line_id, endpoint_close.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    checked = (prices.checked_files if csv_files else prices.checked)(spark, input_dir)
    valid = F.col("reason").isNull()
    close = validate.field("close_pos")
    # lines are parsed here and nowhere else: every output below reads what this wrote
    parsed_dir = new_folder(spark, "yearly_averages_parsed")
    _parquet(checked.select(
        "line_id", "file_id", "symbol", "line_no", F.when(~valid, F.col("line_text")).alias("line_text"), "reason",
        F.when(valid, calendar_year(F.col("trade_date"))).alias("year"),
        F.when(valid, close).alias("close_text"), F.when(valid, to_double(close)).alias("close"),
    ), parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    closes = parsed.filter(valid)
    if strict_numbers:
        bad = closes.filter("close_text is not null and close is null").select("line_id", "close_text").limit(1).collect()
        if bad:
            raise StrictValueError(f"Close is not a number on line {bad[0]['line_id']}: {bad[0]['close_text']!r}")
    _parquet(validate.rejected(parsed).select("line_id", "file_id", "symbol", "line_no", "line_text", "reason"),
             f"{output_dir}/rejected")
    _parquet(yearly.yearly_summary(closes), f"{output_dir}/yearly")
    result = spark.read.parquet(f"{output_dir}/yearly")
    _parquet(result.orderBy("symbol", "year"), f"{output_dir}/yearly_sorted")
    record = F.struct("symbol", "n", "n_close", "avg_close", "first_line_id", "first_close", "endpoint_close")
    nested = result.select("year", F.struct(F.col("year"), record.alias("record")).alias("value"))
    _parquet(nested, f"{output_dir}/yearly_nested")
    return result.select("symbol", "year", "n", "avg_close", "first_line_id", "endpoint_close")


def yearly_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly averages job with lenient numbers and a fresh output folder."""
    return run_yearly_averages(spark, data_dir, new_folder(spark, "yearly_averages"))


# -- swing report ------------------------------------------------------------------


def run_swing_report(
    spark: SparkSession, input_dir: str, output_dir: str, strict_values: bool = False, csv_files: bool = False
) -> DataFrame:
    """Parse lines by date once, then write the swing reports.

    Writes ``parsed`` (all date-keyed rows), ``bars`` (rows with a date),
    ``bars_by_date`` (sorted by symbol, date, line), ``widest_per_date``,
    ``widest_per_year`` (sorted by year text), ``endpoint_by_year`` (sorted),
    ``summary`` (per symbol) and ``overall`` (totals and the widest day).  With ``strict_values`` a Date that is not a date or a
    High, Low or Close that is not a number stops the job before anything is
    written; columns that a file does not have are not checked.  With
    ``csv_files`` the input is a folder of price files.  Returns the per-symbol summary.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    checked = (prices.checked_files if csv_files else prices.checked)(spark, input_dir)
    parsed = parse.keyed_by_date(checked)
    if strict_values:
        bad_date = F.col("date_text").isNotNull() & F.col("trade_date").isNull()
        bad_number = F.lit(False)
        for name in ("High", "Low", "Close"):
            bad_number = bad_number | (get(F.col("rec"), name).isNotNull() & F.col(name.lower()).isNull())
        bad = parsed.filter(bad_date | bad_number).select("line_id").limit(1).collect()
        if bad:
            raise StrictValueError(f"bad date or number on line {bad[0]['line_id']}")
    _parquet(parsed, f"{output_dir}/parsed")
    parsed = spark.read.parquet(f"{output_dir}/parsed")
    bars = parse.bars(parsed)
    _parquet(bars, f"{output_dir}/bars")
    bars = spark.read.parquet(f"{output_dir}/bars")
    _parquet(bars.select("symbol", "trade_date", "line_id", "high", "low", "close", "swing")
             .orderBy("symbol", "trade_date", "line_id"), f"{output_dir}/bars_by_date")
    _parquet(swings.max_swing_per_date(bars), f"{output_dir}/widest_per_date")
    _parquet(swings.max_swing_per_year(parsed).orderBy("symbol", "year"), f"{output_dir}/widest_per_year")
    by_prefix = yearly.yearly_endpoint_close(
        parsed.filter(F.col("year_key").isNotNull()).withColumnRenamed("year_key", "year")
    )
    _parquet(by_prefix.orderBy("symbol", "year"), f"{output_dir}/endpoint_by_year")

    counts = swings.record_counts(parsed)
    widest = swings.max_swing_overall(bars).select(
        "symbol",
        F.col("trade_date").alias("widest_date"),
        F.col("line_id").alias("widest_line_id"),
        F.col("swing").alias("widest_swing"),
    )
    summary = counts.join(widest, "symbol", "left")
    _parquet(summary, f"{output_dir}/summary")
    summary = spark.read.parquet(f"{output_dir}/summary")
    # one row: totals over symbols and the widest day of all (same ranking)
    overall_rank = swings.swing_rank(
        F.col("widest_swing"), [F.unix_date(F.col("widest_date")), F.col("widest_line_id")]
    )
    overall = summary.agg(
        F.sum("n_parsed").alias("n_parsed"),
        F.sum("n_kept").alias("n_kept"),
        F.sum("n_dates").alias("n_symbol_dates"),
        F.max_by(F.struct("symbol", "widest_date", "widest_line_id", "widest_swing"),
                 F.when(F.col("widest_date").isNotNull(), overall_rank)).alias("widest"),
    ).select("n_parsed", "n_kept", "n_symbol_dates", "widest.*")
    _parquet(overall, f"{output_dir}/overall")
    return summary.select(
        "symbol", "n_parsed", "n_kept", "n_dates", "widest_date", "widest_line_id", "widest_swing"
    )


def swing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The swing report with lenient values and a fresh output folder."""
    return run_swing_report(spark, data_dir, new_folder(spark, "swing_report"))


# -- report on a folder ----------------------------------------------------------------


def run_folder_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Yearly closes and widest days of a folder of price files.

    Writes ``report`` (sorted by year as text, then symbol) and ``rejected`` (file,
    position, text and reason).  Returns the report: symbol, year, n, avg_close,
    endpoint_close, widest_date, widest_swing.  Null and NaN swings are never the widest.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    checked = prices.checked_files(spark, input_dir)
    _parquet(validate.rejected(checked).select("file_path", "line_no", "line_text", "reason"), f"{output_dir}/rejected")
    swing = daily_swing(to_double(validate.field("high_pos")), to_double(validate.field("low_pos")))
    rows = validate.passed(checked).select(
        "symbol", "line_id", "trade_date", calendar_year(F.col("trade_date")).alias("year"),
        to_double(validate.field("close_pos")).alias("close"), F.when(is_number(swing), swing).alias("swing"),
    )
    widest = F.max(F.when(F.col("swing").isNotNull(), F.struct("swing", (-F.unix_date("trade_date")).alias("days"))))
    report = rows.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("n"), exact_mean(F.col("close")).alias("avg_close"), *yearly.endpoint_aggs(), widest.alias("widest")
    ).select(
        "symbol", "year", "n", "avg_close",
        yearly.endpoint_close(F.col("n"), F.col("first_close"), F.col("last_close")).alias("endpoint_close"),
        F.date_from_unix_date(-F.col("widest.days")).alias("widest_date"), F.col("widest.swing").alias("widest_swing"),
    )
    _parquet(report.orderBy("year", "symbol"), f"{output_dir}/report")
    return spark.read.parquet(f"{output_dir}/report")


# -- ingest and upsert ----------------------------------------------------------------

def ingest(
    spark: SparkSession, lines: DataFrame, files: DataFrame, table_dir: str, headers: DataFrame | None = None, by_symbol: bool = True
) -> str | None:
    """Load the files of ``lines`` not yet loaded into the bar table at ``table_dir``.

    Bars go to ``bars`` partitioned by symbol and year, quarantined lines to
    ``quarantine``; both carry the load id.  A table whose loads are only merged into another
    one needs no file for each symbol and year: without ``by_symbol``, bars go to ``loads``, a partition for each load.  The load is committed last, with
    the ids of the files it covered, so files already committed are skipped
    and a stopped load is redone on the next run.  With no new file nothing is
    written.  ``headers`` (one row per
    file, as ``validate.file_headers`` gives) may cover more files than
    ``lines``; by default they are taken from ``lines``.  Returns the load id, None without new files.
    """
    done = committed.commits(spark, table_dir)
    if done is not None and "file_id" in done.columns:
        lines = lines.join(done.select("file_id"), "file_id", "left_anti")
    if lines.isEmpty():
        return None
    load_id = committed.new_load_id()
    # split and checked once; a partition lost with its executor is computed again
    judged = judged_bars(lines, headers).persist(StorageLevel.DISK_ONLY)
    try:
        bars = loaded(judged, files).withColumn("load_id", F.lit(load_id))
        if by_symbol:
            # by symbol alone: one task makes a symbol's folder, and the commit moves it as a whole
            (bars.withColumn("year", calendar_year(F.col("trade_date"))).hint("rebalance", "symbol")
             .write.mode("append").partitionBy("symbol", "year").parquet(f"{table_dir}/bars"))
        else:
            bars.write.mode("append").partitionBy("load_id").parquet(f"{table_dir}/loads")
        (quarantined(judged).withColumn("load_id", F.lit(load_id))
         .write.mode("append").parquet(f"{table_dir}/quarantine"))
        committed.commit(spark, table_dir, load_id, judged.select("file_id").distinct())
    finally:
        judged.unpersist()
    return load_id


def committed_bars(spark: SparkSession, table_dir: str, load_id: str | None = None) -> DataFrame:
    """The committed rows of the bar table at ``table_dir`` (of one load if given)."""
    layouts = [committed.committed_rows(spark, table_dir, name) for name in ("bars", "loads")]
    parts = [rows.select("load_id", *INGEST_COLUMNS) for rows in layouts if rows is not None]
    if not parts:
        raise FileNotFoundError(f"no committed bars under {table_dir}")
    rows = reduce(DataFrame.unionByName, parts)
    if load_id is not None:
        rows = rows.filter(F.col("load_id") == load_id)
    return rows.select(*INGEST_COLUMNS)


def committed_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed quarantined lines of the bar table at ``table_dir``."""
    rows = committed.committed_rows(spark, table_dir, "quarantine")
    if rows is None:
        raise FileNotFoundError(f"no committed quarantine under {table_dir}")
    return rows.select("line_id", "file_id", "symbol", "line_no", "line_text", "reason")


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed price file into a fresh bar table and return its rows."""
    table_dir = new_folder(spark, "bars")
    ingest(spark, prices.lines(spark, data_dir), tables.price_files(spark, data_dir), table_dir,
           prices.file_headers(spark, data_dir))
    return committed_bars(spark, table_dir)


# Merges incoming rows into the current ones (None at first); the result has ``year``.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def upsert(
    spark: SparkSession, incoming: DataFrame, table_dir: str, load_id: str | None = None, merge: Merge = merge_bars
) -> DataFrame | None:
    """Merge ``incoming`` rows into the current table at ``table_dir``, by default bars of files.

    ``load_id`` names the load that ``incoming`` comes from; it is committed
    together with the merged rows, so `merge_loads` never merges it again.

    The table is partitioned by trade year.  Only the years ``incoming``
    touches are read, merged and written as a new version; the others keep
    their latest committed version.  Returns the whole current table, None while it has no row.
    """
    touched = [r[0] for r in incoming.select(F.year("trade_date")).distinct().collect()]
    current = committed.current_partitions(spark, table_dir, "year")
    if current is not None:
        current = current.filter(F.col("year").isin(touched))
    merged = merge(current, incoming)
    committed.write_partitions(merged, table_dir, "year", touched, load_id)
    return committed.current_partitions(spark, table_dir, "year")


def merged_loads(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The loads (load_id) that the current table has, None before the first."""
    log = committed.commits(spark, table_dir)
    return None if log is None else log.select(F.col("source_load").alias("load_id"))


def waiting_loads(spark: SparkSession, ingest_dir: str, table_dir: str) -> list[str]:
    """The committed loads of files that the table at ``table_dir`` does not have yet, oldest first."""
    loads = committed.commits(spark, ingest_dir)
    if loads is None:
        return []
    merged = merged_loads(spark, table_dir)
    if merged is not None:
        loads = loads.join(merged, "load_id", "left_anti")
    # one row per load, not per file
    waiting = loads.groupBy("load_id").agg(F.min("committed_at").alias("at")).orderBy("at", "load_id")
    return [row["load_id"] for row in waiting.collect()]


def merge_loads(spark: SparkSession, ingest_dir: str, table_dir: str, merge: Merge = merge_bars) -> None:
    """Merge every committed load of files that the current table does not have yet, oldest first.

    A run may stop between the commit of a load and its merge; the next run finds
    the load here.
    """
    for load_id in waiting_loads(spark, ingest_dir, table_dir):
        upsert(spark, committed_bars(spark, ingest_dir, load_id), table_dir, load_id, merge)


def landing_batches(files: DataFrame, n_batches: int) -> list[tuple[object, object]]:
    """Up to ``n_batches`` landing-time ranges [start, end), in landing order.

    Ranges follow whole landing months; only the distinct months reach the
    driver, a list bounded by the time span of the landings, not by their
    number.
    """
    months = files.select(F.date_trunc("month", F.col("landed_at")).alias("m")).distinct().orderBy("m").collect()
    starts = [r["m"] for r in months if r["m"] is not None]
    if not starts:
        return []
    step = max(1, -(-len(starts) // n_batches))
    cuts = starts[::step]
    return [(c, cuts[i + 1] if i + 1 < len(cuts) else None) for i, c in enumerate(cuts)]


def ingest_batches(
    spark: SparkSession, lines: DataFrame, files: DataFrame, ingest_dir: str, n_batches: int, headers: DataFrame | None = None
) -> Iterator[None]:
    """Ingest files in up to ``n_batches`` loads in landing order, handing back control after each."""
    for start, end in landing_batches(files, n_batches):
        in_batch = F.col("landed_at") >= F.lit(start)
        if end is not None:
            in_batch = in_batch & (F.col("landed_at") < F.lit(end))
        batch_files = files.filter(in_batch)
        batch_lines = lines.join(batch_files.select("file_id"), "file_id", "left_semi")
        ingest(spark, batch_lines, batch_files, ingest_dir, headers, by_symbol=False)
        yield


def upsert_batches(
    spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, n_batches: int,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Ingest files batch by batch in landing order, merging each batch into the current bars.

    A run that stopped anywhere is continued by the next one with the same ``root``.
    """
    merge_loads(spark, f"{root}/ingest", f"{root}/current")
    for _ in ingest_batches(spark, lines, files, f"{root}/ingest", n_batches, headers):
        merge_loads(spark, f"{root}/ingest", f"{root}/current")
    current = committed.current_partitions(spark, f"{root}/current", "year")
    if current is None:
        raise FileNotFoundError("no landed files to load")
    return current


def upsert_daily_bars(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Load files in landing order in ``n_batches`` batches, merging each into the bar table."""
    root = new_folder(spark, "daily_bars")
    current = upsert_batches(
        spark, prices.lines(spark, data_dir), tables.price_files(spark, data_dir), root, n_batches,
        prices.file_headers(spark, data_dir),
    )
    return current.select("symbol", "trade_date", "line_id", "file_id", "open", "high", "low", "close",
                          "adj_close", "volume", "n_versions")


# -- profiles ------------------------------------------------------------------------------


def run_merge_profile_updates(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert updates into each symbol's latest profile and write a new version.

    Writes the merged profiles as a new version of ``profiles`` (the previous
    version stays readable until the new one commits) and the updates that
    matched no profile as a new version of ``unmatched_updates``.  The same
    input gives the same table.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    merged = profiles.merged_profiles(spark, input_dir)
    committed.write_version(merged, f"{output_dir}/profiles")
    committed.write_version(profiles.unmatched_updates(spark, input_dir), f"{output_dir}/unmatched_updates")
    return committed.current_version(spark, f"{output_dir}/profiles")


def merge_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged profiles written to a fresh folder."""
    return run_merge_profile_updates(spark, data_dir, new_folder(spark, "profiles"))


def run_profile_history(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write every version of every profile as the new state of the table at ``output_dir``.

    The history is built from all loads and updates there are, so rows that come in
    batches, late ones too, give the same table as one run over all of them.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    committed.write_version(profiles.profile_versions(spark, input_dir), output_dir)
    return committed.current_version(spark, output_dir)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile history written to a fresh folder."""
    return run_profile_history(spark, data_dir, new_folder(spark, "profile_history"))


def enrich_bars_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with its symbol's current exchange, currency and sector."""
    merged = profiles.merged_profiles(spark, data_dir)
    attrs = F.col("attrs")
    facts = merged.select(
        "symbol",
        get(attrs, "exchange").alias("exchange"),
        get(attrs, "currency").alias("currency"),
        get(attrs, "sector").alias("sector"),
    )
    bars = prices.bar_rows(spark, data_dir).select("line_id", "symbol", "trade_date", "close")
    return bars.join(facts, "symbol", "left").select(
        "line_id", "symbol", "trade_date", "close", "exchange", "currency", "sector"
    )


def run_join_merge(spark: SparkSession, input_dir: str, output_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the inner join, the left join and the merged records, and count them.

    Returns the merged records (read back) and the counts: inner rows,
    left-join rows and left rows with no match.
    """
    _require(input_dir=input_dir, output_dir=output_dir)
    left = tables.symbol_profiles(spark, input_dir)
    right = tables.profile_updates(spark, input_dir)
    _parquet(records.join_records(left, right, "inner"), f"{output_dir}/inner")
    _parquet(records.join_records(left, right, "left"), f"{output_dir}/left_outer")
    left_rows = spark.read.parquet(f"{output_dir}/left_outer")
    _parquet(records.merge_joined(left_rows), f"{output_dir}/merged")
    counts_row = left_rows.agg(
        F.count(F.lit(1)).alias("left_rows"),
        F.count("upd_id").alias("inner_rows"),
        F.count(F.when(F.col("upd_id").isNull(), F.lit(1))).alias("unmatched_rows"),
    )
    _parquet(counts_row, f"{output_dir}/counts")
    counts = spark.read.parquet(f"{output_dir}/counts").first().asDict()
    return spark.read.parquet(f"{output_dir}/merged"), counts


def join_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join-and-merge job into a fresh folder; returns the merged records."""
    merged, _counts = run_join_merge(spark, data_dir, new_folder(spark, "join_merge"))
    return merged

