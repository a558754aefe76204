"""How the delivering feeds compare: completeness, faulty lines, and whose bars come first or are overruled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.load import judged_bars
from barworks.plans import prices
from barworks.plans.market import ROUNDING
from barworks.session import shared_dir
from barworks.sources import tables

PER_FILE = ["n_lines", "n_quarantined", "n_bars", "n_first", "n_overruled"]


def scorecard(judged: DataFrame, files: DataFrame) -> DataFrame:
    """One row per feed and month in which its files landed; counts are 0, never null.

    ``judged`` are the lines of `judged_bars` and ``files`` their manifest.  n_short counts files with fewer lines than
    declared; n_lines leaves out each file's first line.  n_first are the bars that came before all others for
    their symbol and date, n_overruled those whose close differs, by more than rounding, from that of the bar landed last.
    """
    shared_dir(judged.sparkSession)
    landed = files.select("file_id", "landed_at")
    # parsed once; both the bars per date and the counts per file read what is written here
    lines = judged.select(
        "file_id", "line_id", "line_no", F.col("reason").isNull().alias("is_bar"), "symbol", "trade_date", "close"
    ).join(landed, "file_id", "left").checkpoint()
    turn = F.struct("landed_at", "line_id")
    bars = lines.filter("is_bar")
    dates = bars.groupBy("symbol", "trade_date").agg(F.min(turn).alias("first"), F.max_by("close", turn).alias("current"))
    agree = (F.col("close") == F.col("current")) | (F.abs(F.col("close") - F.col("current")) <= ROUNDING)
    compared = bars.join(dates, ["symbol", "trade_date"]).groupBy("file_id").agg(
        F.count_if(turn == F.col("first")).alias("n_first"), F.count_if(~agree).alias("n_overruled")
    )
    counted = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.expr("line_no > 0")).alias("n_lines"),
        F.count_if(F.expr("line_no > 0 AND NOT is_bar")).alias("n_quarantined"),
        F.count_if(F.expr("line_no > 0 AND is_bar")).alias("n_bars"),
    )
    per_file = files.join(counted, "file_id", "left").join(compared, "file_id", "left")
    month = F.trunc(F.col("landed_at").cast("date"), "month").alias("month")
    return per_file.groupBy("feed", month).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.coalesce("received", F.lit(0)) < F.col("declared_lines")).alias("n_short"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in PER_FILE],
    )


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds month by month."""
    return scorecard(judged_bars(prices.lines(spark, data_dir), prices.file_headers(spark, data_dir)), tables.price_files(spark, data_dir))
