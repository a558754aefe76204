"""Which month's files changed the published yearly averages, and by how much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.dates import calendar_year
from barworks.functions.numbers import decimal_parts, is_finite, is_wide, mean_of_sums
from barworks.operators.load import judged_bars, loaded
from barworks.plans import prices
from barworks.sources import tables


def restatements(bars: DataFrame) -> DataFrame:
    """symbol, year, month, n_added, n_revised, avg_before and avg_close of each month that changed an average's closes.

    ``bars`` are loaded rows.  The close of a date at the end of a month is that of the row landed last by then,
    ties to the largest line_id.  n_added counts dates that had no bar a month before, n_revised those with another
    close; a change undone within the month is none.  Averages are exact and move by
    what changed, so no month's bars are added up again.  A row without a landing time takes no part.
    """
    month = F.trunc(F.col("landed_at").cast("date"), "month").alias("month")
    closes = bars.filter(F.col("landed_at").isNotNull()).groupBy("symbol", "trade_date", month).agg(
        F.max_by("close", F.struct("landed_at", "line_id")).alias("close")
    )
    # one row per month in which the date landed
    by_month = Window.partitionBy("symbol", "trade_date").orderBy("month")
    changed = closes.withColumn("before", F.lag("close").over(by_month)).filter(~F.col("close").eqNullSafe(F.col("before")))

    inf = float("inf")

    def parts(close: Column) -> dict:
        first, rest = decimal_parts(close)
        kinds = {"finite": is_finite(close), "nan": F.isnan(close), "pos": close == inf, "neg": close == -inf, "wide_n": is_wide(close)}
        numbers = {"first": first, "rest": rest, "wide": F.when(is_wide(close), close)}
        return numbers | {name: F.when(kind, 1) for name, kind in kinds.items()}

    new, old = parts(F.col("close")), parts(F.col("before"))
    moves = {name: F.sum(F.coalesce(new[name], F.lit(0)) - F.coalesce(old[name], F.lit(0))) for name in new}
    months = changed.groupBy("symbol", calendar_year(F.col("trade_date")).alias("year"), "month").agg(
        F.count_if(F.col("before").isNull()).alias("n_added"), F.count_if(F.col("before").isNotNull()).alias("n_revised"),
        *[move.alias(name) for name, move in moves.items()],
    )
    so_far = Window.partitionBy("symbol", "year").orderBy("month")
    total = {name: F.sum(name).over(so_far) for name in moves}
    wide = F.when(total["wide_n"] > 0, total["wide"]).otherwise(0.0)
    average = mean_of_sums((total["first"], total["rest"]), wide, total["finite"], total["nan"], total["pos"], total["neg"])
    return months.withColumn("avg_close", average).select(
        "symbol", "year", "month", "n_added", "n_revised", F.lag("avg_close").over(so_far).alias("avg_before"), "avg_close"
    )


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change to the yearly averages, by the month in which the files that made it landed."""
    judged = judged_bars(prices.lines(spark, data_dir), prices.file_headers(spark, data_dir))
    return restatements(loaded(judged, tables.price_files(spark, data_dir)))
