"""Daily swing reports: the widest bar per date, per year and overall.

"Widest" means the largest ``high - low``.  Null and NaN swings rank below
every number, so a group whose swings are all missing still yields a row,
picked by the tie-breakers.  Each report is one ``max_by`` aggregation over a
composite ordering key; the aggregation is partial on the map side, so a hot
symbol or date never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.dates import calendar_year
from barworks.functions.numbers import is_number
from barworks.operators import parse


def swing_rank(swing: Column, earliest_first: Sequence[Column]) -> Column:
    """An ordering key: larger is wider; ties go to the smallest tie-breakers.

    The key never holds a null, because a null inside a struct sorts first.
    ``earliest_first`` columns must be numeric (use ``F.unix_date`` for dates).
    """
    valid = is_number(swing)
    parts = [valid, F.when(valid, swing).otherwise(F.lit(0.0))]
    parts.extend(-c for c in earliest_first)
    return F.struct(*parts)


def widest(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    tie_breakers: Sequence[Column],
    swing: str = "swing",
    count_as: str | None = None,
) -> DataFrame:
    """Per group of ``keys``, the ``value_cols`` of the row with the widest swing.

    Ties go to the smallest ``tie_breakers``.  ``count_as`` adds the group's
    row count under that name.
    """
    rank = swing_rank(F.col(swing), tie_breakers)
    aggs = [F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_w").getField(c).alias(c) for c in value_cols]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def max_swing_per_date(bars: DataFrame) -> DataFrame:
    """For each symbol and date, the bar with the widest swing, and n_bars."""
    return widest(
        bars,
        ["symbol", "trade_date"],
        ["line_id", "high", "low", "close", "swing"],
        [F.col("line_id")],
        count_as="n_bars",
    )


def max_swing_per_year(rows: DataFrame) -> DataFrame:
    """For each symbol and year (the Date text's first four characters)."""
    keyed = rows.filter(F.col("year_key").isNotNull()).select(
        "symbol", F.col("year_key").alias("year"), "line_id", "date_text", "high", "low", "close", "swing"
    )
    return widest(
        keyed,
        ["symbol", "year"],
        ["line_id", "date_text", "high", "low", "close", "swing"],
        [F.col("line_id")],
    )


def max_swing_overall(bars: DataFrame) -> DataFrame:
    """For each symbol, its single widest day; ties to the earliest date."""
    return widest(
        bars,
        ["symbol"],
        ["trade_date", "line_id", "high", "low", "close", "swing"],
        [F.unix_date(F.col("trade_date")), F.col("line_id")],
    )


def record_counts(parsed: DataFrame) -> DataFrame:
    """Per symbol: date-keyed rows, bars among them and distinct bar dates.

    ``parsed`` is the output of the bar loader.  The distinct count is
    planned as a two-level aggregation, partial on both levels.
    """
    is_bar = parse.is_bar()
    return parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_parsed"),
        F.count(F.when(is_bar, F.lit(1))).alias("n_kept"),
        F.count_distinct(F.when(is_bar, F.col("trade_date"))).alias("n_dates"),
    )


def swing_at_least(bars: DataFrame, threshold: float | None) -> DataFrame:
    """Bars whose swing reaches ``threshold``; all bars when it is None.

    Null and NaN swings never reach a threshold.
    """
    if threshold is None:
        return bars
    s = F.col("swing")
    return bars.filter(is_number(s) & (s >= F.lit(float(threshold))))


def spike_days(per_date: DataFrame, threshold: float) -> DataFrame:
    """Per symbol and calendar year, the dates whose widest swing reaches it.

    ``per_date`` is the output of ``max_swing_per_date``.  Columns: symbol,
    year, n_days, max_swing, first_day.
    """
    hits = swing_at_least(per_date, threshold)
    return hits.groupBy("symbol", calendar_year(F.col("trade_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("swing").alias("max_swing"),
        F.min("trade_date").alias("first_day"),
    )
