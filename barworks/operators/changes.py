"""Changes of current bars, and yearly figures that follow them.

A load of files changes a current bar by adding a date or by revising one.  The
change log keeps both sides, so figures built on the bars can take the old
values back and add the new ones instead of being computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.numbers import decimal_parts, exact_mean, is_finite, is_number, is_wide, mean_of_sums
from barworks.operators.load import BAR_VALUES

PRICES = ["high", "low", "close"]
PRICES_TYPE = "struct<high: double, low: double, close: double>"
KEYS = ["symbol", "year"]
INF = float("inf")
# how many closes there are of each kind, and the sums of the plain ones
COUNTS = ["n", "n_finite", "n_wide", "n_nan", "n_pos", "n_neg"]
SUMS = ["first_sum", "rest_sum"]
STATS = [*COUNTS, *SUMS, "avg_close", "widest"]


def merge_with_changes(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge loaded rows as `merge_bars` does, and keep what they change.

    ``changed`` marks the bars that are new or have other prices than in ``current``, and ``before``
    holds their earlier prices (null for a new date).  Bars that stay, or come again with the same prices, are no change.
    """
    keys, prices = ["symbol", "trade_date"], F.struct(*PRICES)
    rows = incoming.select(*keys, *BAR_VALUES, F.lit(1).cast("bigint").alias("n_versions"), F.lit(None).cast(PRICES_TYPE).alias("before"))
    if current is not None:
        rows = current.select(*keys, *BAR_VALUES, "n_versions", prices.alias("before")).unionByName(rows)
    merged = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*BAR_VALUES), F.struct("landed_at", "line_id")).alias("_bar"),
        F.sum("n_versions").alias("n_versions"), F.max("before").alias("before"),  # at most one row has it
    ).select(*keys, "_bar.*", "n_versions", "before", F.year("trade_date").alias("year"))
    changed = ~F.col("before").eqNullSafe(prices)
    return merged.withColumn("changed", changed).withColumn("before", F.when(F.col("changed"), F.col("before")))


def bar_changes(merged: DataFrame) -> DataFrame:
    """What a merge changed: symbol, trade_date, the prices before (null for a new date) and after."""
    return merged.filter("changed").select("symbol", "trade_date", "before", F.struct(*PRICES).alias("after"))


def _widest(swing: Column, trade_date: Column) -> Column:
    """A key that is largest for the widest day, the earliest of equals; null without a swing."""
    return F.when(is_number(swing), F.struct((swing + 0.0).alias("swing"), (-F.unix_date(trade_date)).alias("day")))


def _totals(rows: DataFrame) -> DataFrame:
    """Per symbol and year, what ``rows`` add (``sign`` 1) less what they take back (-1)."""
    close, sign = F.col("close"), F.col("sign")
    kinds = {
        "n": F.lit(True), "n_finite": is_finite(close), "n_wide": is_wide(close), "n_nan": F.isnan(close),
        "n_pos": close == INF, "n_neg": close == -INF,
    }
    widest = _widest(F.col("high") - F.col("low"), F.col("trade_date"))
    return rows.groupBy("symbol", F.year("trade_date").cast("string").alias("year")).agg(
        *[F.sum(F.when(of, sign).otherwise(0)).alias(name) for name, of in kinds.items()],
        *[F.coalesce(F.sum(part * sign), F.lit(0)).cast("decimal(38,24)" if name == "rest_sum" else "decimal(38,12)").alias(name)
          for name, part in zip(SUMS, decimal_parts(close))],
        F.max(F.when(sign > 0, widest)).alias("widest"), F.max(F.when(sign < 0, widest)).alias("taken"),
    )


def _mean() -> Column:
    return mean_of_sums((F.col(SUMS[0]), F.col(SUMS[1])), F.lit(0.0), *[F.col(c) for c in ("n_finite", "n_nan", "n_pos", "n_neg")])


def yearly_stats(days: DataFrame) -> DataFrame:
    """The figures of each symbol and year over ``days`` (symbol, trade_date, high, low, close), from scratch."""
    totals = _totals(days.withColumn("sign", F.lit(1).cast("decimal(1,0)")))
    means = days.groupBy("symbol", F.year("trade_date").cast("string").alias("year")).agg(exact_mean(F.col("close")).alias("avg_close"))
    return totals.join(means, KEYS).select(*KEYS, *STATS)


def follow_changes(stats: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The new figures of each symbol and year that ``changes`` touch.

    ``rescan`` is true where the stored figures cannot tell the new ones: the widest day
    itself was revised downwards, or a close is too large for a decimal sum.
    """
    sides = F.explode(F.array(
        F.struct(F.lit(1).cast("decimal(1,0)").alias("sign"), F.col("after").alias("bar")),
        F.struct(F.lit(-1).cast("decimal(1,0)").alias("sign"), F.col("before").alias("bar")),
    )).alias("side")
    rows = changes.select("symbol", "trade_date", sides).filter("side.bar is not null")
    added = _totals(rows.select("symbol", "trade_date", "side.sign", "side.bar.*"))
    if stats is None:
        stats = added.select(*KEYS, *COUNTS, *SUMS, F.lit(None).cast("double").alias("avg_close"), "widest").limit(0)
    a, s = added.alias("a"), stats.alias("s")
    both = a.join(s, (F.col("a.symbol") == F.col("s.symbol")) & (F.col("a.year") == F.col("s.year")), "left")
    lost = (F.col("a.taken") >= F.col("s.widest")) & ~F.coalesce(F.col("a.widest") >= F.col("s.widest"), F.lit(False))
    summed = both.select(
        "a.symbol", "a.year",
        *[(F.col(f"a.{c}") + F.coalesce(F.col(f"s.{c}"), F.lit(0))).cast(added.schema[c].dataType).alias(c) for c in [*COUNTS, *SUMS]],
        F.greatest("a.widest", "s.widest").alias("widest"), F.coalesce(lost, F.lit(False)).alias("lost"),
    )
    return summed.select(*KEYS, *COUNTS, *SUMS, _mean().alias("avg_close"), "widest", (F.col("lost") | (F.col("n_wide") > 0)).alias("rescan"))


def readable(stats: DataFrame) -> DataFrame:
    """symbol, year, n, avg_close, widest_date and widest_swing of stored figures."""
    return stats.select(
        *KEYS, F.col("n").cast("bigint").alias("n"), "avg_close",
        F.date_from_unix_date(-F.col("widest.day")).alias("widest_date"), F.col("widest.swing").alias("widest_swing"),
    )
