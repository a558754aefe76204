"""Yearly close figures: the true mean and the first-and-last midpoint.

Both are one hash aggregation per group key with a map-side partial step, so
a hot symbol adds rows to the partial aggregates, never a big group to one
task.  Order-dependent figures take their order from ``line_id`` (landing
order, which follows file order), never from partitioning, so the result is
the same however the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.numbers import exact_mean, midpoint


def mean_close_aggs(close: str = "close") -> list[Column]:
    """n (rows), n_close (rows with a close) and avg_close (their mean)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.count(F.col(close)).alias("n_close"),
        exact_mean(F.col(close)).alias("avg_close"),
    ]


def endpoint_aggs(close: str = "close", order: str = "line_id") -> list[Column]:
    """first_line_id, first_close and last_close in ``order``."""
    return [
        F.min(F.col(order)).alias("first_line_id"),
        F.min_by(F.col(close), F.col(order)).alias("first_close"),
        F.max_by(F.col(close), F.col(order)).alias("last_close"),
    ]


def endpoint_close(n: Column, first_close: Column, last_close: Column) -> Column:
    """Midpoint of the first and last close; null for a one-row group."""
    return F.when(n >= 2, midpoint(first_close, last_close))


def yearly_avg_close(rows: DataFrame, keys: Sequence[str] = ("symbol", "year")) -> DataFrame:
    """Per group: n, n_close and the arithmetic mean of the non-null closes.

    The mean is exact (see ``exact_mean``): NaN when any close is NaN and
    null when no close is present.
    """
    return rows.groupBy(*keys).agg(*mean_close_aggs())


def yearly_endpoint_close(rows: DataFrame, keys: Sequence[str] = ("symbol", "year")) -> DataFrame:
    """Per group: n, first_line_id, first_close and endpoint_close.

    ``endpoint_close`` is the midpoint of the closes of the smallest and the
    largest ``line_id`` when the group has two rows or more; middle rows do
    not matter.
    """
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *endpoint_aggs())
    return agg.select(
        *keys,
        "n",
        "first_line_id",
        "first_close",
        endpoint_close(F.col("n"), F.col("first_close"), F.col("last_close")).alias("endpoint_close"),
    )


def yearly_summary(rows: DataFrame, keys: Sequence[str] = ("symbol", "year")) -> DataFrame:
    """Mean and endpoint figures of each group in a single aggregation."""
    agg = rows.groupBy(*keys).agg(*mean_close_aggs(), *endpoint_aggs())
    return agg.select(
        *keys,
        "n",
        "n_close",
        "avg_close",
        "first_line_id",
        "first_close",
        endpoint_close(F.col("n"), F.col("first_close"), F.col("last_close")).alias("endpoint_close"),
    )
