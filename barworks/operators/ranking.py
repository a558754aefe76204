"""Ordered scans within groups: positions and last-known values.

A window ``row_number()`` partitioned by the group puts a whole group in one
task.  That is fine when groups are bounded (a symbol's years) but not for a
symbol that may hold a large share of all rows.  ``positions`` therefore
numbers rows the way a distributed sort does:

1. range-partition on (group, order) so that a hot group is cut into several
   sorted slices, each bounded by the partition size;
2. tag each row with its slice and its index inside the slice, and pin those
   tags with a reliable checkpoint so a retried task sees the same values;
3. count rows per (slice, group) - a small table, at most one row per slice
   and group - and sum the counts of earlier slices of the same group;
4. position = rows in earlier slices + index inside this slice + 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import shared_dir


def _keys_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def sliced(df: DataFrame, keys: Sequence[str], slices: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys``, tagged with its slice.

    Adds ``_slice`` (the range partition, ascending with the keys) and
    ``_row`` (rising with the sort order inside a slice).  A reliable
    checkpoint pins both, so later steps and retried tasks see the same tags.
    ``slices`` fixes the number of range partitions; by default Spark's
    shuffle settings choose it.
    """
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = (df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    return ranged.select(
        "*",
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)


def _join_on_slice(rows: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows with the per-(slice, group) statistics; every row has its statistics row."""
    r, s = rows.alias("r"), stats.alias("s")
    cond = (F.col("r._slice") == F.col("s._slice")) & _keys_equal(r, s, group_cols)
    return r.join(s, cond, "inner")


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    pos_col: str = "pos",
    slices: int | None = None,
) -> DataFrame:
    """Add ``pos_col``, the 1-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (end them with a
    unique column).  Positions run 1..n without gaps in every group.
    """
    tagged = sliced(df, [*group_cols, *order_cols], slices)
    per_slice = tagged.groupBy("_slice", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(
        "_slice", *group_cols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    joined = _join_on_slice(tagged, per_slice, group_cols)
    pos = (F.col("s._before") + F.col("r._row") - F.col("s._first") + 1).alias(pos_col)
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], pos)


def last_known(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    event_col: str,
    out_col: str = "known",
    slices: int | None = None,
) -> DataFrame:
    """For every row, the value of the latest event at or before it in its group.

    Rows where ``event_col`` is true are events carrying ``value_col``; the
    others only ask.  ``out_col`` is a struct ``(v)``: null when no event
    came before, and ``v`` is null when that event's value was null.
    ``order_cols`` must order a group totally.

    Each group is cut into sorted slices; inside a slice the answer comes
    from a window over that slice only, and the last event of all earlier
    slices comes from a small table with one row per slice and group.
    """
    tagged = sliced(df, [*group_cols, *order_cols], slices)
    event = F.when(F.col(event_col), F.struct(F.col(value_col).alias("v")))
    local_w = (
        Window.partitionBy("_slice", *group_cols).orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("_local", F.last(event, ignorenulls=True).over(local_w))
    # one row per slice and group, null when the slice holds no event of the group
    per_slice = tagged.groupBy("_slice", *group_cols).agg(
        F.max_by(event, F.when(F.col(event_col), F.col("_row"))).alias("_last")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("_slice", *group_cols, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = _join_on_slice(local, carry, group_cols)
    known = F.coalesce(F.col("r._local"), F.col("s._carry")).alias(out_col)
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], known)


def positions_in_small_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    pos_col: str = "pos",
) -> DataFrame:
    """``positions`` for groups known to stay small, with a plain window."""
    w = Window.partitionBy(*group_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(pos_col, F.row_number().over(w).cast("bigint"))
