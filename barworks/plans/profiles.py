"""Reports over symbol profiles and profile updates.

Profiles are the left side of every join and updates the right side; keys
match only when exactly equal (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions import maps, text
from barworks.operators import records
from barworks.sources import tables


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.symbol_profiles(spark, data_dir), tables.profile_updates(spark, data_dir)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile record paired with every update of the same symbol."""
    left, right = _sides(spark, data_dir)
    return records.join_records(left, right, "inner")


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile record, paired with each matching update or with nothing."""
    left, right = _sides(spark, data_dir)
    return records.join_records(left, right, "left")


def join_left_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left-join row as one record, the update's fields winning."""
    return records.merge_joined(join_left_outer(spark, data_dir))


def merge_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's attributes carried forward across its loads, newer winning."""
    return records.carry_forward(tables.symbol_profiles(spark, data_dir))


def map_get_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sector field, stamp a 'checked' field and test for an empty record."""
    p = tables.symbol_profiles(spark, data_dir)
    attrs = F.col("attrs")
    return p.select(
        "rec_id",
        maps.get(attrs, "sector").alias("sector"),
        maps.is_empty(attrs).alias("is_empty"),
        maps.put(attrs, "checked", F.lit("yes")).alias("stamped"),
    )


def concat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels for each profile record from its symbol and number."""
    p = tables.symbol_profiles(spark, data_dir)
    sym, rec = F.col("symbol"), F.col("rec_id")
    return p.select(
        "rec_id",
        text.label(sym, rec, ":").alias("label"),
        text.label(sym, rec).alias("tag"),
        text.prefixed("tupe-", rec).alias("pair_key"),
    )


def fold_joined_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All joined pairs of a symbol folded into one pair of records."""
    return records.fold_all_pairs(*_sides(spark, data_dir))


def fold_joined_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole inner join folded into one row, its keys joined by hyphens.

    The key text holds one symbol per pair, so the single row grows with the
    join.  It is assembled from one string per symbol; only
    those strings meet in the final task.
    """
    by_symbol = records.fold_all_pairs(*_sides(spark, data_dir))
    folded = records.fold_symbols(by_symbol)
    per_symbol = by_symbol.select(
        F.lit(0).alias("_all"), "symbol",
        F.array_join(F.array_repeat(F.col("symbol"), F.col("n_pairs").cast("int")), "-").alias("_s"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("symbol", "_s")))
    keys = per_symbol.groupBy("_all").agg(F.array_join(F.transform(ordered, lambda x: x["_s"]), "-").alias("keys"))
    return keys.join(folded, "_all").select("keys", "n_pairs", "left", "right")


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest profile with all its updates applied in order."""
    profiles, updates = _sides(spark, data_dir)
    return records.apply_updates(records.current_profiles(profiles), updates)


def unmatched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose symbol matches no profile exactly."""
    profiles, updates = _sides(spark, data_dir)
    return updates.join(profiles.select("symbol").distinct(), "symbol", "left_anti")


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's profile over time, from its loads and the updates that name it exactly.

    At equal times loads come before updates, each in order of their ids.
    """
    profiles, updates = _sides(spark, data_dir)
    known = updates.join(profiles.select("symbol"), "symbol", "left_semi")
    loads = profiles.select("symbol", F.col("loaded_at").alias("at"), F.struct(F.lit(0), F.col("rec_id").alias("id")).alias("turn"), "attrs")
    changes = known.select("symbol", F.col("updated_at").alias("at"), F.struct(F.lit(1), F.col("upd_id").alias("id")).alias("turn"), "attrs")
    return records.record_versions(loads.unionAll(changes))
