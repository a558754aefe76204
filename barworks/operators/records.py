"""Keyed attribute records: joins, right-wins merges, carry-forward and folds.

A record is a ``map<string,string>``.  Merging ``a`` with ``b`` keeps every
entry of ``a`` whose key is not in ``b`` plus every entry of ``b``; ``b`` wins
on an equal key even when its value is null.

Folds and carry-forward are computed per *field* instead of per record: the
value a field ends with is the value from the last record, in the stated
order, that holds the field.  That turns a sequential fold into an
aggregation (``max_by`` over the order), which Spark computes partially on
every map task, so a symbol with very many records never gathers them in one
task or one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.maps import merge_right_wins
from barworks.operators import ranking


def join_records(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Pair left and right records whose ``symbol`` is exactly equal.

    ``left`` has symbol, rec_id, attrs; ``right`` has symbol, upd_id, attrs.
    Repeated keys multiply.  Columns: symbol, rec_id, upd_id, left_attrs,
    right_attrs.  Adaptive execution splits a hot key's partitions when the
    join is skewed.
    """
    l = left.select("symbol", "rec_id", F.col("attrs").alias("left_attrs"))
    r = right.select("symbol", "upd_id", F.col("attrs").alias("right_attrs"))
    joined = l.join(r, "symbol", how)
    return joined.select("symbol", "rec_id", "upd_id", "left_attrs", "right_attrs")


def merge_joined(joined: DataFrame) -> DataFrame:
    """One record per left-join row: left merged with right, right winning.

    An unmatched row keeps its left record unchanged.
    """
    merged = F.when(F.col("upd_id").isNull(), F.col("left_attrs")).otherwise(
        merge_right_wins(F.col("left_attrs"), F.col("right_attrs"))
    )
    return joined.select("symbol", "rec_id", "upd_id", merged.alias("merged"))


def _entries(df: DataFrame, map_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per map entry: the ``keep`` columns, ``field`` and ``value``."""
    return df.select(*keep, F.explode(F.col(map_col)).alias("field", "value"))


def _latest_fields(entries: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Per group and field, the value with the largest ``order``, as a map.

    Returns ``keys`` and ``attrs``.  The per-field step is a partial
    aggregation; the per-group step gathers one entry per distinct field.
    """
    per_field = entries.groupBy(*keys, "field").agg(
        F.max_by(F.col("value"), order).alias("value")
    )
    return per_field.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("attrs")
    )


def carry_forward(profiles: DataFrame) -> DataFrame:
    """Each load's attributes merged onto all earlier loads of its symbol.

    Loads are ordered by ``rec_id``.  For load ``r`` the carried record holds,
    for each field seen in loads up to ``r``, the value of the latest of them
    that holds it.  Columns: rec_id, symbol, carried.

    Every load is paired with the fields its symbol has seen so far; each
    pair asks for the last value of its field at or before the load, which
    ``ranking.last_known`` answers with a sliced scan, so a symbol with very
    many loads is spread over many tasks.
    """
    loads = profiles.select("symbol", "rec_id")
    entries = _entries(profiles, "attrs", ["symbol", "rec_id"])
    first_seen = entries.groupBy("symbol", "field").agg(F.min("rec_id").alias("since"))
    asks = (
        loads.join(first_seen, "symbol")
        .filter(F.col("rec_id") >= F.col("since"))
        .select("symbol", "rec_id", "field", F.lit(None).cast("string").alias("value"), F.lit(False).alias("_event"))
    )
    events = entries.select("symbol", "rec_id", "field", "value", F.lit(True).alias("_event"))
    # at equal rec_id the event sorts before the ask, so a load sees its own fields
    both = events.unionByName(asks).withColumn("_asks", (~F.col("_event")).cast("int"))
    answered = ranking.last_known(both, ["symbol", "field"], ["rec_id", "_asks"], "value", "_event")
    carried = answered.filter(~F.col("_event")).groupBy("symbol", "rec_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("field"), F.col("known.v")))).alias("carried")
    )
    # a load with an empty map and no earlier fields still gets a row
    out = loads.join(carried, ["symbol", "rec_id"], "left")
    empty = F.create_map().cast("map<string,string>")
    return out.select("rec_id", "symbol", F.coalesce(F.col("carried"), empty).alias("carried"))


def record_versions(events: DataFrame) -> DataFrame:
    """Every state that a symbol's record has been in, and when.

    ``events`` has symbol, at (a time), turn (their order at equal times) and attrs, which
    are merged onto the state.  A time after which the state is as before makes no version.
    Columns: symbol, version (from 1), valid_from, valid_to (null for the last), attrs.
    Only fields that change are carried forward.
    """
    by_time = Window.partitionBy("symbol", "field").orderBy("at")
    fields = _entries(events, "attrs", ["symbol", "at", "turn"]).groupBy("symbol", "at", "field").agg(
        F.max_by("value", "turn").alias("value")
    )
    before = F.lag(F.struct("value")).over(by_time)
    changed = fields.withColumn("_before", before).filter(
        F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value"))
    )
    changes = changed.groupBy("symbol", "at").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("attrs")
    )
    states = carry_forward(changes.withColumnRenamed("at", "rec_id"))
    in_order = Window.partitionBy("symbol").orderBy("at")
    periods = changes.select("symbol", "at").withColumns({
        "version": F.row_number().over(in_order).cast("bigint"), "valid_to": F.lead("at").over(in_order),
    })
    return periods.withColumnRenamed("at", "rec_id").join(states, ["symbol", "rec_id"]).select(
        "symbol", "version", F.col("rec_id").alias("valid_from"), "valid_to", F.col("carried").alias("attrs")
    )


def fold_all_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fold all pairs of a left and a right record of a symbol, without building the pairs.

    Pairs are taken in order of rec_id, then upd_id.  A lone pair is returned as it
    is.  With k >= 2 pairs, ``left`` is the merge of left_1, right_1, ...,
    left_(k-1), right_(k-1) (later maps winning) and ``right`` is left_k
    merged with right_k.

    ``left`` has symbol, rec_id, attrs and ``right`` symbol, upd_id, attrs; ids are unique.
    A record occurs in many pairs, but only its last one before the symbol's final
    pair can decide a field.  That is with the other side's last record, or
    with the one before if both are last.  So each record takes part once, and the work
    grows with the records, not with the pairs.  Columns: symbol, n_pairs, left, right.
    """
    sides = {
        "l": left.select("symbol", F.col("rec_id").alias("id"), "attrs"),
        "r": right.select("symbol", F.col("upd_id").alias("id"), "attrs"),
    }

    def ends(side: str) -> DataFrame:
        rows = sides[side]
        last = rows.groupBy("symbol").agg(
            F.count(F.lit(1)).alias(f"{side}_n"), F.max("id").alias(f"{side}_last"), F.max_by("attrs", "id").alias(f"{side}_attrs")
        )
        earlier = rows.select("symbol", "id").join(last.select("symbol", f"{side}_last"), "symbol").filter(F.col("id") < F.col(f"{side}_last"))
        return last.join(earlier.groupBy("symbol").agg(F.max("id").alias(f"{side}_before")), "symbol", "left")

    both = ends("l").join(ends("r"), "symbol")
    bounds = both.select("symbol", "l_last", "l_before", "r_last", "r_before")

    def entries(side: str, other: str) -> DataFrame:
        met = F.when(F.col("id") < F.col(f"{side}_last"), F.col(f"{other}_last")).otherwise(F.col(f"{other}_before"))
        if side == "r":
            # the right side's earlier records meet the last left one after all others
            pair = F.struct(met.alias("rec"), F.col("id").alias("upd"), F.lit(1).alias("side"))
        else:
            pair = F.struct(F.col("id").alias("rec"), met.alias("upd"), F.lit(0).alias("side"))
        placed = sides[side].join(bounds, "symbol").filter(met.isNotNull()).withColumn("pair", pair)
        return _entries(placed, "attrs", ["symbol", "pair"])

    folded = _latest_fields(entries("l", "r").unionByName(entries("r", "l")), ["symbol"], F.col("pair"))
    n_pairs = F.col("l_n") * F.col("r_n")
    empty = F.create_map().cast("map<string,string>")
    return both.join(folded, "symbol", "left").select(
        "symbol",
        n_pairs.alias("n_pairs"),
        F.when(n_pairs == 1, F.col("l_attrs")).otherwise(F.coalesce("attrs", empty)).alias("left"),
        F.when(n_pairs == 1, F.col("r_attrs")).otherwise(merge_right_wins(F.col("l_attrs"), F.col("r_attrs"))).alias("right"),
    )


def fold_symbols(folded: DataFrame) -> DataFrame:
    """The fold over the pairs of all symbols, in order of symbol, from each symbol's `fold_all_pairs`.

    One row: _all (0), n_pairs, left, right; no row without pairs.
    """
    rows = folded.withColumn("_all", F.lit(0))
    end = rows.groupBy("_all").agg(
        F.sum("n_pairs").alias("total"), F.max("symbol").alias("last"),
        F.max_by(F.struct("n_pairs", "left", "right"), "symbol").alias("end"),
    )
    # what each symbol adds before the very last pair
    added = F.when(F.col("symbol") < F.col("last"), merge_right_wins(F.col("left"), F.col("right"))).when(
        F.col("n_pairs") > 1, F.col("left")
    )
    # ``end`` is a single row
    before = rows.join(F.broadcast(end.select("_all", "last")), "_all").select("_all", "symbol", added.alias("added"))
    fields = _latest_fields(_entries(before, "added", ["_all", "symbol"]), ["_all"], F.col("symbol"))
    left, right, lone = F.col("end.left"), F.col("end.right"), F.col("total") == 1
    last_pair = F.when(F.col("end.n_pairs") > 1, right).otherwise(merge_right_wins(left, right))
    empty = F.create_map().cast("map<string,string>")
    return end.join(fields, "_all", "left").select(
        "_all", F.col("total").alias("n_pairs"), F.when(lone, left).otherwise(F.coalesce("attrs", empty)).alias("left"),
        F.when(lone, right).otherwise(last_pair).alias("right"),
    )


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Per symbol, the load with the latest ``loaded_at`` (ties: largest rec_id)."""
    latest = F.struct("loaded_at", "rec_id")
    return profiles.groupBy("symbol").agg(
        F.max_by(F.struct("rec_id", "attrs"), latest).alias("_base")
    ).select("symbol", F.col("_base.rec_id").alias("base_rec_id"), F.col("_base.attrs").alias("base_attrs"))


def apply_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates onto each symbol's base record.

    ``base`` has symbol, base_rec_id, base_attrs; ``updates`` has symbol,
    upd_id, updated_at, attrs.  Updates apply in (updated_at, upd_id) order
    and match only an exactly equal symbol.  Columns: symbol, base_rec_id,
    attrs, n_updates, last_upd_id.
    """
    matched = updates.join(base.select("symbol"), "symbol", "left_semi")
    order = F.struct("updated_at", "upd_id")
    counts = matched.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_updates"), F.max_by(F.col("upd_id"), order).alias("last_upd_id")
    )
    entries = _entries(matched, "attrs", ["symbol", "updated_at", "upd_id"])
    changes = _latest_fields(entries, ["symbol"], order).withColumnRenamed("attrs", "changes")
    out = base.join(counts, "symbol", "left").join(changes, "symbol", "left")
    return out.select(
        "symbol",
        "base_rec_id",
        merge_right_wins(F.col("base_attrs"), F.col("changes")).alias("attrs"),
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("bigint").alias("n_updates"),
        "last_upd_id",
    )
