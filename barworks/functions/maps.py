"""Record (map) functions: build, read, set and merge string maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_right_wins(left: Column, right: Column) -> Column:
    """Union of two records where ``right`` wins on an equal key.

    A key present in ``right`` takes its value even when that value is null,
    which leaves the key with a null value.  A null ``right`` leaves ``left``
    unchanged; a null ``left`` gives ``right``.  Keys compare case-sensitively.
    ``map_concat`` alone would fail on the repeated key and return null for a
    null side, so the keys of ``right`` are first removed from ``left``.
    """
    kept = F.map_filter(left, lambda k, _v: ~F.array_contains(F.map_keys(right), k))
    return (
        F.when(right.isNull(), left)
        .when(left.isNull(), right)
        .otherwise(F.map_concat(kept, right))
    )


def put(record: Column, key: str, value: Column) -> Column:
    """``record`` with ``key`` set to ``value``, replacing any earlier value."""
    return merge_right_wins(record, F.create_map(F.lit(key), value))


def get(record: Column, key: str) -> Column:
    """Value of ``record`` under ``key`` (case-sensitive); null when absent."""
    return F.try_element_at(record, F.lit(key))


def is_empty(record: Column) -> Column:
    """True when ``record`` has no entries."""
    return F.size(record) == 0


def last_position(names: Column, name: str) -> Column:
    """0-based position of the last element equal to ``name``; null if absent."""
    pos = F.array_position(F.reverse(names), F.lit(name))
    return F.when(pos > 0, F.size(names) - pos).cast("int")


def kept_positions(names: Column) -> Column:
    """Positions of ``names`` to keep when a repeated name's later position wins."""
    return F.filter(
        F.sequence(F.lit(0), F.size(names) - 1),
        lambda i: (F.size(names) - F.array_position(F.reverse(names), F.get(names, i))) == i,
    )


def zip_to_map(names: Column, positions: Column, values: Column) -> Column:
    """Map from ``names`` to the ``values`` at ``positions``, in that order.

    ``names`` and ``positions`` come from the header (see ``kept_positions``),
    ``values`` are a line's fields.
    """
    return F.map_from_arrays(names, F.transform(positions, lambda p: F.get(values, p)))
