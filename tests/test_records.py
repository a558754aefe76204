"""Joins, right-wins merges, carry-forward and folds of keyed records."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from barworks.plans import jobs, profiles
from tests.builders import write_records

T0 = dt.datetime(2024, 1, 1)


def keyed(prefix: str, n: int, twice: bool, first_id: int) -> list[tuple]:
    """Records 'tupe-<i>' with one entry '<prefix>:<i>' -> '<prefix><i>'."""
    rows, next_id = [], first_id
    for i in range(n):
        for _ in range(2 if twice else 1):
            rows.append((next_id, f"tupe-{i}", {f"{prefix}:{i}": f"{prefix}{i}"}, T0 + dt.timedelta(seconds=next_id)))
            next_id += 1
    return rows


def as_updates(rows):
    return [(i, s, a, t, "desk") for i, s, a, t in rows]


@pytest.fixture(scope="module")
def case_one(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("case1"))
    write_records(spark, folder, keyed("First", 4, True, 1), as_updates(keyed("Second", 6, False, 100)))
    return folder


@pytest.fixture(scope="module")
def case_two(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("case2"))
    write_records(spark, folder, keyed("First", 6, True, 1), as_updates(keyed("Second", 4, False, 100)))
    return folder


def test_join_row_counts(spark, case_one, case_two):
    assert profiles.join_inner(spark, case_one).count() == 8
    assert profiles.join_left_outer(spark, case_one).count() == 8
    assert profiles.join_inner(spark, case_two).count() == 8
    left = profiles.join_left_outer(spark, case_two)
    assert left.count() == 12 and left.filter("upd_id IS NULL").count() == 4


def test_merge_sizes(spark, case_two):
    sizes = {(r["symbol"], r["rec_id"]): len(r["merged"]) for r in profiles.join_left_merge(spark, case_two).collect()}
    assert all(n == 2 for (s, _), n in sizes.items() if s not in ("tupe-4", "tupe-5"))
    assert all(n == 1 for (s, _), n in sizes.items() if s in ("tupe-4", "tupe-5"))


def test_fold_by_key(spark, case_one):
    rows = profiles.fold_joined_by_key(spark, case_one).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["n_pairs"] == 2 and r["left"] == r["right"] and len(r["left"]) == 2


def test_fold_overall(spark, case_one):
    (row,) = profiles.fold_joined_overall(spark, case_one).collect()
    assert row["keys"] == "-".join(f"tupe-{i}" for i in range(4) for _ in range(2))
    assert row["n_pairs"] == 8 and len(row["left"]) == 8 and len(row["right"]) == 2


def test_fold_of_a_lone_pair_is_unmerged(spark, tmp_path):
    folder = str(tmp_path)
    write_records(spark, folder, [(1, "A", {"x": "1"}, T0)], [(2, "A", {"y": "2"}, T0, "desk")])
    (row,) = profiles.fold_joined_by_key(spark, folder).collect()
    assert (row["left"], row["right"]) == ({"x": "1"}, {"y": "2"})


def test_right_wins_even_with_null(spark, tmp_path):
    folder = str(tmp_path)
    left = [(1, "A", {"a": "1", "b": "1"}, T0), (2, "B", {"a": "1", "b": "1"}, T0)]
    right = [(10, "A", {"a": "2"}, T0, "desk"), (11, "B", {"a": None}, T0, "desk")]
    write_records(spark, folder, left, right)
    merged = {r["symbol"]: r["merged"] for r in profiles.join_left_merge(spark, folder).collect()}
    assert merged == {"A": {"a": "2", "b": "1"}, "B": {"a": None, "b": "1"}}


def test_keys_match_exactly(spark, tmp_path):
    folder = str(tmp_path)
    write_records(spark, folder, [(1, "ABC", {"a": "1"}, T0)],
                  [(10, " ABC", {"a": "2"}, T0, "desk"), (11, "abc", {"a": "3"}, T0, "desk")])
    assert profiles.join_inner(spark, folder).count() == 0


def test_carry_forward(spark, tmp_path):
    folder = str(tmp_path)
    loads = [
        (1, "A", {"x": "1", "y": "1"}, T0),
        (2, "A", {"y": None}, T0),
        (3, "A", {}, T0),
        (4, "A", {"x": "4 ", "Sector": "s"}, T0),
        (5, "B", {}, T0),
    ]
    write_records(spark, folder, loads, [])
    got = {r["rec_id"]: r["carried"] for r in profiles.merge_maps(spark, folder).collect()}
    assert got == {
        1: {"x": "1", "y": "1"},
        2: {"x": "1", "y": None},
        3: {"x": "1", "y": None},
        4: {"x": "4 ", "y": None, "Sector": "s"},
        5: {},
    }


def test_updates_apply_in_time_order(spark, tmp_path):
    folder = str(tmp_path)
    loads = [(1, "A", {"name": "old", "sector": "x"}, T0), (2, "A", {"name": "new", "sector": "x"}, T0 + dt.timedelta(1))]
    ups = [
        (12, "A", {"sector": "late"}, T0 + dt.timedelta(3), "desk"),
        (11, "A", {"sector": "early", "note": None}, T0 + dt.timedelta(2), "vendor"),
        (13, "A", {"sector": "tie"}, T0 + dt.timedelta(3), "auto"),
        (14, "ZZZ", {"sector": "orphan"}, T0, "auto"),
    ]
    write_records(spark, folder, loads, ups)
    (row,) = profiles.merged_profiles(spark, folder).collect()
    assert row["base_rec_id"] == 2
    assert row["attrs"] == {"name": "new", "sector": "tie", "note": None}
    assert (row["n_updates"], row["last_upd_id"]) == (3, 13)
    again = jobs.merge_profile_updates(spark, folder).collect()
    assert [tuple(r) for r in again] == [tuple(row)]


def replayed_versions(loads, updates):
    """The versions of each profile, by replaying all rows one after another."""
    known = {r["symbol"] for r in loads}
    events = [(r["symbol"], r["loaded_at"], 0, r["rec_id"], r["attrs"]) for r in loads]
    events += [(r["symbol"], r["updated_at"], 1, r["upd_id"], r["attrs"]) for r in updates if r["symbol"] in known]
    events.sort(key=lambda e: e[:4])
    out, states = {}, {}
    for (symbol, at), group in itertools.groupby(events, key=lambda e: e[:2]):
        old = states.get(symbol, {})
        new = dict(old)
        for event in group:
            new.update(event[4])
        if new != old:
            out.setdefault(symbol, []).append((at, new))
        states[symbol] = new
    return {
        (symbol, i + 1): (at, versions[i + 1][0] if i + 1 < len(versions) else None, attrs)
        for symbol, versions in out.items() for i, (at, attrs) in enumerate(versions)
    }


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_profile_history_equals_a_replay(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r["symbol"], r["version"]): tuple(r)[2:] for r in jobs.profile_history(spark, folder).collect()}
    loads, updates = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("symbol_profiles", "profile_updates"))
    assert len(got) > 10 and got == replayed_versions(loads, updates)


def test_profile_history_in_batches(spark, tmp_path):
    day = dt.timedelta(1)
    loads = [(1, "A", {"name": "a", "sector": "x"}, T0), (2, "A", {"name": "a"}, T0 + day)]
    early = [(11, "B", {"name": "b"}, T0, "desk"), (12, "A", {"sector": None}, T0 + 2 * day, "desk")]
    late = [(13, "A", {"sector": None}, T0 + 3 * day, "auto")]
    table = str(tmp_path / "history")
    write_records(spark, str(tmp_path / "one"), loads, early)
    first = jobs.run_profile_history(spark, str(tmp_path / "one"), table)
    rows = sorted(tuple(r) for r in first.collect())
    assert [r[:4] for r in rows] == [("A", 1, T0, T0 + 2 * day), ("A", 2, T0 + 2 * day, None)]
    assert rows[1][4] == {"name": "a", "sector": None}
    # B gets a profile later; its earlier update counts from then on
    write_records(spark, str(tmp_path / "two"), loads + [(3, "B", {"sector": "y"}, T0 + day)], early + late)
    rows = sorted(tuple(r)[:4] for r in jobs.run_profile_history(spark, str(tmp_path / "two"), table).collect())
    assert rows[2:] == [("B", 1, T0, T0 + day), ("B", 2, T0 + day, None)] and len(rows) == 4
