"""Restated averages against the averages of each month's current bars, on made-up landings."""

import datetime as dt
import random

import pytest

from barworks.plans import restatements


def test_restatements_equal_a_rebuild_per_month(spark):
    draw, rows = random.Random(4), []
    for line in range(900):
        day = dt.date(2019, 12, 25) + dt.timedelta(draw.randint(0, 12))
        landed = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randint(0, 200))
        close = draw.choice([1.0, 1.0, 1.1, 2.7, 1e14, float("nan") if draw.random() < 0.2 else 3.3])
        rows.append((draw.choice("AaB"), day, line, landed, close))
    rows.append(("late", dt.date(2020, 1, 1), 900, dt.datetime(2024, 3, 31, 23, 59, 59), 5.0))
    state, expected, previous = {}, {}, {}
    for month in range(1, 8):
        old = dict(state)
        for symbol, day, line, landed, close in sorted(rows, key=lambda r: (r[3], r[2])):
            if landed.month == month:
                state[symbol, day] = close
        for symbol, year in {(s, d.year) for s, d in state}:
            mine = {k: v for k, v in state.items() if k[0] == symbol and k[1].year == year}
            added = sum(k not in old for k in mine)
            revised = sum(k in old and old[k] != v and not (old[k] != old[k] and v != v) for k, v in mine.items())
            if added or revised:
                average = sum(mine.values()) / len(mine)
                expected[symbol, str(year), dt.date(2024, month, 1)] = (added, revised, previous.get((symbol, year)), average)
                previous[symbol, year] = average
    schema = "symbol string, trade_date date, line_id long, landed_at timestamp_ntz, close double"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in restatements.restatements(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == set(expected)
    for key, (added, revised, before, average) in expected.items():
        assert got[key][:2] == (added, revised) and (got[key][2] is None) == (before is None), key
        assert got[key][3] == pytest.approx(average, rel=1e-12, nan_ok=True), key
        assert before is None or got[key][2] == pytest.approx(before, rel=1e-12, nan_ok=True), key
