"""The scorecard of made-up feeds, counted by hand."""

import datetime as dt

from barworks.plans import feeds
from tests.builders import PRICE_FILES_SCHEMA

MARCH, APRIL, DAY, NAN = dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2020, 1, 1), float("nan")


def test_scorecard(spark):
    def landed(file_id, feed, at, declared):
        return (file_id, f"{file_id}.csv", "A", feed, at, declared)

    early, late = dt.datetime(2024, 3, 31, 23, 59), dt.datetime(2024, 4, 1)
    files = [landed(1, "x", early, 5), landed(2, "x", late, None), landed(3, "y", early, 2), landed(4, "y", late, 1)]
    lines = [
        (10, 1, 0, "header", "A", None, None),
        (11, 1, 1, None, "A", DAY, 5.0),  # overruled by line 21
        (12, 1, 2, None, "A", DAY, 5.0),  # a repeated line counts again, but only one is first
        (13, 1, 3, "date", "A", None, None),
        (20, 2, 0, "header", "A", None, None),
        (21, 2, 1, None, "A", DAY, 5.5),
        (22, 2, 2, None, "a", DAY, NAN),  # agrees with itself
        (30, 3, 0, "header", "A", None, None),
        (9, 3, 1, None, "a", DAY, 1.0),  # first, and overruled by NaN
    ]
    schema = "line_id long, file_id long, line_no int, reason string, symbol string, trade_date date, close double"
    found = feeds.scorecard(spark.createDataFrame(lines, schema), spark.createDataFrame(files, PRICE_FILES_SCHEMA))
    assert found.columns == ["feed", "month", "n_files", "n_short", "n_lines", "n_quarantined", "n_bars", "n_first", "n_overruled"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {
        ("x", MARCH): (1, 1, 3, 1, 2, 1, 2),
        ("x", APRIL): (1, 0, 2, 0, 2, 0, 0),
        ("y", MARCH): (1, 0, 1, 0, 1, 1, 1),
        ("y", APRIL): (1, 1, 0, 0, 0, 0, 0),  # a file that never arrived
    }
