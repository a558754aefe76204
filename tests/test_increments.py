"""Yearly figures kept up load by load equal a full build, whatever is revised and wherever a run stops."""

import datetime as dt
import random

import pytest

from barworks.operators import changes
from barworks.operators.load import INGEST_COLUMNS
from barworks.plans import increments, prices
from barworks.sources import tables
from tests.builders import write_landed
from tests.compare import spark_rows

HEADER = "Date,Open,High,Low,Close,Volume"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up files that land in many months and revise each other, also to NaN and very large prices."""
    draw, folder = random.Random(4), str(tmp_path_factory.mktemp("revised"))
    files, at = {}, {}
    for n in range(1, 15):
        symbol = draw.choice(["ABC", "XYZ"])
        bars = [HEADER]
        for day in draw.sample(range(1, 28), 6):
            low, high, close = draw.choice([1, 2.5]), draw.choice([3, 7.25, "NaN"]), draw.choice([1.1, 2.2, "NaN", 0.1])
            bars.append(f"{draw.choice([2014, 2015])}-03-{day:02d},1,{high},{low},{close},9")
        files[n], at[n] = (symbol, bars), dt.datetime(2024, 1 + n % 12, 5, n)
    files[20], at[20] = ("BIG", [HEADER, "2015-01-05,1,9,1,5e15,9", "2015-01-06,1,5,1,1,9"]), dt.datetime(2024, 2, 1)
    files[21], at[21] = ("BIG", [HEADER, "2015-01-05,1,3,1,2.5,9"]), dt.datetime(2024, 7, 1)
    write_landed(spark, folder, files, at)
    return folder


def run(spark, folder, root, n_batches):
    return spark_rows(increments.run_incremental_stats(
        spark, prices.lines(spark, folder), tables.price_files(spark, folder), root, n_batches
    ))


def test_a_merge_notes_what_it_changes(spark):
    """Made-up bars: one stays, one is revised, one comes again with the same prices and one is new."""
    def bars(*rows):
        values = [(line, 1, "ABC", dt.date(2014, 3, day), 1.0, 3.0, 1.0, close, None, "9", dt.datetime(2024, line, 1)) for line, day, close in rows]
        types = "bigint, bigint, string, date, double, double, double, double, double, string, timestamp".split(", ")
        return spark.createDataFrame(values, ", ".join(f"{c} {t}" for c, t in zip(INGEST_COLUMNS, types)))

    first = changes.merge_with_changes(None, bars((1, 1, 1.5), (1, 2, 2.0), (1, 3, float("nan"))))
    merged = changes.merge_with_changes(first, bars((2, 2, 2.5), (2, 3, float("nan")), (2, 4, 1.0)))
    found = changes.bar_changes(merged).selectExpr("day(trade_date)", "before.close", "after.close").collect()
    assert sorted(map(tuple, found)) == [(2, 2.0, 2.5), (4, None, 1.0)]
    assert changes.bar_changes(first).filter("before is null").count() == 3
    assert {(r.trade_date.day, r.n_versions) for r in merged.collect()} == {(1, 1), (2, 2), (3, 2), (4, 1)}
