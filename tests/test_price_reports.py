"""Yearly figures and swing reports on seven hand-checked bars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barworks.plans import prices
from tests.builders import SEVEN_BARS, write_landed


@pytest.fixture(scope="module")
def seven(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seven"))
    write_landed(spark, folder, {1: ("ABC", SEVEN_BARS)})
    return folder


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_yearly_mean_is_the_arithmetic_mean(spark, seven):
    got = by_key(prices.yearly_avg_close(spark, seven), "year")
    assert {y: (r["n"], r["avg_close"]) for (y,), r in got.items()} == {
        "2014": (2, 12.0), "2015": (4, 24.0), "2016": (1, 30.5)
    }


def test_endpoint_close_uses_first_and_last_line(spark, seven):
    got = by_key(prices.yearly_endpoint_close(spark, seven), "year")
    assert got[("2015",)]["endpoint_close"] == 25.0  # (20 + 30) / 2, middle rows ignored
    assert got[("2014",)]["endpoint_close"] == 12.0
    assert got[("2016",)]["endpoint_close"] is None  # a one-row year
    assert got[("2015",)]["first_line_id"] == 1002


def test_endpoint_close_does_not_depend_on_partitioning(spark, seven):
    base = sorted(prices.yearly_endpoint_close(spark, seven).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        split = sorted(prices.yearly_endpoint_close(spark, seven).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == split


def test_widest_day_per_year_breaks_ties_by_file_order(spark, seven):
    got = by_key(prices.max_swing_per_year(spark, seven), "year")
    assert got[("2015",)]["date_text"] == "2015-06-03"  # 5.0, tied with 2015-06-01, first in the file
    assert got[("2014",)]["date_text"] == "2014-12-30"
    assert got[("2016",)]["swing"] == 1.5


def test_widest_bar_per_date(spark, seven):
    got = by_key(prices.max_swing_per_date(spark, seven), "trade_date")
    assert len(got) == 6
    row = got[(dt.date(2015, 6, 2),)]
    assert (row["line_id"], row["swing"], row["n_bars"]) == (1004, 4.0, 2)


def test_widest_day_overall_prefers_the_earliest_date(spark, seven):
    (row,) = prices.max_swing_overall(spark, seven).collect()
    assert row["trade_date"] == dt.date(2015, 6, 1)


def test_record_counts(spark, seven):
    (row,) = prices.record_counts(spark, seven).collect()
    assert (row["n_parsed"], row["n_kept"], row["n_dates"]) == (7, 7, 6)


def test_swing_threshold(spark, seven):
    kept = prices.swing_at_least(spark, seven, 4.0).select("line_id").collect()
    assert sorted(r[0] for r in kept) == [1002, 1004, 1005]
    assert prices.swing_at_least(spark, seven).count() == 7


def test_sort_by_date_numbers_each_symbol_from_one(spark, seven):
    rows = prices.sort_by_date(spark, seven).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 8))
    assert [r["trade_date"] for r in rows] == sorted(r["trade_date"] for r in rows)
    assert rows[3]["line_id"] == 1003 and rows[4]["line_id"] == 1004  # same date: line order


def test_sort_by_year_compares_text(spark, tmp_path):
    folder = str(tmp_path)
    lines = ["Date,Open,High,Low,Close,Volume", "07/01/2015,1,2,1,1.5,9", "1999-01-04,1,2,1,1.5,9"]
    write_landed(spark, folder, {1: ("ABC", lines)})
    rows = prices.sort_by_year(spark, folder).orderBy("pos").collect()
    assert [r["year"] for r in rows] == ["07/0", "1999"]


def test_nested_yearly_flattens_to_the_flat_one(spark, seven):
    nested = prices.yearly_endpoint_close_nested(spark, seven).select(
        "year", "value.record.symbol", "value.record.n", "value.record.first_line_id",
        "value.record.first_close", "value.record.endpoint_close")
    flat = prices.yearly_endpoint_close(spark, seven).select(
        "year", "symbol", "n", "first_line_id", "first_close", "endpoint_close")
    assert sorted(nested.collect()) == sorted(flat.collect())
    assert prices.key_by_year_nested(spark, seven).filter(F.col("value.year") != F.col("year")).count() == 0


def test_spike_days_count_every_range_from_zero_on(spark, scratch):
    # made-up bars: one with the high below the low, one without a high
    texts = [SEVEN_BARS[0], "2015-06-01,9,8.0,9.0,9,1", "2015-06-02,9,9.0,9.0,9,1", "2015-06-03,9,12.0,9.0,9,1", "2015-06-04,9,n/a,9.0,9,1", "2014-01-02,9,8.0,9.0,9,1"]
    write_landed(spark, scratch, {1: ("ABC", texts)})
    (row,) = prices.swing_spike_days(spark, scratch).collect()
    assert tuple(row) == ("ABC", "2015", 2, 3.0, dt.date(2015, 6, 2))
    assert prices.swing_spike_days(spark, scratch, 3.5).count() == 0
