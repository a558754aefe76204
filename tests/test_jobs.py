"""End-to-end jobs: outputs, strict settings, restarts and batch equivalence."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from barworks.plans import jobs, prices
from barworks.sources import tables
from tests.builders import SEVEN_BARS, write_landed
from tests.compare import spark_rows

# A made-up re-sent file that revises one close.
REVISED = [
    "Date,Open,High,Low,Close,Volume",
    "2015-06-02,21.0,25.0,21.0,24.5,250",
    "2015-06-01,29.0,33.0,28.0,30.0,300",
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    files = {
        1: ("ABC", SEVEN_BARS),
        2: ("ABC", REVISED),
        3: ("XYZ", ["Date,Open,High,Low,Close,Volume", "2015-01-02,1,2,1,n/a,9", "2015-01-05,1,2,1,1.5,9"]),
        4: ("XYZ", ["Date,Open,High,Low,Close,Volume", "2015-01-05,1,2,1,1.75,9"]),
    }
    landed_at = {1: dt.datetime(2024, 1, 5), 2: dt.datetime(2024, 3, 1), 3: dt.datetime(2024, 5, 1),
                 4: dt.datetime(2024, 5, 1)}
    write_landed(spark, folder, files, landed_at)
    return folder


def test_yearly_averages_writes_every_output(spark, landed, scratch):
    out = os.path.join(scratch, "yearly")
    result = jobs.run_yearly_averages(spark, landed, out)
    for part in ("rejected", "yearly", "yearly_sorted", "yearly_nested"):
        assert spark.read.parquet(f"{out}/{part}").count() > 0
    assert result.columns == ["symbol", "year", "n", "avg_close", "first_line_id", "endpoint_close"]
    sorted_rows = [(r["symbol"], r["year"]) for r in spark.read.parquet(f"{out}/yearly_sorted").collect()]
    assert sorted_rows == sorted(sorted_rows)


def test_strict_numbers_stop_before_writing(spark, landed, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(jobs.StrictValueError):
        jobs.run_yearly_averages(spark, landed, out, strict_numbers=True)
    assert not os.path.exists(out)


def test_locations_are_required(spark, landed):
    with pytest.raises(ValueError):
        jobs.run_yearly_averages(spark, landed, "")


def test_swing_report_outputs_and_strict(spark, landed, scratch):
    out = os.path.join(scratch, "swing")
    summary = {r["symbol"]: r for r in jobs.run_swing_report(spark, landed, out).collect()}
    assert summary["ABC"]["n_parsed"] == 9 and summary["ABC"]["widest_date"] == dt.date(2015, 6, 1)
    for part in ("parsed", "bars", "bars_by_date", "widest_per_date", "widest_per_year", "endpoint_by_year"):
        assert spark.read.parquet(f"{out}/{part}").count() > 0
    (overall,) = spark.read.parquet(f"{out}/overall").collect()
    assert overall["n_parsed"] == sum(r["n_parsed"] for r in summary.values())
    assert overall["symbol"] == "ABC" and overall["widest_swing"] == 5.0
    with pytest.raises(jobs.StrictValueError):
        jobs.run_swing_report(spark, landed, os.path.join(scratch, "swing_strict"), strict_values=True)


def test_upsert_in_batches_equals_one_load(spark, landed, scratch):
    lines, files = prices.lines(spark, landed), tables.price_files(spark, landed)
    one = jobs.upsert_batches(spark, lines, files, os.path.join(scratch, "one"), 1)
    many = jobs.upsert_batches(spark, lines, files, os.path.join(scratch, "many"), 3)
    assert spark_rows(one) == spark_rows(many)
    rows = {(r["symbol"], str(r["trade_date"])): r for r in many.collect()}
    assert rows[("ABC", "2015-06-02")]["close"] == 24.5 and rows[("ABC", "2015-06-02")]["n_versions"] == 3
    assert rows[("XYZ", "2015-01-05")]["close"] == 1.75  # same landing time: the larger line id wins


def test_loads_to_be_merged_take_no_file_for_each_symbol_and_year(spark, landed, scratch):
    lines, files = prices.lines(spark, landed), tables.price_files(spark, landed)
    root, table = os.path.join(scratch, "current"), os.path.join(scratch, "both")
    jobs.upsert_batches(spark, lines, files, root, 3)
    assert not [name for _, names, _ in os.walk(f"{root}/ingest") for name in names if name.startswith("symbol=")]
    # loads of both layouts make one table
    jobs.ingest(spark, lines.filter(F.col("file_id") <= 2), files, table)
    load_id = jobs.ingest(spark, lines, files, table, by_symbol=False)
    expected = jobs.loaded(jobs.judged_bars(lines), files)
    assert spark_rows(jobs.committed_bars(spark, table)) == spark_rows(expected)
    assert spark_rows(jobs.committed_bars(spark, table, load_id)) == spark_rows(expected.filter(F.col("file_id") > 2))


def test_approx_dates_within_bound(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.01")
    approx = {r["symbol"]: r for r in prices.approx_distinct_dates_by_symbol(spark, folder).collect()}
    exact = {r["symbol"]: r["n_dates"] for r in prices.record_counts(spark, folder).collect()}
    bars = {r["symbol"]: r["n"] for r in prices.bar_rows(spark, folder).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(bars)
    for symbol, row in approx.items():
        n = exact[symbol]
        assert row["exact_bars"] == bars[symbol]
        assert abs(row["approx_dates"] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("stop", [0, 1])
def test_upsert_continues_after_a_stop_before_a_merge(spark, landed, scratch, monkeypatch, stop):
    lines, files = prices.lines(spark, landed), tables.price_files(spark, landed)
    expected = spark_rows(jobs.upsert_batches(spark, lines, files, os.path.join(scratch, "whole"), 3))
    root, merge, calls = os.path.join(scratch, "stopped"), jobs.upsert, []

    def stopping(*args):
        if len(calls) == stop:
            raise KeyboardInterrupt
        calls.append(1)
        return merge(*args)

    monkeypatch.setattr(jobs, "upsert", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.upsert_batches(spark, lines, files, root, 3)
    monkeypatch.setattr(jobs, "upsert", merge)
    assert spark_rows(jobs.upsert_batches(spark, lines, files, root, 3)) == expected
    assert spark_rows(jobs.upsert_batches(spark, lines, files, root, 3)) == expected


def test_a_numeric_symbol_stays_text(spark, scratch):
    folder, bar = os.path.join(scratch, "landed"), ["Date,Open,High,Low,Close,Volume", "2015-01-05,1,2,1,1.5,9"]
    write_landed(spark, folder, {1: ("0700", bar)}, {1: dt.datetime(2024, 1, 5)})
    assert [r["symbol"] for r in jobs.ingest_price_files(spark, folder).collect()] == ["0700"]
    assert [r["symbol"] for r in jobs.upsert_daily_bars(spark, folder).collect()] == ["0700"]


def test_numeric_symbols_beside_words_stay_text(spark, scratch):
    folder, bar = os.path.join(scratch, "landed"), ["Date,Open,High,Low,Close,Volume", "2015-01-05,1,2,1,1.5,9"]
    symbols = ["0700", "1.10", "2015-01-05", "ABC", None]
    write_landed(spark, folder, {i: (symbol, bar) for i, symbol in enumerate(symbols)})
    assert {r["symbol"] for r in jobs.ingest_price_files(spark, folder).collect()} == set(symbols)


def test_one_task_writes_all_years_of_a_symbol(spark, scratch):
    folder, table = os.path.join(scratch, "landed"), os.path.join(scratch, "bars")
    header = "Date,Open,High,Low,Close,Volume"
    write_landed(spark, folder, {1: ("ABC", [header, *[f"{year}-01-05,1,2,1,1.5,9" for year in range(2000, 2020)]])})
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so few rows would all meet in one task
    try:
        jobs.ingest(spark, prices.lines(spark, folder), tables.price_files(spark, folder), table)
    finally:
        spark.conf.set(coalesce, before)
    written = glob.glob(f"{table}/bars/symbol=ABC/year=*/part-*.parquet")
    assert len(written) == 20
    assert len({os.path.basename(path)[:len("part-00000")] for path in written}) == 1


def test_strict_values_ignore_columns_that_a_file_does_not_have(spark, scratch):
    folder = os.path.join(scratch, "landed")
    write_landed(spark, folder, {1: ("ABC", ["date,close", "2015-01-05,1.5"])}, {1: dt.datetime(2024, 1, 5)})
    jobs.run_yearly_averages(spark, folder, os.path.join(scratch, "yearly"), strict_numbers=True)
    jobs.run_swing_report(spark, folder, os.path.join(scratch, "swing"), strict_values=True)
