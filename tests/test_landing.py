"""Files that land in a folder are loaded once each, whenever they and their rows arrive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barworks.operators.load import judged_bars, loaded
from barworks.plans import jobs, prices
from barworks.sources import tables
from barworks.streaming import landing
from tests.builders import PRICE_FILES_SCHEMA, PRICE_LINES_SCHEMA, SEVEN_BARS, price_file_rows
from tests.compare import spark_rows

FILES = {
    1: ("ABC", SEVEN_BARS),
    2: ("0700", ["Date,High,Low,Close", "2015-01-05,2.0,1.0,1.5", "2015-01-06,2.0,1.0,n/a"]),
    3: ("XYZ", ["Close,Low,High,Date", "1.5,1.0,2.0,2015-01-05"]),
}


def land(root: str, *ids: int) -> None:
    for i in ids:
        symbol, lines = FILES[i]
        os.makedirs(f"{root}/feed/{symbol}", exist_ok=True)
        with open(f"{root}/feed/{symbol}/{i}.csv", "w") as out:
            out.write("".join(line + "\n" for line in lines))


class Landing:
    """A watched folder with the tables that describe its files."""

    def __init__(self, spark, base: str):
        self.spark, self.base, self.known, self.numbered = spark, base, set(), set()
        os.makedirs(f"{base}/in")

    def manifest(self):
        rows = [(i, f"feed/{FILES[i][0]}/x.csv", FILES[i][0], "feed", dt.datetime(2024, 1, i), None) for i in self.known]
        return self.spark.createDataFrame(rows, PRICE_FILES_SCHEMA)

    def lines(self):
        rows = [r for r in price_file_rows(FILES) if r[1] in self.numbered]
        return self.spark.createDataFrame(rows, PRICE_LINES_SCHEMA)

    def run(self, **trigger):
        return landing.start_landed_files(
            self.spark, f"{self.base}/in", self.manifest, lambda: self.lines().select("file_id", "line_no", "line_id"),
            f"{self.base}/out", f"{self.base}/ck", 1, trigger or {"availableNow": True},
        )

    def bars(self):
        return landing.read_loaded(self.spark, f"{self.base}/out")

    def assert_whole(self):
        self.known = self.numbered = set(FILES)
        expected = loaded(judged_bars(self.lines()), self.manifest())
        assert spark_rows(self.bars().select(*expected.columns)) == spark_rows(expected)
        assert landing.read_loaded(self.spark, f"{self.base}/out", "quarantine").count() == 5  # three headers, a Close and a Date


def test_file_and_rows_that_come_while_the_stream_runs(spark, scratch):
    at = Landing(spark, scratch)
    at.known, at.numbered = {1}, {1}
    land(f"{scratch}/in", 1)
    query = at.run(processingTime="0 seconds")
    query.processAllAvailable()
    assert at.bars().count() == 7
    at.known, at.numbered = {1, 2, 3}, {1, 2, 3}
    land(f"{scratch}/in", 2, 3)
    query.processAllAvailable()
    query.stop()
    at.assert_whole()


def test_file_waits_for_its_rows_and_a_restart_repeats_nothing(spark, scratch):
    at = Landing(spark, scratch)
    land(f"{scratch}/in", 1, 2)
    at.known, at.numbered = {1, 2}, {1}  # the manifest knows file 2, its line ids are still missing
    at.run().awaitTermination()
    assert {r["symbol"] for r in at.bars().collect()} == {"ABC"}
    at.run().awaitTermination()
    assert at.bars().count() == 7
    at.numbered = {1, 2}
    at.run().awaitTermination()  # nothing new landed, but the rows are there now
    assert {r["symbol"] for r in at.bars().collect()} == {"ABC", "0700"}
    land(f"{scratch}/in", 3)
    at.run().awaitTermination()  # file 3 is in neither table
    at.known, at.numbered = {1, 2, 3}, {1, 2, 3}
    at.run().awaitTermination()
    at.run().awaitTermination()
    at.assert_whole()


def test_a_landed_file_is_opened_once(spark, scratch):
    at, opened = Landing(spark, scratch), spark.sparkContext.accumulator(0)
    at.known = at.numbered = set(FILES)

    def read(content):
        opened.add(1)
        return content

    arrived = spark.createDataFrame([(f"feed/{i}.csv", "".join(line + "\n" for line in FILES[i][1])) for i in FILES], "path string, content string")
    arrived = arrived.select("path", F.udf(read, "string").asNondeterministic()("content").alias("content"))
    line_ids = at.lines().select("file_id", "line_no", "line_id")
    landing.load_files(spark, arrived, at.manifest(), line_ids, f"{scratch}/out")
    at.assert_whole()
    assert opened.value == len(FILES)


@pytest.fixture
def both(spark, scratch):
    """The same files as a folder and as tables."""
    at = Landing(spark, scratch)
    land(f"{scratch}/in", *FILES)
    at.known = at.numbered = set(FILES)
    at.lines().write.parquet(f"{scratch}/tables/price_lines.parquet")
    at.manifest().write.parquet(f"{scratch}/tables/price_files.parquet")
    return f"{scratch}/in", f"{scratch}/tables"


def test_jobs_take_a_folder_of_files(spark, both, scratch):
    folder, landed = both
    for job, ids in ((jobs.run_yearly_averages, "first_line_id"), (jobs.run_swing_report, "widest_line_id")):
        from_files = job(spark, folder, f"{scratch}/{job.__name__}-files", csv_files=True).drop(ids)
        from_tables = job(spark, landed, f"{scratch}/{job.__name__}-tables").drop(ids)
        assert from_files.count() > 2 and spark_rows(from_files) == spark_rows(from_tables)


def test_folder_report(spark, both, scratch):
    folder, landed = both
    got = {(r["symbol"], r["year"]): tuple(r)[2:] for r in jobs.run_folder_report(spark, folder, f"{scratch}/report").collect()}
    # five rows of 2015 in file order: closes 20, 22, 24 and 30
    assert got[("ABC", "2015")] == (4, 24.0, 25.0, dt.date(2015, 6, 1), 5.0)
    assert got[("ABC", "2016")] == (1, 30.5, None, dt.date(2016, 1, 4), 1.5)
    assert got[("0700", "2015")] == (2, 1.5, None, dt.date(2015, 1, 5), 1.0)  # a Close of n/a counts as a row
    assert ("XYZ", "2015") not in got  # its first column is no date
    rejected = {(r["file_path"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch}/report/rejected").collect()}
    assert rejected == {
        ("feed/ABC/1.csv", 0, "header"), ("feed/0700/2.csv", 0, "header"),
        ("feed/XYZ/3.csv", 0, "header"), ("feed/XYZ/3.csv", 1, "date"),
    }
    with pytest.raises(ValueError):
        jobs.run_folder_report(spark, "", f"{scratch}/none")


def test_line_checks_write_both_outcomes(spark, both, scratch):
    _, landed = both
    out = f"{scratch}/checked"
    rejected = jobs.run_line_checks(spark, landed, out)
    assert rejected.columns == ["line_id", "file_id", "line_no", "line_text", "reason"]
    assert {(r["file_id"], r["line_no"], r["reason"]) for r in rejected.collect()} == {
        (1, 0, "header"), (2, 0, "header"), (3, 0, "header"), (3, 1, "date"),
    }
    clean = spark.read.parquet(f"{out}/outcome=clean").select("line_id")
    assert spark_rows(clean) == spark_rows(prices.filter_bad_records(spark, landed).select("line_id"))
