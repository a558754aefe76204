"""Text outputs have the stated line shapes and refuse existing folders."""

import os

import pytest

from barworks.plans import sinks
from tests.builders import SEVEN_BARS, write_landed


@pytest.fixture(scope="module")
def seven(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seven_text"))
    write_landed(spark, folder, {1: ("ABC", SEVEN_BARS)})
    return folder


def test_record_lines(spark, seven, scratch):
    out = os.path.join(scratch, "records")
    got = sinks.write_records_text(spark, seven, output_dir=out)
    assert got.columns == ["line_out"] and got.count() == 7
    assert "{Date=2015-06-03, Open=20.0, High=24.0, Low=19.0, Close=20.0, Volume=100}" in {r[0] for r in got.collect()}
    assert all(out in path for path in got.inputFiles())
    with pytest.raises(Exception):
        sinks.write_records_text(spark, seven, output_dir=out)


def test_pair_lines(spark, seven, scratch):
    got = {r["year"]: r for r in sinks.write_pairs_text(spark, seven, output_dir=os.path.join(scratch, "p")).collect()}
    assert got["2015"]["line_out"] == (
        "(2015,{Date=2015-06-03, Open=20.0, High=24.0, Low=19.0, Close=20.0, Volume=100, Avg Close=25.0})"
    )
    assert got["2016"]["line_out"] == "(2016,{Date=2016-01-04, Open=30.0, High=31.0, Low=29.5, Close=30.5, Volume=700})"
    assert got["2015"]["symbol"] == "ABC"
    assert os.path.isdir(os.path.join(scratch, "p", "symbol=ABC"))


def test_nested_pair_lines(spark, seven, scratch):
    rows = sinks.write_pairs_text(spark, seven, nested=True, output_dir=os.path.join(scratch, "n")).collect()
    got = {r["year"]: r["line_out"] for r in rows}
    assert got["2014"] == (
        "(2014,(2014,{Date=2014-12-31, Open=10.0, High=11.0, Low=9.0, Close=10.0, Volume=400, Avg Close=12.0}))"
    )
