"""Every kind of dirty line gets its stated outcome."""

import datetime as dt

import pytest

from barworks.plans import jobs, prices
from tests.builders import SEVEN_BARS, write_landed

# Made-up, deliberately spoiled price lines for the test: (line text, reason or
# None when kept), appended to a clean file.
DIRTY = [
    ("Date,Open,High,Low,Close,Volume", "header"),
    ('"Date","Open","High","Low","Close","Volume"', "header"),
    ("2015-07-01,1,2,1,1.5", "arity"),
    ("2015-07-01,1,2,1,1.5,9,9", "arity"),
    ("", "arity"),
    ("   ", "arity"),
    ('2015-07-01,1,2,1,1.5,"9', "quote"),
    ("07/01/2015,1,2,1,1.5,9", "date"),
    ("2015-07-01,1,2,1,n/a,9", None),
    ("2015-07-01,1,n/a,1,1.5,9", None),
    ('2015-07-01,1,2,1,1.5,"9,000"', None),
    ("2015-07-01,1,2,1,1.5,", None),
    ("2015-7-1,1,2,1,1.5,9", None),
    ("2015-02-30,1,2,1,1.5,9", None),
    ("2014-13-01,1,2,1,1.5,9", None),
    ("2015-07-01 09:30,1,2,1,1.5,9", None),
    ("2015-07-01T00:00:00Z,1,2,1,1.5,9", None),
    ("2015-06-00,1,2,1,1.5,9", None),
    ("<html><body>error</body></html>", "arity"),
]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dirty"))
    write_landed(spark, folder, {1: ("ABC", SEVEN_BARS[:2] + [t for t, _ in DIRTY])})
    return folder


def test_each_line_has_its_reason(spark, dirty):
    reasons = {r["line_no"]: r["reason"] for r in jobs.rejected_records(spark, dirty).collect()}
    assert reasons.pop(0) == "header"
    for offset, (text, expected) in enumerate(DIRTY, start=2):
        assert reasons.get(offset) == expected, text


def test_reasons_are_the_four_checks(spark, dirty):
    from barworks.operators.validate import REASONS

    assert {r["reason"] for r in jobs.rejected_records(spark, dirty).collect()} == set(REASONS)


def test_kept_and_rejected_partition_the_lines(spark, dirty):
    kept = {r[0] for r in prices.filter_bad_records(spark, dirty).select("line_id").collect()}
    rejected = {r[0] for r in jobs.rejected_records(spark, dirty).select("line_id").collect()}
    everything = {r[0] for r in prices.lines(spark, dirty).select("line_id").collect()}
    assert not kept & rejected and kept | rejected == everything


def test_lenient_dates(spark, dirty):
    got = {r["first_field"]: r["trade_date"] for r in prices.parse_date_lenient(spark, dirty).collect()}
    assert got["2015-7-1"] == dt.date(2015, 7, 1)
    assert got["2015-02-30"] == dt.date(2015, 3, 2)
    assert got["2014-13-01"] == dt.date(2015, 1, 1)
    assert got["2015-06-00"] == dt.date(2015, 5, 31)
    assert got["2015-07-01 09:30"] == dt.date(2015, 7, 1)
    assert got["07/01/2015"] is None
    assert got["Date"] is None


def test_split_keeps_quoted_commas_and_empty_fields(spark, dirty):
    fields = {r["line_id"]: r["fields"] for r in prices.split_csv_lines(spark, dirty).collect()}
    texts = {r["line_id"]: r["line_text"] for r in prices.lines(spark, dirty).collect()}
    by_text = {texts[i]: f for i, f in fields.items()}
    assert by_text['2015-07-01,1,2,1,1.5,"9,000"'][-1] == "9,000"
    assert by_text["2015-07-01,1,2,1,1.5,"][-1] == ""
    assert by_text[""] == [""]
    assert by_text['2015-07-01,1,2,1,1.5,"9'] is None
    assert by_text['"Date","Open","High","Low","Close","Volume"'] == SEVEN_BARS[0].split(",")


def test_close_text_to_double(spark, dirty):
    got = {r["close_text"]: r["close"] for r in prices.to_double(spark, dirty).collect()}
    assert got["n/a"] is None and got["1.5"] == 1.5


def test_rolled_over_dates(spark, dirty):
    got = {r["first_field"]: r for r in prices.rolled_over_dates(spark, dirty).collect()}
    assert got["2014-13-01"]["year_differs"] is True
    assert got["2015-7-1"]["year_differs"] is False
    assert "2015-07-01" not in got


def test_typed_rows_find_columns_by_name(spark, tmp_path):
    folder = str(tmp_path)
    lines = ["Open,Date,Close,High,Low", "1,2015-01-02,3,4,1", "1,2015-01-02,n/a,4,1"]
    write_landed(spark, folder, {1: ("XYZ", lines)})
    rows = sorted(prices.parse_keyed_by_date(spark, folder).collect())
    assert [(r["trade_date"], r["high"], r["low"], r["close"]) for r in rows] == [
        (dt.date(2015, 1, 2), 4.0, 1.0, 3.0), (dt.date(2015, 1, 2), 4.0, 1.0, None)]


def test_header_without_date_gives_no_bars(spark, tmp_path):
    folder = str(tmp_path)
    write_landed(spark, folder, {1: ("XYZ", ["date,open,high,low,close,volume", "2015-01-02,1,2,1,1.5,9"])})
    assert prices.drop_null_or_empty(spark, folder).count() == 0
    assert prices.parse_keyed_by_date(spark, folder).count() == 1


def test_header_with_unclosed_quote_rejects_the_file(spark, tmp_path):
    folder = str(tmp_path)
    write_landed(spark, folder, {1: ("XYZ", ['"Date,Open', "2015-01-02,1", '2015-01-02,"1'])})
    reasons = sorted(r["reason"] for r in jobs.rejected_records(spark, folder).collect())
    assert reasons == ["arity", "quote", "quote"]


def test_repeated_header_name_keeps_the_later_field(spark, tmp_path):
    folder = str(tmp_path)
    write_landed(spark, folder, {1: ("XYZ", ["Date,Close,Close", "2015-01-02,1,2"])})
    recs = {r["line_id"]: r["rec"] for r in prices.record_to_map(spark, folder).collect()}
    assert recs[1001] == {"Date": "2015-01-02", "Close": "2"}
    (row,) = prices.to_double(spark, folder).collect()
    assert row["close"] == 2.0
