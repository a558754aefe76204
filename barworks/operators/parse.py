"""Typed records from checked lines.

Two loaders read a checked line into a record:

* the close loader keeps lines that pass every check, reads ``Close`` as a
  number and leaves every other field as text, keyed by the calendar year of
  the line's first field;
* the bar loader keeps lines that are neither header copies nor of the wrong
  arity, finds ``Date`` by name and reads ``High``, ``Low`` and ``Close`` as
  numbers.  Rows with a date are the *bars* most reports start from.

Values that are not numbers or dates become null here; the jobs decide
whether such a value stops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.dates import calendar_year, parse_date_lenient, year_prefix
from barworks.functions.numbers import daily_swing, to_double
from barworks.operators.validate import field, passed, record, typed_rows


def close_records(checked: DataFrame) -> DataFrame:
    """Lines that pass validation as records with a numeric ``close``.

    Columns: line_id, file_id, symbol, line_no, trade_date (first field),
    year (its calendar year as text), close_text, close, rec.
    """
    ok = passed(checked)
    return ok.select(
        "line_id",
        "file_id",
        "symbol",
        "line_no",
        "first_field",
        "trade_date",
        calendar_year(F.col("trade_date")).alias("year"),
        field("close_pos").alias("close_text"),
        to_double(field("close_pos")).alias("close"),
        record().alias("rec"),
    )


def keyed_by_date(checked: DataFrame) -> DataFrame:
    """Header-free, right-arity lines as bars keyed by their ``Date`` column.

    Columns: line_id, file_id, symbol, date_text, trade_date, year_key
    (first four characters of the Date text), open, high, low, close,
    adj_close, volume, swing, rec.  ``trade_date`` and ``year_key`` are null
    when the file has no ``Date`` column.
    """
    rows = typed_rows(checked)
    date_text = field("date_pos")
    # the first field's date is known; only a Date column elsewhere is read here
    trade_date = F.when(F.col("date_pos") == 0, F.col("trade_date")).otherwise(parse_date_lenient(date_text))
    high, low = to_double(field("high_pos")), to_double(field("low_pos"))
    return rows.select(
        "line_id",
        "file_id",
        "symbol",
        "line_no",
        date_text.alias("date_text"),
        trade_date.alias("trade_date"),
        year_prefix(date_text).alias("year_key"),
        to_double(field("open_pos")).alias("open"),
        high.alias("high"),
        low.alias("low"),
        to_double(field("close_pos")).alias("close"),
        to_double(field("adj_close_pos")).alias("adj_close"),
        field("volume_pos").alias("volume"),
        daily_swing(high, low).alias("swing"),
        record().alias("rec"),
        F.col("first_field"),
        F.col("rec_names"),
    )


def has_record() -> Column:
    """True when a date-keyed row's record is non-null and has an entry.

    Rows of the bar loader have as many fields as their header, so their
    record is never null and has one entry per distinct header name; the
    test is stated on the header so that no record is built just to count
    its entries.
    """
    return F.coalesce(F.size(F.col("rec_names")) > 0, F.lit(False))


def is_bar() -> Column:
    """A date-keyed row with a date and a non-empty record."""
    return F.col("trade_date").isNotNull() & has_record()


def bars(parsed: DataFrame) -> DataFrame:
    """Date-keyed rows with a date and a non-empty record."""
    return parsed.filter(is_bar())
