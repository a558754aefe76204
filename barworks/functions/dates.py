"""Lenient date reading and year keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year of 1 to 4 digits, month and day of 1 or 2 digits, separated by '-',
# and not followed by a further digit.  Anything after the day is ignored.
_LENIENT_DATE = r"^\d{1,4}-\d{1,2}-\d{1,2}(?!\d)"


def lenient_date_parts(text: Column) -> Column:
    """Year, month and day of a lenient date in ``text`` as three ints, or null.

    The pattern is matched once; ``date_from_parts`` turns the parts into a
    date.  Splitting the two lets a caller evaluate the match once per row.
    """
    parts = F.split(F.regexp_extract(text, _LENIENT_DATE, 0), "-", 3)
    return F.when(F.size(parts) == 3, F.transform(parts, lambda p: p.try_cast("int")))


def date_from_parts(parts: Column) -> Column:
    """1 January of the year, plus ``month - 1`` months, plus ``day - 1`` days."""
    y, m, d = (F.get(parts, i) for i in range(3))
    start = F.make_date(y, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, m - 1), d - 1)


def parse_date_lenient(text: Column) -> Column:
    """Read ``text`` as a year-month-day date the lenient way.

    Unpadded parts and trailing text (a time of day, a zone) are accepted.
    Months and days out of range roll over: the value is 1 January of the
    year, plus ``month - 1`` months, plus ``day - 1`` days, so '2015-02-30' is
    2015-03-02 and '2014-13-01' is 2015-01-01.  Anything else is null.
    """
    return date_from_parts(lenient_date_parts(text))


def calendar_year(date: Column) -> Column:
    """Calendar year of a date as decimal text without padding, e.g. '2015'."""
    return F.year(date).cast("string")


def year_prefix(text: Column) -> Column:
    """First four characters (code points) of ``text``; all of it when shorter."""
    return F.substring(text, 1, 4)


def iso_date(date: Column) -> Column:
    """A date written as YYYY-MM-DD."""
    return F.date_format(date, "yyyy-MM-dd")
