"""Column expressions used by the operators: CSV, dates, numbers, records, text."""

from barworks.functions.csv import has_unclosed_quote, quote_count, split_csv
from barworks.functions.dates import calendar_year, iso_date, parse_date_lenient, year_prefix
from barworks.functions.maps import get, is_empty, merge_right_wins, put, zip_to_map
from barworks.functions.numbers import daily_swing, is_number, midpoint, to_double
from barworks.functions.text import label, prefixed, shortest_double

__all__ = [
    "calendar_year",
    "daily_swing",
    "get",
    "has_unclosed_quote",
    "is_empty",
    "is_number",
    "iso_date",
    "label",
    "merge_right_wins",
    "midpoint",
    "parse_date_lenient",
    "prefixed",
    "put",
    "quote_count",
    "shortest_double",
    "split_csv",
    "to_double",
    "year_prefix",
    "zip_to_map",
]
