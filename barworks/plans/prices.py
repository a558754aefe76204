"""Reports over landed price lines.

Every function takes a Spark session and the folder holding the landed
tables, and returns a DataFrame; nothing is collected.  The functions share
the building blocks of ``barworks.operators``: a line is split and checked
once, and each report selects only the columns it needs, which Spark prunes
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.dates import calendar_year, iso_date, year_prefix
from barworks.functions.csv import has_unclosed_quote
from barworks.functions.numbers import is_number, midpoint
from barworks.operators import parse, ranking, swings, validate, yearly
from barworks.sources import tables, text_files


# -- line-level building blocks ------------------------------------------------


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines as stored: line_id, file_id, symbol, line_no, line_text."""
    return tables.price_lines(spark, data_dir).select("line_id", "file_id", "symbol", "line_no", "line_text")


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header, read by a scan filtered to line 0."""
    return validate.file_headers(lines(spark, data_dir))


def checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its header and the outcome of the four checks."""
    return validate.checked_lines(lines(spark, data_dir), file_headers(spark, data_dir))


def checked_files(spark: SparkSession, root: str) -> DataFrame:
    """`checked` for a folder of price files (see ``text_files.landed_lines``)."""
    return validate.checked_lines(text_files.landed_lines(spark, root))


def parsed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-free, right-arity lines typed by header name (the bar loader)."""
    return parse.keyed_by_date(checked(spark, data_dir))


def bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars: date-keyed rows with a date and a non-empty record."""
    return parse.bars(parsed_by_date(spark, data_dir))


def close_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as close records keyed by calendar year."""
    return parse.close_records(checked(spark, data_dir))


_RAW = ["line_id", "file_id", "line_no", "line_text"]


# -- splitting and checks --------------------------------------------------------


def split_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into CSV fields; null fields for an unclosed quote."""
    return validate.line_fields(lines(spark, data_dir)).select("line_id", "fields")


def scan_csv_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header: the fields of its line 0, and where Date and Close sit."""
    files = lines(spark, data_dir).select("file_id").distinct()
    return files.join(file_headers(spark, data_dir), "file_id", "left").select(
        "file_id", "header", "n_columns", "date_pos", "close_pos"
    )


def drop_unparseable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an even number of double quotes; nothing else is checked."""
    return lines(spark, data_dir).filter(~has_unclosed_quote(F.col("line_text"))).select(*_RAW)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not a copy of their file's header."""
    return checked(spark, data_dir).filter(~F.col("is_header")).select(*_RAW)


def drop_wrong_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines with as many fields as their file's header."""
    return checked(spark, data_dir).filter(F.col("arity_ok")).select(*_RAW)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's first field and its lenient date."""
    return validate.line_fields(lines(spark, data_dir)).select("line_id", "first_field", "trade_date")


def drop_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose first field reads as a lenient date."""
    return validate.line_fields(lines(spark, data_dir)).filter(F.col("trade_date").isNotNull()).select(*_RAW)


def filter_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that pass the quote, header, arity and date checks."""
    return validate.passed(checked(spark, data_dir)).select(*_RAW)


def calendar_year_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, as text, of every line whose first field is a date."""
    rows = validate.line_fields(lines(spark, data_dir)).filter(F.col("trade_date").isNotNull())
    return rows.select("line_id", "trade_date", calendar_year(F.col("trade_date")).alias("year"))


def year_prefix_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four characters of every splittable line's first field."""
    rows = validate.line_fields(lines(spark, data_dir)).filter(F.col("fields").isNotNull())
    return rows.select("line_id", "first_field", year_prefix(F.col("first_field")).alias("prefix"))


def record_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a map from its file's header names to its fields."""
    return checked(spark, data_dir).select("line_id", validate.record().alias("rec"))


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Close text of every valid line and its value as a double."""
    return close_rows(spark, data_dir).select("line_id", "close_text", "close")


def parse_close_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as records: Close a number, every other field text."""
    return close_rows(spark, data_dir).select("line_id", "file_id", "symbol", "rec", "close")


def key_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close records keyed by the calendar year of their first field."""
    return close_rows(spark, data_dir).select("line_id", "symbol", "year", "close", "rec")


def key_by_year_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close records keyed by year, with the year repeated inside the value."""
    rows = key_by_year(spark, data_dir)
    record = F.struct("line_id", "symbol", "close", "rec")
    return rows.select("year", F.struct(F.col("year"), record.alias("record")).alias("value"))


def parse_keyed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars keyed by their Date column, with High, Low and Close as numbers."""
    return parsed_by_date(spark, data_dir).select("line_id", "symbol", "trade_date", "high", "low", "close", "rec")


def parse_keyed_by_year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars keyed by the first four characters of their Date text."""
    return parsed_by_date(spark, data_dir).select(
        "line_id", "symbol", "year_key", "date_text", "high", "low", "close"
    )


def drop_null_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-keyed bars with a date and a non-empty record."""
    return bar_rows(spark, data_dir).select("line_id", "symbol", "trade_date", "high", "low", "close", "rec")


def project_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-keyed bars without their date key."""
    return parsed_by_date(spark, data_dir).select("line_id", "symbol", "high", "low", "close", "rec")


def daily_swing_of_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low of every date-keyed row."""
    return parsed_by_date(spark, data_dir).select("line_id", "swing")


def price_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half the sum of High and Low of every date-keyed row."""
    return parsed_by_date(spark, data_dir).select("line_id", midpoint(F.col("high"), F.col("low")).alias("mid"))


def swing_at_least(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Bars whose swing reaches ``threshold``; all bars when it is None."""
    kept = swings.swing_at_least(bar_rows(spark, data_dir), threshold)
    return kept.select("line_id", "symbol", "trade_date", "high", "low", "swing")


# -- yearly figures ------------------------------------------------------------------


def yearly_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per symbol and calendar year."""
    return yearly.yearly_avg_close(close_rows(spark, data_dir))


def yearly_endpoint_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and year: the first row and the first-and-last close midpoint."""
    return yearly.yearly_endpoint_close(close_rows(spark, data_dir))


def yearly_endpoint_close_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly endpoint close over year-nested records, in nested form."""
    nested = key_by_year_nested(spark, data_dir)
    flat = nested.select("year", F.col("value.record.symbol").alias("symbol"),
                         F.col("value.record.line_id").alias("line_id"),
                         F.col("value.record.close").alias("close"))
    result = yearly.yearly_endpoint_close(flat)
    record = F.struct("symbol", "n", "first_line_id", "first_close", "endpoint_close")
    return result.select("year", F.struct(F.col("year"), record.alias("record")).alias("value"))


def yearly_endpoint_close_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint close per symbol and year prefix of the Date text."""
    rows = parsed_by_date(spark, data_dir).filter(F.col("year_key").isNotNull())
    return yearly.yearly_endpoint_close(rows.withColumnRenamed("year_key", "year"))


# -- swings -------------------------------------------------------------------------------


def max_swing_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and date, the bar with the widest range."""
    return swings.max_swing_per_date(bar_rows(spark, data_dir)).select(
        "symbol", "trade_date", "line_id", "high", "low", "close", "swing", "n_bars"
    )


def max_swing_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and year prefix, the widest day."""
    return swings.max_swing_per_year(parsed_by_date(spark, data_dir))


def max_swing_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, its widest day over the whole history."""
    return swings.max_swing_overall(bar_rows(spark, data_dir)).select(
        "symbol", "trade_date", "line_id", "high", "low", "close", "swing"
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows parsed, bars kept and distinct bar dates."""
    return swings.record_counts(parsed_by_date(spark, data_dir))


def swing_spike_days(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Per symbol and year, the distinct days whose widest swing reaches ``threshold``."""
    per_date = swings.max_swing_per_date(bar_rows(spark, data_dir))
    return swings.spike_days(per_date, threshold)


def approx_distinct_dates_by_symbol(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact bar count and an estimate of its distinct dates.

    HyperLogLog++ with relative standard deviation ``rsd``; repeated lines
    hash to the same register and do not inflate the estimate.
    """
    return bar_rows(spark, data_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("exact_bars"),
        F.approx_count_distinct("trade_date", rsd).alias("approx_dates"),
    )


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-dates whose bars hold two or more distinct closes."""
    b = bar_rows(spark, data_dir)
    good = is_number(F.col("close"))
    # -0.0 and 0.0 are one close
    close = F.when(good, F.col("close") + F.lit(0.0))
    agg = b.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct(close).alias("n_closes"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
        F.max(F.when(good, F.col("line_id"))).alias("latest_line_id"),
    )
    return agg.filter(F.col("n_closes") >= 2)


def rolled_over_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose first field differs from its date written YYYY-MM-DD."""
    rows = validate.passed(checked(spark, data_dir))
    differs = rows.filter(F.col("first_field") != iso_date(F.col("trade_date")))
    year = calendar_year(F.col("trade_date"))
    prefix = year_prefix(F.col("first_field"))
    return differs.select(
        "line_id", "symbol", "first_field", "trade_date",
        year.alias("year"), prefix.alias("prefix"), (year != prefix).alias("year_differs"),
    )


# -- ordered listings ---------------------------------------------------------------------------


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's bars in date order, with their 1-based position."""
    b = bar_rows(spark, data_dir).select("symbol", "line_id", "trade_date")
    ranked = ranking.positions(b, ["symbol"], ["trade_date", "line_id"])
    return ranked.select("symbol", "pos", "line_id", "trade_date")


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's yearly endpoint closes in year order, years compared as text."""
    yearly_rows = yearly_endpoint_close_by_prefix(spark, data_dir).select("symbol", "year", "endpoint_close")
    # a symbol has one row per distinct year text, so its group stays small
    ranked = ranking.positions_in_small_groups(yearly_rows, ["symbol"], ["year"])
    return ranked.select("symbol", "pos", "year", "endpoint_close")

