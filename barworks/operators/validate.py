"""Line validation: split raw lines, find each file's header, run the checks.

The raw input is one row per line of a landed CSV file (``line_id``,
``file_id``, ``symbol``, ``line_no``, ``line_text``).  A file's header is its
line 0.  Every line is judged against its own file's header by four checks,
in this order:

1. ``quote``  - the line holds an even number of double quotes;
2. ``header`` - the line is not a copy of its file's header;
3. ``arity``  - the line is not blank and has as many fields as the header;
4. ``date``   - the first field reads as a lenient date.

All of it is built from column expressions, so a line is split once and the
checks run inside generated code.  The only shuffle is the join of lines to
their file's header; the header side holds one short row per file, so the
adaptive planner turns the join into a broadcast while it is small and keeps a
sort-merge join once it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.csv import has_unclosed_quote, split_csv
from barworks.functions.dates import date_from_parts, lenient_date_parts
from barworks.functions.maps import kept_positions, last_position, zip_to_map

# Column names the typed loaders look up, exactly as written in a header.
DATE, OPEN, HIGH, LOW, CLOSE, ADJ_CLOSE, VOLUME = (
    "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume",
)

# Rejection reasons, in the order the checks run.
REASONS = ("quote", "header", "arity", "date")


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Wrapping the value in a one-element ``explode`` keeps the optimizer from
    copying an expensive expression into every filter that reads it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def line_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line), ``first_field`` and ``trade_date``.

    ``trade_date`` is the lenient date of the first field, whatever the
    header calls that column.  This step needs no header.
    """
    out = _once(lines, split_csv(F.col("line_text")), "fields")
    out = out.withColumn("first_field", F.get(F.col("fields"), 0))
    # the date pattern is matched once per line; the date arithmetic reads its parts
    out = _once(out, lenient_date_parts(F.col("first_field")), "_date_parts")
    return out.withColumn("trade_date", date_from_parts(F.col("_date_parts"))).drop("_date_parts")


def describe_header(header: Column) -> list[Column]:
    """Columns describing a header array: its length and where names sit."""
    return [
        F.when(header.isNotNull(), F.size(header)).cast("int").alias("n_columns"),
        last_position(header, DATE).alias("date_pos"),
        last_position(header, OPEN).alias("open_pos"),
        last_position(header, HIGH).alias("high_pos"),
        last_position(header, LOW).alias("low_pos"),
        last_position(header, CLOSE).alias("close_pos"),
        last_position(header, ADJ_CLOSE).alias("adj_close_pos"),
        last_position(header, VOLUME).alias("volume_pos"),
        kept_positions(header).alias("rec_pos"),
    ]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 0: its header and where names sit.

    ``header`` is null when line 0 holds an unclosed quote.  ``rec_names`` and
    ``rec_pos`` list the header names and positions a record keeps when a
    name repeats (the later position wins).
    """
    first = lines.filter(F.col("line_no") == 0).select(
        "file_id", split_csv(F.col("line_text")).alias("header")
    )
    described = first.select("file_id", "header", *describe_header(F.col("header")))
    return described.withColumn(
        "rec_names", F.transform(F.col("rec_pos"), lambda p: F.get(F.col("header"), p))
    )


def checked_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its fields, its file's header and the checks' outcome.

    Adds ``is_header`` (the line repeats its file's header), ``arity_ok``
    (not blank and as many fields as the header), ``reason`` (the first check
    failed, null when the line passes them all) and the header columns of
    ``file_headers``.  A file without a readable header fails every line:
    ``quote`` for a line with an unclosed quote itself, else ``arity``.
    """
    if headers is None:
        headers = file_headers(lines)
    # joined before they are split: should the join shuffle, each line's text travels once
    joined = line_fields(lines.join(headers, "file_id", "left"))
    fields, header = F.col("fields"), F.col("header")
    is_header = F.coalesce(header.isNotNull() & fields.isNotNull() & (fields == header), F.lit(False))
    arity_ok = F.coalesce(
        (F.col("line_text") != "") & (F.size(fields) == F.col("n_columns")), F.lit(False)
    )
    reason = (
        F.when(has_unclosed_quote(F.col("line_text")), F.lit("quote"))
        .when(is_header, F.lit("header"))
        .when(~arity_ok, F.lit("arity"))
        .when(F.col("trade_date").isNull(), F.lit("date"))
    )
    return joined.withColumn("is_header", is_header).withColumn("arity_ok", arity_ok).withColumn(
        "reason", reason
    )


def field(name_pos: str) -> Column:
    """The field of a checked line at the header position column ``name_pos``."""
    return F.get(F.col("fields"), F.col(name_pos))


def record() -> Column:
    """The line as a map from header names to field text (later name wins).

    Null unless the line has as many fields as its header.
    """
    fields = F.col("fields")
    same_length = F.size(fields) == F.col("n_columns")
    return F.when(same_length, zip_to_map(F.col("rec_names"), F.col("rec_pos"), fields))


def passed(checked: DataFrame) -> DataFrame:
    """Lines that pass all four checks."""
    return checked.filter(F.col("reason").isNull())


def rejected(checked: DataFrame) -> DataFrame:
    """Lines that fail a check, with the first check they fail as ``reason``."""
    return checked.filter(F.col("reason").isNotNull())


def typed_rows(checked: DataFrame) -> DataFrame:
    """Lines that are neither header copies nor of the wrong arity.

    This is the input of the date-keyed and year-prefix-keyed parsers.
    Unclosed quotes and blank lines fail the arity check, so they are out.
    """
    return checked.filter(~F.col("is_header") & F.col("arity_ok"))
