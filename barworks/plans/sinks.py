"""Text outputs: bars as ``{name=value, ...}`` lines and yearly results as pairs.

Each writer renders its lines with column expressions, writes them as text
files into a folder that must not exist yet, and returns rows read back from
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.dates import iso_date
from barworks.functions.text import shortest_double
from barworks.operators import yearly
from barworks.plans import prices
from barworks.session import new_folder
from barworks.sources import text_files


def render_record(entries: F.Column, date_value: F.Column | None = None) -> F.Column:
    """``name=value`` pairs joined by ', ', in entry order.

    With ``date_value``, the entry named 'Date' shows that value instead of
    its text.
    """

    def one(e):
        value = e["value"]
        if date_value is not None:
            value = F.when(e["key"] == "Date", date_value).otherwise(value)
        return F.concat(e["key"], F.lit("="), F.coalesce(value, F.lit("null")))

    return F.array_join(F.transform(entries, one), ", ")


def records_text(bars: DataFrame) -> DataFrame:
    """line_id and line_out, one '{...}' line per bar in header order."""
    body = render_record(F.map_entries(F.col("rec")), iso_date(F.col("trade_date")))
    return bars.select("line_id", F.concat(F.lit("{"), body, F.lit("}")).alias("line_out"))


def pairs_text(rows: DataFrame, nested: bool = False) -> DataFrame:
    """symbol, year and line_out '(year,{record})' or '(year,(year,{record}))'.

    ``rows`` carry first_entries (the first record's entries) and
    endpoint_close; the endpoint is appended as 'Avg Close' when present.
    """
    body = render_record(F.col("first_entries"))
    avg = F.when(
        F.col("endpoint_close").isNotNull(),
        F.concat(F.lit(", Avg Close="), shortest_double(F.col("endpoint_close"))),
    ).otherwise(F.lit(""))
    record = F.concat(F.lit("{"), body, avg, F.lit("}"))
    year = F.col("year")
    inner = F.concat(F.lit("("), year, F.lit(","), record, F.lit(")")) if nested else record
    line = F.concat(F.lit("("), year, F.lit(","), inner, F.lit(")"))
    return rows.select("symbol", "year", line.alias("line_out"))


def write_records_text(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every bar as a text line of name=value pairs, and read the lines back."""
    out = output_dir or new_folder(spark, "records_text")
    lines = records_text(prices.bar_rows(spark, data_dir))
    text_files.write_text(lines.select("line_out"), out)
    # values may hold carriage returns, so lines end at line feeds only
    return spark.read.schema("line_out string").text(out, lineSep="\n")


def yearly_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly endpoint close per symbol with the entries of each year's first record."""
    rows = prices.close_rows(spark, data_dir)
    agg = rows.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("n"),
        *yearly.endpoint_aggs(),
        F.min_by(F.map_entries(F.col("rec")), F.col("line_id")).alias("first_entries"),
    )
    return agg.select(
        "symbol",
        "year",
        "first_entries",
        yearly.endpoint_close(F.col("n"), F.col("first_close"), F.col("last_close")).alias("endpoint_close"),
    )


def write_pairs_text(
    spark: SparkSession, data_dir: str, nested: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Write yearly results as '(key,{record})' lines into one folder per symbol."""
    out = output_dir or new_folder(spark, "pairs_text")
    lines = pairs_text(yearly_first_records(spark, data_dir), nested)
    # one task per symbol writes its folder; a symbol has one row per year
    by_symbol = lines.select("line_out", "symbol").repartition("symbol")
    text_files.write_text(by_symbol, out, partition_by=["symbol"])
    # values may hold carriage returns, so lines end at line feeds only
    back = spark.read.schema("line_out string, symbol string").text(out, lineSep="\n")
    year = F.regexp_extract(F.col("line_out"), r"^\(([^,]*),", 1)
    return back.select("symbol", year.alias("year"), "line_out")
