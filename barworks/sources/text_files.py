"""Text folders: read landed CSV files as numbered lines, write text reports.

A landed file is read whole, as one row, and split at line feeds with
``posexplode``, which numbers the lines in file order without any shuffle.
Reading whole files keeps what a line reader would drop or change: a
byte-order mark at the start of the first line and a carriage return before
each line feed.  A landed price file is small (one symbol's daily bars), so a
file fits one task; it is also the unit of loading, never half read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: file_path, line_no, line_text.

    ``file_path`` is relative to ``root``.  Lines end at a line feed only, so
    a carriage return before it stays in ``line_text``; a byte-order mark
    stays at the start of the first line; a blank line is a row with empty
    text; the final line feed adds no row.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("_path")
    )
    return split_files(files, root)


def split_files(files: DataFrame, root: str) -> DataFrame:
    """One row per line of each whole file in ``files`` (content, _path)."""
    return files.select(
        relative_path(F.col("_path"), root).alias("file_path"),
        F.posexplode(split_lines(F.col("content"))).alias("line_no", "line_text"),
    )


def split_lines(content: Column) -> Column:
    """The lines of a whole file, as an array."""
    parts = F.split(content, "\n", -1)
    ends_with_feed = (content == "") | content.endswith("\n")
    return F.when(ends_with_feed, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_number(path: Column) -> Column:
    """The number that a file is named for; null when its name is no number."""
    return F.regexp_extract(path, r"/(\d+)\.[^/.]*$", 1).try_cast("bigint")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a folder of price files, with the columns of the landed table.

    A file lies in a folder named for its symbol and is itself named for its
    number, ``file_id``.  ``line_id`` is made from that number and the position, so it
    rises through the files in order.
    """
    lines = read_lines(spark, root)
    path = F.concat(F.lit("/"), F.col("file_path"))
    number = file_number(path)
    return lines.select(
        (number.cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)") + F.col("line_no")).alias("line_id"),
        number.alias("file_id"),
        F.regexp_extract(path, r"([^/]*)/[^/]*$", 1).alias("symbol"),
        "line_no",
        "line_text",
        "file_path",
    )


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(uri: Column, root: str) -> Column:
    """The path of a file URI relative to the folder ``root``.

    Spark reports file paths as URL-encoded URIs; the scheme and authority
    are dropped from both sides and ``+`` is kept literal while decoding.
    """
    root_path = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, _SCHEME, "")
    return F.when(path.startswith(root_path), F.substring(path, len(root_path) + 1, 1 << 30))


def write_text(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a single string column as text files into a new folder.

    Fails when ``path`` already exists, so a run never mixes with an earlier
    one.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
