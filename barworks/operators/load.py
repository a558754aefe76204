"""Loading bars: typed rows or quarantine for each line, and the current-bar merge.

A line is loaded when it passes the four line checks and its High, Low and
Close read as numbers; every other line is quarantined with its reason.  The
current-bar merge keeps one bar per symbol and date, the latest landed.  The
price history does the same over two sources, landed files and quote messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.numbers import to_double
from barworks.operators import validate

INGEST_COLUMNS = [
    "line_id", "file_id", "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "landed_at",
]


def judged_bars(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each raw line with its typed values, and why it is not loaded (``reason``, else null).

    A line is loaded when it passes validation and its High, Low and Close
    read as numbers (NaN counts); other valid lines have reason 'number'.
    Only lines that are not loaded keep their text.  ``headers`` is as for
    ``validate.checked_lines``.
    """
    checked = validate.checked_lines(lines, headers)
    typed = checked.select(
        "line_id", "file_id", "symbol", "line_no", "line_text", "reason", "trade_date",
        *[
            to_double(validate.field(f"{name}_pos")).alias(name)
            for name in ("open", "high", "low", "close", "adj_close")
        ],
        validate.field("volume_pos").alias("volume"),
    )
    numbers_ok = F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    reason = F.coalesce(F.col("reason"), F.when(~numbers_ok, F.lit("number")))
    return typed.withColumn("reason", reason).withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def loaded(judged: DataFrame, files: DataFrame) -> DataFrame:
    """The loaded lines of ``judged_bars``, stamped with their file's landing time."""
    stamp = files.select("file_id", "landed_at")
    return judged.filter(F.col("reason").isNull()).join(stamp, "file_id", "left").select(*INGEST_COLUMNS)


def quarantined(judged: DataFrame) -> DataFrame:
    """The lines of ``judged_bars`` that are not loaded, with their reason."""
    return judged.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_id", "symbol", "line_no", "line_text", "reason"
    )


BAR_VALUES = ["line_id", "file_id", "open", "high", "low", "close", "adj_close", "volume", "landed_at"]


def merge_bars(current: DataFrame | None, incoming: DataFrame, kept: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Merge loaded rows into the current-bar table.

    Per (symbol, trade_date) the row with the latest landed_at wins, ties to
    the largest line_id; ``n_versions`` adds up every row ever loaded for the
    key.  Merging is associative, so any split of the input into batches in
    landing order gives the same table as one load.  The result carries
    ``year``, the trade date's year, by which the table is partitioned.  A report that
    merges everything at once may name the values to be ``kept``; the others are not shuffled.
    """
    keys, n_versions = ["symbol", "trade_date"], F.count(F.lit(1))
    rows = incoming
    if current is not None:
        # one shuffle for both sides
        rows = incoming.select(*keys, *kept, F.lit(1).cast("bigint").alias("n_versions"))
        rows, n_versions = current.select(*rows.columns).unionByName(rows), F.sum("n_versions")
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*kept), F.struct("landed_at", "line_id")).alias("_bar"), n_versions.alias("n_versions")
    )
    return latest.select(*keys, *[F.col(f"_bar.{c}").alias(c) for c in kept], "n_versions", F.year("trade_date").alias("year"))


def file_prices(bars: DataFrame) -> DataFrame:
    """Loaded file rows as `merge_prices` takes them."""
    turn = F.struct(F.lit(1).alias("file"), F.col("line_id").alias("major"), F.lit(0).cast("bigint").alias("minor"))
    return bars.select(
        "symbol", "trade_date", "high", "low", "close", "volume", F.col("landed_at").alias("received_at"),
        F.lit("file").alias("source"), turn.alias("turn"),
        F.lit(1).cast("bigint").alias("n_file"), F.lit(0).cast("bigint").alias("n_quote"),
    )


def quote_prices(messages: DataFrame) -> DataFrame:
    """Accepted messages that name a symbol, as `merge_prices` takes them."""
    turn = F.struct(F.lit(0).alias("file"), F.col("topic_part").cast("bigint").alias("major"), F.col("msg_offset").alias("minor"))
    return messages.filter(F.col("symbol").isNotNull()).select(
        "symbol", "trade_date", "high", "low", "close", "volume", F.col("arrived_at").alias("received_at"),
        F.lit("quote").alias("source"), turn.alias("turn"),
        F.lit(0).cast("bigint").alias("n_file"), F.lit(1).cast("bigint").alias("n_quote"),
    )


PRICE_VALUES = ["high", "low", "close", "volume", "received_at", "source", "turn"]


def merge_prices(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge rows of either source into the price history.

    Per (symbol, trade_date) the row received last wins.  ``turn`` orders rows
    received at the same time: messages by partition and offset, then file rows
    by line id.  n_file and n_quote count every row merged so far.  The
    order in which rows are merged changes nothing, so a message that is
    processed late never replaces a row received after it.
    """
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    latest = rows.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct(*PRICE_VALUES), F.struct("received_at", "turn")).alias("_row"),
        F.sum("n_file").alias("n_file"), F.sum("n_quote").alias("n_quote"),
    )
    return latest.select(
        "symbol", "trade_date", *[F.col(f"_row.{c}").alias(c) for c in PRICE_VALUES], "n_file", "n_quote",
        F.year("trade_date").alias("year"),
    )


def merge_file_prices(current: DataFrame | None, bars: DataFrame) -> DataFrame:
    """Merge loaded file rows into the price history."""
    return merge_prices(current, file_prices(bars))
