"""One price history from two sources: loaded files and the quote topic.

Every micro-batch merges first the file loads that the history does not have yet, then
its messages.  What is merged is committed with the name of its load or
batch, so a batch that Spark replays after a stop is not merged again.  The stream is the
only writer of the table.  A merge rewrites the trade years that it touches; a
longer trigger interval rewrites them less often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barworks.operators import quotes
from barworks.operators.load import merge_file_prices, merge_prices, quote_prices
from barworks.plans import jobs
from barworks.sources import committed

EVERY_FIVE_MINUTES = {"processingTime": "5 minutes"}
COLUMNS = ["symbol", "trade_date", "high", "low", "close", "volume", "received_at", "source", "n_file", "n_quote"]


def merge_messages(messages: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge the accepted ``messages`` of one micro-batch, unless the table has that batch."""
    spark, name = messages.sparkSession, f"messages-{batch_id}"
    done = jobs.merged_loads(spark, table_dir)
    if done is None or done.filter(F.col("load_id") == name).isEmpty():
        messages = messages.persist()
        try:
            jobs.upsert(spark, quote_prices(messages), table_dir, name, merge_prices)
        finally:
            messages.unpersist()


def start_price_history(
    messages: DataFrame,
    files_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    header: str = quotes.DEFAULT_HEADER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the price history at ``table_dir`` current.

    ``files_dir`` is the table that `jobs.ingest` loads files into; loads that are
    there already are merged before the stream starts.  ``checkpoint_dir`` belongs to
    this table alone.
    """
    spark = messages.sparkSession
    jobs.merge_loads(spark, files_dir, table_dir, merge_file_prices)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.merge_loads(batch.sparkSession, files_dir, table_dir, merge_file_prices)
        merge_messages(batch, batch_id, table_dir)

    return (
        quotes.accepted(quotes.judge_messages(messages, header)).writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or EVERY_FIVE_MINUTES))
        .start()
    )


def read_price_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every symbol and date."""
    rows = committed.current_partitions(spark, table_dir, "year")
    if rows is None:
        raise FileNotFoundError(f"no prices under {table_dir}")
    return rows.select(*COLUMNS)
