"""Readers for the landed tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the price-history service.
PRICE_FILES = "price_files"
PRICE_LINES = "price_lines"
QUOTE_MESSAGES = "quote_messages"
SYMBOL_PROFILES = "symbol_profiles"
PROFILE_UPDATES = "profile_updates"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters pushed to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of a landed CSV file."""
    return read_table(spark, data_dir, PRICE_LINES)


def price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed CSV file (the manifest)."""
    return read_table(spark, data_dir, PRICE_FILES)


def symbol_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed attribute records, one row per load."""
    return read_table(spark, data_dir, SYMBOL_PROFILES)


def profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed attribute changes."""
    return read_table(spark, data_dir, PROFILE_UPDATES)


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages of the quote topic, as a batch table."""
    return read_table(spark, data_dir, QUOTE_MESSAGES)
