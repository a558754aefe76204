"""Small landed tables built inside tests."""

from __future__ import annotations

import datetime as dt

PRICE_LINES_SCHEMA = "line_id bigint, file_id bigint, symbol string, line_no int, line_text string"
PRICE_FILES_SCHEMA = (
    "file_id bigint, file_path string, symbol string, feed string, landed_at timestamp_ntz, declared_lines int"
)
PROFILES_SCHEMA = "rec_id bigint, symbol string, attrs map<string,string>, loaded_at timestamp_ntz"
UPDATES_SCHEMA = "upd_id bigint, symbol string, attrs map<string,string>, updated_at timestamp_ntz, source string"


def price_file_rows(files: dict[int, tuple[str, list[str]]], first_line_id: int = 1000) -> list[tuple]:
    """price_lines rows for {file_id: (symbol, [line text, ...])}, line ids in landing order."""
    rows, line_id = [], first_line_id
    for file_id, (symbol, texts) in files.items():
        for no, text in enumerate(texts):
            rows.append((line_id, file_id, symbol, no, text))
            line_id += 1
    return rows


def write_landed(spark, folder: str, files: dict[int, tuple[str, list[str]]], landed: dict[int, dt.datetime] | None = None) -> None:
    """Write price_lines and price_files tables for the given files under ``folder``."""
    spark.createDataFrame(price_file_rows(files), PRICE_LINES_SCHEMA).write.parquet(f"{folder}/price_lines.parquet")
    base = dt.datetime(2024, 1, 1)
    manifest = [
        (fid, f"landing/eodfeed/{sym}/{fid}.csv", sym, "eodfeed",
         (landed or {}).get(fid, base + dt.timedelta(days=fid)), len(texts))
        for fid, (sym, texts) in files.items()
    ]
    spark.createDataFrame(manifest, PRICE_FILES_SCHEMA).write.parquet(f"{folder}/price_files.parquet")


def write_records(spark, folder: str, profiles: list[tuple], updates: list[tuple]) -> None:
    """Write symbol_profiles and profile_updates tables under ``folder``."""
    spark.createDataFrame(profiles, PROFILES_SCHEMA).write.parquet(f"{folder}/symbol_profiles.parquet")
    spark.createDataFrame(updates, UPDATES_SCHEMA).write.parquet(f"{folder}/profile_updates.parquet")


# Seven made-up daily bars, newest first, as a price file lists them.  Prices are exact
# in binary, so ties are real ties.
SEVEN_BARS = [
    "Date,Open,High,Low,Close,Volume",
    "2016-01-04,30.0,31.0,29.5,30.5,700",
    "2015-06-03,20.0,24.0,19.0,20.0,100",
    "2015-06-02,21.0,23.0,21.0,22.0,200",
    "2015-06-02,21.0,25.0,21.0,24.0,250",
    "2015-06-01,29.0,33.0,28.0,30.0,300",
    "2014-12-31,10.0,11.0,9.0,10.0,400",
    "2014-12-30,12.0,14.5,11.5,14.0,500",
]
