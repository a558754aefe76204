"""Reading folders of landed files and writing text outputs."""

import os

import pytest

from barworks.sources import text_files


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_lines_keep_marks_returns_and_blanks(spark, scratch):
    root = os.path.join(scratch, "landing")
    # made-up files: a byte-order mark, carriage returns, blank lines, no final feed
    write(f"{root}/feed/ABC/a.csv", b"\xef\xbb\xbfDate,Close\r\n2015-01-02,1\r\n\r\n")
    write(f"{root}/feed/ABC/b.csv", b"x\n\ny")
    write(f"{root}/feed/XY Z+1/c.csv", b"only\n")
    rows = sorted(tuple(r) for r in text_files.read_lines(spark, root).collect())
    assert rows == [
        ("feed/ABC/a.csv", 0, "﻿Date,Close\r"),
        ("feed/ABC/a.csv", 1, "2015-01-02,1\r"),
        ("feed/ABC/a.csv", 2, "\r"),
        ("feed/ABC/b.csv", 0, "x"),
        ("feed/ABC/b.csv", 1, ""),
        ("feed/ABC/b.csv", 2, "y"),
        ("feed/XY Z+1/c.csv", 0, "only"),
    ]


def test_text_output_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a",)], "v string")
    out = os.path.join(scratch, "out")
    text_files.write_text(df, out)
    with pytest.raises(Exception):
        text_files.write_text(df, out)
