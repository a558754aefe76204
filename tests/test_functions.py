"""Column functions on small made-up values."""

import math

import pytest
from pyspark.sql import functions as F

from barworks.functions import maps
from barworks.functions.csv import split_csv
from barworks.functions.dates import parse_date_lenient
from barworks.functions.numbers import exact_mean, to_double
from barworks.functions.text import shortest_double


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_to_double_accepts_numbers_only(spark):
    # made-up price texts, some deliberately spoiled
    values = [" 27.83 ", "NaN", "-Infinity", "1e5", "n/a", "", "null", "-", "12,5", "1d", "inf", "0x10", None]
    got = [r[0] for r in one_col(spark, values).select(to_double(F.col("x"))).collect()]
    assert got[0] == 27.83 and math.isnan(got[1]) and got[2] == -math.inf and got[3] == 1e5
    assert got[4:] == [None] * 9


def test_split_rules(spark):
    # made-up CSV lines, one with an unclosed quote
    values = ['a,"b,c",d', '"x""y"', "a,,", "", "﻿Date,Close\r", 'a,"b']
    got = [r[0] for r in one_col(spark, values).select(split_csv(F.col("x"))).collect()]
    assert got == [["a", "b,c", "d"], ['x"y'], ["a", "", ""], [""], ["﻿Date", "Close\r"], None]


@pytest.mark.parametrize("text,expected", [
    ("2015-07-01", "2015-07-01"), ("2015-7-1", "2015-07-01"), ("2015-02-30", "2015-03-02"),
    ("2014-13-01", "2015-01-01"), ("2015-06-00", "2015-05-31"), ("2015-07-01T00:00:00Z", "2015-07-01"),
    ("2015-07-011", None), (" 2015-07-01", None), ("07/01/2015", None), ("+2015-07-01", None),
    ("﻿2015-07-01", None), ("15-1-1", "0015-01-01"), ("", None),
])
def test_lenient_dates(spark, text, expected):
    (row,) = one_col(spark, [text]).select(F.date_format(parse_date_lenient(F.col("x")), "yyyy-MM-dd")).collect()
    assert row[0] == expected


def test_exact_mean(spark):
    groups = [
        ("a", 20.0), ("a", 22.0), ("a", 24.0), ("a", 30.0),
        ("b", 0.1), ("b", 0.2),
        ("c", None),
        ("d", 1.0), ("d", float("nan")),
        ("e", float("inf")), ("e", 5.0),
        ("f", float("inf")), ("f", float("-inf")),
    ]
    df = spark.createDataFrame(groups, "k string, x double").repartition(5)
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_mean(F.col("x"))).collect()}
    assert got["a"] == 24.0 and got["b"] == 0.15 and got["c"] is None
    assert math.isnan(got["d"]) and got["e"] == math.inf and math.isnan(got["f"])


def test_exact_mean_keeps_values_too_wide_for_the_decimal(spark):
    # 1e30 has more integer digits than a decimal holds
    df = spark.createDataFrame([("g", 1e30), ("g", 1.0), ("h", 1.5), ("h", 2.5)], "k string, x double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_mean(F.col("x"))).collect()}
    assert got["g"] == pytest.approx(5e29) and got["h"] == 2.0


def test_exact_mean_of_tiny_and_of_very_wide_values(spark):
    tiny = spark.createDataFrame([(1e-13,), (3e-13,)], "x double")
    assert tiny.agg(exact_mean(F.col("x"))).first()[0] == 2e-13
    # one value too wide for a decimal leaves the sum of the others exact
    mixed = spark.createDataFrame([(1e16,)] + [(i / 10,) for i in range(1000)], "x double")
    means = {mixed.repartition(n).agg(exact_mean(F.col("x"))).first()[0] for n in (1, 3, 8)}
    assert means == {(1e16 + 49950.0) / 1001}


def test_exact_mean_over_a_trailing_window(spark):
    from pyspark.sql import Window

    rows = [("a", i, float(v)) for i, v in enumerate([0.1, 0.2, 0.3, float("nan"), 0.4, 0.5, 0.6])]
    w = Window.partitionBy("k").orderBy("i").rowsBetween(-2, Window.currentRow)
    df = spark.createDataFrame(rows, "k string, i int, x double")
    got = [r[0] for r in df.select(exact_mean(F.col("x"), w).alias("m"), "i").orderBy("i").collect()]
    # the exact sum becomes the nearest double, then is divided once
    assert got[:3] == [0.1, 0.3 / 2, 0.6 / 3]
    assert all(math.isnan(v) for v in got[3:6]) and got[6] == 0.5


def test_mean_does_not_depend_on_partitioning(spark):
    values = [(i % 7, (i * 37 % 1000) / 100.0) for i in range(2000)]
    df = spark.createDataFrame(values, "k int, x double")
    results = {
        n: sorted(df.repartition(n).groupBy("k").agg(exact_mean(F.col("x")).alias("m")).collect())
        for n in (1, 3, 11)
    }
    assert results[1] == results[3] == results[11]


def test_merge_right_wins(spark):
    df = spark.createDataFrame([({"a": "1", "b": "1"}, {"a": "2"}), ({"a": "1", "b": "1"}, {"a": None}),
                                ({"a": "1"}, None)], "l map<string,string>, r map<string,string>")
    got = [r[0] for r in df.select(maps.merge_right_wins(F.col("l"), F.col("r"))).collect()]
    assert got == [{"a": "2", "b": "1"}, {"a": None, "b": "1"}, {"a": "1"}]


def test_csv_keeps_text_after_a_closing_quote_and_takes_long_fields(spark):
    from barworks.functions.csv import split_csv

    long = "x" * 100_000
    lines = ['a,"14656"\r', '"b""c"d,e', f'"{long}",1', '"' + '""' * 50_000 + '",2', 'x"y,"z']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = [r[0] for r in df.select(split_csv(F.col("t")), "i").orderBy("i").collect()]
    assert got == [["a", "14656\r"], ['b"cd', "e"], [long, "1"], ['"' * 50_000, "2"], ['x"y', '"z']]


def test_a_number_with_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("20.5\n",), ("20.5",)], "t string")
    assert sorted(str(r[0]) for r in df.select(to_double(F.col("t"))).collect()) == ["20.5", "None"]


def test_doubles_are_written_without_exponent(spark):
    cases = {
        25.0: "25.0", 0.1: "0.1", 314310759.25: "314310759.25", 1e7: "10000000.0", -1.25e10: "-12500000000.0", 1.2345678e4: "12345.678",
        1.5e-5: "0.000015", 1e-4: "0.0001", 1.7976931348623157e308: "17976931348623157" + "0" * 292 + ".0", 123456789012345680.0: "123456789012345680.0",
        0.0: "0.0", 5e-324: None, math.inf: "Infinity",
    }
    got = [r[0] for r in one_col(spark, list(cases), "double").select(shortest_double(F.col("x"))).collect()]
    for (x, expected), text in zip(cases.items(), got):
        assert float(text) == x and "E" not in text and text == (expected or text)
    assert [r[0] for r in one_col(spark, [math.nan, None], "double").select(shortest_double(F.col("x"))).collect()] == ["NaN", None]
