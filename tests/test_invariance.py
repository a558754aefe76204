"""Order-dependent reports do not change with the number of partitions."""

import random

import pytest
from pyspark.sql import functions as F

from barworks.operators import records, swings, yearly
from tests.compare import spark_rows

N = 4000


@pytest.fixture(scope="module")
def bars(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(N):
        sym = "HOT" if rnd.random() < 0.4 else f"S{rnd.randint(0, 9)}"
        low = rnd.choice([10.0, 10.5, 11.0])
        high = low + rnd.choice([0.5, 1.0, 1.5, float("nan")]) if rnd.random() > 0.02 else None
        close = rnd.choice([10.25, 10.75, None, float("nan")])
        day = f"20{rnd.randint(10, 14)}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}"
        rows.append((i, sym, day, high, low, close))
    df = spark.createDataFrame(rows, "line_id long, symbol string, d string, high double, low double, close double")
    return df.select(
        "line_id", "symbol", F.to_date("d").alias("trade_date"), F.substring("d", 1, 4).alias("year"),
        F.substring("d", 1, 4).alias("year_key"), F.col("d").alias("date_text"), "high", "low", "close",
        (F.col("high") - F.col("low")).alias("swing"),
    )


def shuffled(df, n, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(n, "_r").drop("_r")


@pytest.mark.parametrize("op", [
    lambda df: yearly.yearly_endpoint_close(df),
    lambda df: yearly.yearly_avg_close(df),
    lambda df: swings.max_swing_per_date(df),
    lambda df: swings.max_swing_per_year(df),
    lambda df: swings.max_swing_overall(df),
], ids=["endpoint", "mean", "per_date", "per_year", "overall"])
def test_same_result_for_any_partitioning(spark, bars, op):
    results = [spark_rows(op(shuffled(bars, n, n))) for n in (1, 4, 13)]
    assert results[0] == results[1] == results[2]


def fold(pairs):
    """(n_pairs, left, right) of sorted (..., left, right) pairs, one after another."""
    *_, left, right = pairs[0]
    for *_, next_left, next_right in pairs[1:]:
        left, right = left | right, next_left | next_right
    return len(pairs), left, right


@pytest.mark.parametrize("last", [(1, 1), (1, 2), (2, 1), (3, 4), None])
def test_folds_equal_a_fold_of_all_pairs(spark, last):
    rnd = random.Random(5)

    def side(name, counts, first):
        rows = [(s, {f"f{rnd.randint(0, 4)}": rnd.choice([None, f"{name}{i}"]) for _ in range(rnd.randint(0, 3))})
                for s, n in counts.items() for i in range(n)]
        rnd.shuffle(rows)
        return [(first + i, *row) for i, row in enumerate(rows)]

    # the last symbol decides how the fold over all symbols ends; None leaves a single pair
    n_left = {"A": 1, "B": 1, "C": 4, "D": 3, "E": 2, "Z": last[0], "a left one": 2} if last else {"A": 1}
    n_right = {"A": 1, "B": 5, "C": 1, "D": 6, "E": 2, "Z": last[1], "a right one": 2} if last else {"A": 1}
    left, right = side("rec_id", n_left, 0), side("upd_id", n_right, 100)
    pairs = sorted(((s, i, j, a, b) for i, s, a in left for j, t, b in right if s == t), key=lambda p: p[:3])

    folded = records.fold_all_pairs(
        shuffled(spark.createDataFrame(left, "rec_id long, symbol string, attrs map<string,string>"), 5, 1),
        shuffled(spark.createDataFrame(right, "upd_id long, symbol string, attrs map<string,string>"), 3, 2),
    )
    got = {r["symbol"]: (r["n_pairs"], r["left"], r["right"]) for r in folded.collect()}
    assert got == {s: fold([p for p in pairs if p[0] == s]) for s in {p[0] for p in pairs}}
    (row,) = records.fold_symbols(folded).collect()
    assert (row["n_pairs"], row["left"], row["right"]) == fold(pairs)
