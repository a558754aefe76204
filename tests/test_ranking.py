"""Sliced scans agree with a plain window, also when one group spans many slices."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from barworks.operators import ranking


def rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        event = rnd.random() < 0.3
        value = (None if rnd.random() < 0.2 else str(rnd.randint(0, 99))) if event else None
        out.append((group, rnd.randint(0, 400), i, event, value))
    return out


def test_positions_match_row_number(spark):
    df = spark.createDataFrame(rows(), "g string, k int, id int, e boolean, v string")
    got = ranking.positions(df, ["g"], ["k", "id"], slices=9).select("id", "pos")
    w = Window.partitionBy("g").orderBy("k", "id")
    expected = df.select("id", F.row_number().over(w).cast("bigint").alias("pos"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_last_known_matches_a_window(spark):
    df = spark.createDataFrame(rows(), "g string, k int, id int, e boolean, v string")
    got = ranking.last_known(df, ["g"], ["k", "id"], "v", "e", slices=9).select("id", "known")
    w = Window.partitionBy("g").orderBy("k", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.when(F.col("e"), F.struct(F.col("v").alias("v")))
    expected = df.select("id", F.last(event, ignorenulls=True).over(w).alias("known"))
    assert sorted(got.collect()) == sorted(expected.collect())
