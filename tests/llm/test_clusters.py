"""Clusters of vectors against plain arithmetic."""

import hashlib
import math

import numpy as np

from barworks.llm import clusters


def plain_clusters(table: list[tuple], k: int, rounds: int, width: int) -> tuple[dict, list]:
    """(cluster, squared distance) of each id, and the centroids, by comparing everything."""
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in table
            if v is not None and len(v) == width and all(c is not None and math.isfinite(c) for c in v)]
    named = [row for row in kept if row[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in set(own):
            members = [v for (_, v), o in zip(kept, own) if o == n]
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


def test_query_equals_plain_arithmetic(spark, scratch):
    draw = np.random.default_rng(3)
    table = [(i, draw.normal(size=64).astype(np.float32).tolist()) for i in range(150)]
    table += [(200 + i, table[7][1]) for i in range(30)]  # copies tie
    table += [(300, None), (301, [1.0] * 63), (302, [None] + [1.0] * 63), (303, [float("nan")] * 64), (304, [float("inf")] * 64), (305, [])]
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    placed, centroids = plain_clusters(table, 40, 5, 64)
    inertia = [sum(d for c, d in placed.values() if c == n) for n in range(40)]
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = {tuple(r) for r in clusters.vector_clusters(spark, scratch).collect()}
    assert got == {(i, c, d, inertia[c], sum(inertia), prints[c]) for i, (c, d) in placed.items()}


def test_the_walk_ends_early_and_finds_the_first_of_equal_centroids():
    draw = np.random.default_rng(4)
    values = draw.integers(-1000, 1000, size=(60, 3))
    values[50] = values[10]
    x = np.concatenate((values, values[draw.integers(0, 60, 500)] + draw.integers(-5, 6, size=(500, 3))))
    number, distance, compared = clusters.Centroids(values).nearest(x)
    every = ((x[:, None] - values) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert number[50] == 10
    assert compared < 0.25 * every.size  # well-separated groups: most centroids are never compared


def test_odd_vectors_and_other_columns(spark):
    rows = [(1, [0.5, 0.5], "a", "x"), (1, [0.5, 0.5], "a", "x"), (None, [1e300, -1e300], "b", "y"), (2, None, "c", "z"), (3, [1.0], "d", "z")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, walked string, Distance string")
    values = clusters.fit_centroids(vectors, k=5, rounds=2, width=2)
    placed = clusters.assign(vectors, values)
    assert placed.columns == ["vec_id", "vector", "walked", "cluster", "distance"]
    assert sorted((r["walked"], r["vec_id"]) for r in placed.collect()) == [("a", 1), ("a", 1), ("b", None)]
    none = clusters.fit_centroids(vectors.limit(0), k=5, width=2)
    assert none.shape == (0, 2) and clusters.assign(vectors, none).count() == 0
