"""Group vectors around centroids, finding each vector's nearest one by the threshold algorithm.

Every dimension has its own list of centroids, sorted by their value there.  From a
vector's value the lists are walked outward, nearest value first, and a centroid is
compared in full when it first turns up.  One that has turned up nowhere is at least
as far away as the frontiers of all lists together, so the walk ends once that
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barworks.llm.neighbours import complete
from barworks.llm.texts import free_names
from barworks.session import shared_dir
from barworks.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64  # components of a vector
STEPS = 256  # a component is counted in steps of 1/256
SEED = 2
SLICE_ROWS = 1024  # vectors that walk together
FAR = np.int64(1) << 60


class Centroids:
    """Centroids (one a row, whole numbers) and their order in every dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        order = values.argsort(axis=0, kind="stable")
        self.ranked = np.take_along_axis(values, order, 0)
        # one place more at either end, where a list is used up
        self.order = np.pad(order, ((1, 1), (0, 0)))

    def _gaps(self, x: np.ndarray, below: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the next centroid on either side is in every list."""
        last, dims = len(self.values) - 1, np.arange(x.shape[1])
        down = np.where(below >= 0, x - self.ranked[np.maximum(below, 0), dims], FAR)
        up = np.where(above <= last, self.ranked[np.minimum(above, last), dims] - x, FAR)
        return down, up

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid of each row, ties to the first, its squared distance, and the number of comparisons."""
        dims = np.arange(x.shape[1])
        best, number = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        seen = np.zeros((len(x), len(self.values)), dtype=bool)
        above = np.stack([np.searchsorted(self.ranked[:, d], x[:, d]) for d in dims], axis=1)
        below = above - 1
        walking = np.arange(len(x))
        while len(walking):
            own, low, high = x[walking], below[walking], above[walking]
            down, up = self._gaps(own, low, high)
            upward = up < down
            met = np.zeros((len(walking), len(self.values)), dtype=bool)
            met[np.arange(len(walking))[:, None], self.order[np.where(upward, high, low) + 1, dims]] = True
            row, found = np.nonzero(met & ~seen[walking])
            far = np.full(met.shape, np.iinfo(np.int64).max)
            far[row, found] = ((own[row] - self.values[found]) ** 2).sum(1)
            nearest = far.argmin(1)
            distance = far[np.arange(len(walking)), nearest]
            better = (distance < best[walking]) | ((distance == best[walking]) & (nearest < number[walking]))
            best[walking] = np.where(better, distance, best[walking])
            number[walking] = np.where(better, nearest, number[walking])
            seen[walking] |= met
            below[walking], above[walking] = low - ~upward, high + upward
            open_rows = walking[~seen[walking].all(1)]
            frontier = np.minimum(*self._gaps(x[open_rows], below[open_rows], above[open_rows]))
            walking = open_rows[(frontier**2).sum(1) <= best[open_rows]]
        return number, best, int(seen.sum())


def whole_steps(vectors: pa.Array, width: int, steps: int) -> np.ndarray:
    """Vectors of ``width`` components as rows of whole numbers, floor(``steps`` * component).

    Components stop where squared distances would no longer fit in 64 bits.
    """
    limit = math.isqrt((1 << 60) // width)
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(x * steps), -limit, limit).astype(np.int64)


def usable(vectors: DataFrame, width: int, column: str = "vector") -> DataFrame:
    """The rows whose vector has ``width`` components, all of them finite."""
    vector = F.col(f"`{column}`")
    return vectors.where((F.size(vector) == width) & complete(vector))


def fit_centroids(
    vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, steps: int = STEPS, seed: int = SEED
) -> np.ndarray:
    """Up to ``k`` centroids, one a row, of the table ``vectors`` (vec_id, vector).

    They start as the vectors whose ids have the smallest SHA-256 of "seed:id" and
    move ``rounds`` times to the exact mean, rounded down, of the vectors nearest to
    them; one without vectors stays.  Vectors that `usable` leaves out take no part,
    a null id is never a start, and repeated rows count each.  Tasks add up their own vectors, so
    only sums per centroid and dimension are shuffled and reach the driver.
    """
    rows = usable(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.where("vec_id is not null").select("vector", order.alias("order")).orderBy("order", "vector").limit(k).collect()
    if not starts:
        return np.zeros((0, width), np.int64)
    values = whole_steps(pa.array([r["vector"] for r in starts], pa.list_(pa.float64())), width, steps)

    for _ in range(rounds):
        centroids = Centroids(values)

        def add_up(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(centroids.values), np.int64)
            sums = np.zeros(centroids.values.shape, np.int64)
            for batch in batches:
                for first in range(0, batch.num_rows, SLICE_ROWS):
                    x = whole_steps(batch.column(0).slice(first, SLICE_ROWS), width, steps)
                    number = centroids.nearest(x)[0]
                    counts += np.bincount(number, minlength=len(counts))
                    np.add.at(sums, number, x)
            cluster, dim = np.divmod(np.arange(sums.size), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(dim), pa.array(counts[cluster]), pa.array(sums.ravel())], ["cluster", "dim", "n", "total"]
            )

        parts = rows.select("vector").mapInArrow(add_up, "cluster long, dim long, n long, total long")
        totals = parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        values = values.copy()
        for r in totals.where("n > 0").collect():
            values[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
    return values


def assign(vectors: DataFrame, values: np.ndarray, steps: int = STEPS) -> DataFrame:
    """The usable rows of ``vectors`` with cluster and distance: the nearest centroid and how far it is, squared.

    Ties go to the centroid with the smaller number.  Other columns are kept, except
    that these two replace columns of the same name.  Without centroids there are no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL("cluster int, distance long")
    kept = [f for f in vectors.schema.fields if f.name.lower() not in new.names]
    names, types, width = [f.name for f in kept] + new.names, list(to_arrow_schema(new).types), values.shape[1]
    centroids = Centroids(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                number, distance, _ = centroids.nearest(whole_steps(part.column(part.num_columns - 1), width, steps))
                added = [pa.array(a, type=t) for a, t in zip((number, distance), types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + added, names=names)

    rows = usable(vectors, width).where(F.lit(len(values) > 0))
    columns = [F.col(f"`{f.name}`") for f in kept]
    return rows.select(*columns, F.col("vector").alias(free_names(vectors, "walked")[0])).mapInArrow(run, StructType(kept + new.fields))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances and a fingerprint of its centroid."""
    shared_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    values = fit_centroids(vectors)
    placed = assign(vectors, values).select("vec_id", "cluster", "distance").checkpoint()
    # one row per centroid comes back
    inertia = defaultdict(int, {
        r["cluster"]: int(r["total"])
        for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    })
    facts = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
        for c, v in enumerate(values.tolist())
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = spark.createDataFrame(facts, schema)
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
