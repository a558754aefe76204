"""Exact top-k search by inner product, with a Voronoi partition of the data.

Vectors gather around pivots.  A cell's radius bounds every score in it, so a
query visits only cells that can still hold one of its k best; it is sent there,
and each cell solves its queries on its own.  Large cells are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.session import shared_dir
from barworks.sources.tables import read_table

PIVOTS = 64  # sampled data vectors that the cells form around
BLOCK_ROWS = 20_000  # of one cell that are solved together
NO_ID = (1 << 63) - 1  # stands for a null id, which sorts last


def complete(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest finite scores, ties to the smaller id."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


class Cells:
    """Pivots with the size and radius of their cells, which decide where a query goes."""

    def __init__(self, ids: np.ndarray, pivots: np.ndarray):
        self.ids, self.pivots = ids, pivots

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector and its distance from the pivot."""
        far = (x**2).sum(1)[:, None] - 2 * x @ self.pivots.T + (self.pivots**2).sum(1)
        cell = far.argmin(1)
        return cell, np.linalg.norm(x - self.pivots[cell], axis=1)

    def measured(self, cells: np.ndarray, sizes: np.ndarray, radii: np.ndarray) -> Cells:
        self.sizes, self.radii = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        self.sizes[cells], self.radii[cells] = sizes, radii
        return self

    def needed(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query and cell: may the cell hold one of the query's k best?"""
        at_pivot = queries @ self.pivots.T
        # a margin for rounding keeps the bounds on the safe side
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radii * (1 + 1e-9) + 1e-6
        # the pivots are data: the k-th best of them is a score to beat
        known = np.where(ids[:, None] == self.ids, -np.inf, at_pivot)
        beat = np.partition(known, -k, axis=1)[:, -k] if len(self.ids) >= k else np.full(len(ids), -np.inf)
        return (at_pivot + reach >= beat[:, None]) & (self.sizes > 0)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both tables have vec_id and vector (array<double>).  A vector is no candidate for
    a query with the same vec_id; ties go to the smaller vec_id, null last.  A query
    with fewer candidates gets fewer rows.  Vectors that are null or hold null or
    non-finite components take no part; a shorter vector counts as padded with
    zeros; repeated rows are candidates each, a repeated query is answered once.  Scores are exact while whole
    numbers stay below 2**53.  Pivots are a bounded sample of the data; every vector
    is searched or ruled out by its cell's bound.
    """
    shared_dir(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        return table.where(complete(F.col("vector"))).select(F.coalesce("vec_id", F.lit(NO_ID)).alias("id"), "vector")

    data, queries = usable(vectors), usable(queries).distinct()
    sample = data.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    width = max(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (data, queries))
    schema = "query_id long, rank int, vec_id long, score long"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], schema)
    cells = Cells(sample["id"].to_numpy(), _matrix(sample["vector"], width))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["vector"], width)
            cell, distance = cells.nearest(x)
            yield pd.DataFrame({"cell": cell, "id": b["id"], "distance": distance, "x": [r.tobytes() for r in x]})

    placed = data.mapInPandas(place, "cell int, id long, distance double, x binary").checkpoint()
    # one row per cell comes back
    summary = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).toPandas()
    cells.measured(summary["cell"].to_numpy(), summary["n"].to_numpy(), summary["radius"].to_numpy())
    blocks = cells.sizes // block_rows + 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x, ids = _matrix(b["vector"], width), b["id"].to_numpy()
            q, cell = np.nonzero(cells.needed(ids, x, k))
            copies = blocks[cell]
            q, cell = np.repeat(q, copies), np.repeat(cell, copies)
            block = np.arange(len(q)) - np.repeat(np.cumsum(copies) - copies, copies)
            packed = np.array([r.tobytes() for r in x], dtype=object)
            yield pd.DataFrame({"cell": cell, "block": block, "query": ids[q], "q": packed[q]})

    def solve(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(asked):
            x, ids = np.frombuffer(b"".join(data["x"])).reshape(len(data), -1), data["id"].to_numpy()
            for first in range(0, len(asked), 128):
                part = asked.iloc[first : first + 128]
                own = part["query"].to_numpy()
                scores = np.frombuffer(b"".join(part["q"])).reshape(len(part), -1) @ x.T
                scores[own[:, None] == ids] = -np.inf
                row, column = _best(scores, ids, k)
                found.append(pd.DataFrame({"query_id": own[row], "id": ids[column], "score": scores[row, column].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    sizes = F.create_map(*[F.lit(int(v)) for pair in enumerate(blocks) for v in pair])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), sizes[F.col("cell")]).cast("int"))
    asked = queries.mapInPandas(send, "cell int, block int, query long, q binary")
    local = placed.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(
        solve, "query_id long, id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = local.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("vec_id"), "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest scores for every fiftieth vector, on components in steps of 1/256."""
    table = read_table(spark, data_dir, "embeddings").where(complete(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    table = table.select("vec_id", steps.alias("vector"))
    return top_k(table, table.where(F.col("vec_id") % 50 == 0), 5)
