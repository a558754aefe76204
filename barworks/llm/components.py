"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.session import shared_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    A component is named by its smallest node.  Large-star and small-star
    steps alternate: each node links its larger, then its smaller neighbours to
    the smallest node it knows, until every node hangs directly on the smallest
    of its component.  The number of rounds grows with the logarithm of the
    graph's size.  The smallest neighbour comes from a partial aggregation and
    a join that adaptive execution can split, so a node with very many
    neighbours is never gathered in one task.  Each round is written to the
    shared checkpoint folder.  Edges with a null end, self-loops and repeated
    edges add nothing; an empty graph gives an empty table.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of it and its neighbours."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionAll(moved).distinct()
