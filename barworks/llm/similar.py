"""Join documents whose word n-grams overlap: all links of Jaccard similarity t or more.

Documents with the same n-gram set are copies and are compared once.  MinHash
bands bring likely pairs together by hash; only band hashes are shuffled for all
documents.  Texts that met in a band compare their sketches, a byte of each of their
hashes, so that texts that only share a template part again.  Those left form
candidate clusters, which are compared on their full n-gram sets, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.llm.texts import add_text_columns, free_names
from barworks.llm.words import mix, powers, shingles, split_words
from barworks.session import shared_dir
from barworks.sources.tables import read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999  # of pairs at exactly the threshold; more similar pairs are missed far less
BLOCK_TEXTS = 800  # of one cluster that are compared with as many others in one task
BLOCK_SKETCHES = 2000  # of one band value, likewise
_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, noise: float = 0.4, chance: float = 0.25) -> tuple[int, int]:
    """(bands, rows) with the fewest hashes that reach ``recall`` at ``similarity``.

    Two documents meet in a band if all its rows agree, so with r rows and b bands a
    pair of similarity s meets with 1 - (1 - s**r)**b.  More rows are taken until
    pairs of similarity ``noise`` meet with at most ``chance``.
    """
    rows = 1
    while True:
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if 1 - (1 - noise**rows) ** bands <= chance:
            return bands, rows
        rows += 1


def least_agreeing(hashes: int, similarity: float, recall: float) -> int:
    """How many of ``hashes`` MinHashes agree at least, with probability ``recall``, in a pair of ``similarity``."""
    missed = 0.0
    for agreeing in range(hashes):
        missed += comb(hashes, agreeing) * similarity**agreeing * (1 - similarity) ** (hashes - agreeing)
        if missed > 1 - recall:
            return agreeing
    return hashes


def signatures(texts: list[bytes], n: int, bands: int, rows: int) -> list[list]:
    """Per text: a name for its n-gram set, its band hashes and its sketch.

    A text without words is named by its bytes and has no bands; an empty one has no name.
    """
    hashes, owner = shingles(split_words(texts), n)
    once = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)[1]
    once = once[np.argsort(owner[once], kind="stable")]
    hashes, owner = hashes[once], owner[once]
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    names: list = [None] * len(texts)
    for t in np.setdiff1d(np.arange(len(texts)), owner).tolist():
        if texts[t]:
            names[t] = blake2b(texts[t], digest_size=16).hexdigest()
    out: list = [[] for _ in texts]
    sketches: list = [None] * len(texts)
    if len(begins):
        have = owner[begins].tolist()
        whole = [np.add.reduceat(mix(hashes + np.uint64(salt)), begins).tolist() for salt in (1, 2)]
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        least = np.stack([np.minimum.reduceat(mix_step(hashes, f), begins) for f in factors])
        weights = powers(0xC2B2AE3D27D4EB4F, rows)[:, None]
        keys = [mix((least[b * rows : (b + 1) * rows] * weights).sum(0) + np.uint64(b)) for b in range(bands)]
        keys = np.stack(keys, axis=1).view(np.int64).tolist()
        bytes_of = np.ascontiguousarray(least.astype(np.uint8).T)
        for t, a, b, k, sketch in zip(have, *whole, keys, bytes_of):
            names[t], out[t], sketches[t] = f"{a:016x}{b:016x}", k, sketch.tobytes()
    return [names, out, sketches]


def mix_step(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of many orders of the same hashes."""
    x = hashes * factor
    return x ^ (x >> np.uint64(32))


def shared_counts(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the texts' n-gram sets, and how many n-grams each two have in common."""
    hashes, owner = shingles(split_words(texts), n)
    values, column = np.unique(hashes, return_inverse=True)
    pairs = np.unique(column * len(texts) + owner)
    column, owner = pairs // len(texts), pairs % len(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    common = np.zeros((len(texts), len(texts)), dtype=np.float32)
    several = np.bincount(column, minlength=len(values)) > 1
    keep = several[column]
    column, owner = (np.cumsum(several) - 1)[column[keep]], owner[keep]
    for first in range(0, int(several.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        has = np.zeros((len(texts), _COLUMNS), dtype=np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return sizes, common


def linked(similar: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    root = np.arange(len(similar))
    while True:
        new = np.where(similar, root[None, :], len(root)).min(axis=1, initial=len(root))
        new = np.minimum(new, root)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, which names the first member of each row's group, after the groups of ``a`` and ``b`` are joined."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        root = new
    return root


def alike(met: np.ndarray, sketches: np.ndarray, least: int) -> np.ndarray:
    """The first member of each row's group: rows with the same ``met`` whose sketches agree in ``least`` places.

    ``met`` is sorted.  Rows are compared with the next one, then with the one after it, and so on,
    unless they are in one group already; a crowd of near copies is done after a few steps.
    """
    root = at = np.arange(len(met))
    for step in range(1, len(met)):
        at = at[: np.searchsorted(at, len(met) - step)]
        at = at[met[at] == met[at + step]]
        if not len(at):
            break
        apart = at[root[at] != root[at + step]]
        close = apart[np.count_nonzero(sketches[apart] == sketches[apart + step], axis=1) >= least]
        root = united(root, close, close + step)
    return root


def candidate_clusters(sets: DataFrame, least: int) -> DataFrame:
    """(node, component) of the texts that met another in a band and agree with it in ``least`` places of the sketch.

    ``sets`` has node, bands and sketch, one row per text.  A band value that very many texts share is
    compared in blocks, each with every other; a task holds two blocks at a time.
    """
    met = sets.select("node", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_SKETCHES)
    placed = met.join(shared, "band").withColumns({"own": F.pmod("node", blocks), "with": F.explode(F.sequence(F.lit(0), blocks - 1))})
    key = F.xxhash64("band", F.least("own", "with"), F.greatest("own", "with")).alias("met")
    # texts of one key follow each other within a task
    together = placed.select("node", key).join(sets.select("node", "sketch"), "node").repartition("met").sortWithinPartitions("met")

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), -1)
        return pd.DataFrame({"node": node, "other": node[alike(rows["met"].to_numpy(), sketches, least)]}).query("node != other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last key's texts, of which more may follow
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = int(np.searchsorted(rows["met"].to_numpy(), rows["met"].iat[-1])) if len(rows) else 0
            held = rows.iloc[last:]
            if last:
                yield edges(rows.iloc[:last])
        if held is not None and len(held):
            yield edges(held)

    return connected_components(together.mapInPandas(compare, "node long, other long"), "node", "other")


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """Names a row by id and text; a null id is a name as well."""
    return [F.coalesce(doc_id.cast("string"), F.lit("")).alias("_id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("_text")]


def similar_classes(docs: DataFrame, n: int = NGRAM_WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links, _id, _text) for each row of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is ``similarity`` or more.  A text of fewer words is one n-gram.
    ``class_id`` is the smallest doc_id that is reached over links, ``n_links`` the number of
    documents linked directly, copies and repeated rows included.  A text without
    words is linked to its exact copies only; a null or empty one has no links and is a
    class of its own.  ``_id`` and ``_text`` name the row
    (see `row_key`).  Every candidate pair is verified; a pair at the threshold is a
    candidate with probability ``recall``.  No number of copies or partners is capped.
    """
    shared_dir(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select("doc_id", "text", *row_key(F.col("doc_id"), F.col("text")))

    def start():
        return lambda texts: signatures(texts, n, bands, rows)

    signed = add_text_columns(docs, start, "name string, bands array<long>, sketch binary").drop("text").checkpoint()
    # copies meet here; from now on there is one row per different set
    sets = signed.where("name is not null").groupBy("name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("_id", "_text")).alias("first"),
        F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    ).withColumn("node", F.xxhash64("name")).checkpoint()

    # the sketches lose a tenth of what the bands may lose
    clusters = candidate_clusters(sets, least_agreeing(bands * rows, similarity, 1 - (1 - recall) / 10))
    size = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = (
        sets.drop("bands", "sketch").join(clusters, "node").join(size, "component")
        .select("component", "name", "copies", "node", "first._id", "first._text", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    )
    # every block of a cluster meets every other block once
    own = F.pmod("node", "blocks")
    texts = docs.select("_id", "_text", F.col("text").cast("binary").alias("text")).join(members, ["_id", "_text"])
    texts = texts.withColumns({"own": own, "with": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))}).select(
        "component", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "name", "copies", "text"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("name").sort_values("name", ignore_index=True)
        sizes, common = shared_counts(group["text"].to_list(), n)
        similar = common / np.maximum(sizes[:, None] + sizes - common.astype(np.float64), 1) >= similarity
        np.fill_diagonal(similar, False)
        if group["a"].iat[0] != group["b"].iat[0]:
            # pairs within a block are counted where the block meets itself
            own = group["own"].to_numpy()
            similar &= own[:, None] != own
        some = similar.any(axis=1)
        names = group["name"].to_numpy()
        return pd.DataFrame({"name": names, "other": names[linked(similar)], "links": similar @ group["copies"].to_numpy()})[some]

    links = texts.groupBy("component", "a", "b").applyInPandas(compare, "name string, other string, links long").checkpoint()
    classes = connected_components(links, "name", "other").select(F.col("node").alias("name"), F.col("component").alias("class"))
    partners = links.groupBy("name").agg(F.sum("links").alias("links"))
    known = sets.select("name", "copies").join(classes, "name", "left").join(partners, "name", "left").select(
        "name", F.coalesce("class", "name").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    placed = signed.select("doc_id", "_id", "_text", "name").join(known, "name", "left")
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return placed.join(smallest, "class", "left").select(
        "doc_id",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "_id", "_text", "class",
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of `similar_classes`: that with the smallest id.

    Of repeated rows one stays; null and empty texts all stay.  Other columns are kept as they are.
    """
    names = free_names(docs, "_id", "_text")
    found = similar_classes(docs, **options)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_id", "_text")
    first = found.where("class is not null").groupBy("class").agg(F.min(order).alias("first")).select("first._id", "first._text").toDF(*names)
    keyed = docs.withColumns(dict(zip(names, row_key(F.col("doc_id"), F.col("text")))))
    chosen = keyed.join(first, names).dropDuplicates(names)
    empty = found.where("class is null").select("_id", "_text").distinct().toDF(*names)
    return chosen.unionByName(keyed.join(empty, names, "left_semi")).select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-copies and number of links of every document."""
    return similar_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
