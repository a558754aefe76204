"""Find passages of benchmarks in training documents.

The benchmark's word windows go to every task as a table of hashes, a large benchmark in
blocks; each document's windows are looked up there and every hit is checked word by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.texts import add_text_columns, free_names, slices
from barworks.llm.words import split_words, windows
from barworks.sources.tables import read_table

WINDOW_WORDS = 10
# Text of benchmark items that one task holds; more items take more tasks.
BLOCK_BYTES = 16 << 20
FOUND = ("n_words", "hit_ranges", "hit_items", "repeats_benchmark")


class Passages:
    """The windows of some benchmark items: per window length, sorted hashes and where each window stands.

    Phrases are not kept apart: a window's words are read from the items when a document has its hash.
    """

    def __init__(self, items: list[tuple[int | None, bytes]], n: int):
        self.n, self.ids, self.parts = n, [i for i, _ in items], []
        texts, found = [text for _, text in items], defaultdict(list)
        for start, end in slices(texts):
            words = split_words(texts[start:end])
            sizes = np.diff(words.first)
            for k in np.unique(np.minimum(sizes[sizes > 0], n)).tolist():
                hashes, at = windows(words, k)
                owner = words.text_of_word()[at]
                # an item of fewer words than a window is one window as a whole
                own = (sizes[owner] == k) | (k == n)
                part = np.full(own.sum(), len(self.parts), np.int32)
                found[k].append((hashes[own], part, at[own].astype(np.int32), (owner[own] + start).astype(np.int32)))
            # the hashes of single words are not needed any more
            self.parts.append(words._replace(hashes=None))
        self.hashes, self.places = {}, {}
        for k, parts in found.items():
            hashes, *places = (np.concatenate(column) for column in zip(*parts))
            order = hashes.argsort(kind="stable")
            self.hashes[k], self.places[k] = hashes[order], [p[order] for p in places]
        self.known: dict[bytes, set] = {}  # the items of phrases that were met

    def holders(self, k: int, found: int, phrase: bytes) -> set:
        """The ids of the items that have ``phrase``, whose hash is ``found``, as a window of ``k`` words."""
        if phrase not in self.known:
            first, end = (int(np.searchsorted(self.hashes[k], np.uint64(found), side)) for side in ("left", "right"))
            rows = zip(*[p[first:end].tolist() for p in self.places[k]])
            self.known[phrase] = {self.ids[item] for part, at, item in rows if self.parts[part].phrase(at, k) == phrase}
        return self.known[phrase]

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list], list[set], list[bool]]:
        """Per text: number of words, merged (first word, end word) ranges inside windows, items, and whether it repeats one."""
        words = split_words(texts)
        owner = words.text_of_word()
        depth = np.zeros(len(owner) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in texts]
        sizes, repeats = np.diff(words.first), [False] * len(texts)
        for k, table in self.hashes.items():
            found, at = windows(words, k)
            place = np.minimum(np.searchsorted(table, found), len(table) - 1)
            covered: dict[tuple, tuple] = {}  # per text and phrase: end of the last occurrence, words inside any
            hit = table[place] == found
            for i, h in zip(at[hit].tolist(), found[hit].tolist()):
                phrase = words.phrase(i, k)
                holders = self.holders(k, h, phrase)
                if holders:
                    end, inside = covered.get((owner[i], phrase), (0, 0))
                    inside += i + k - max(i, end)
                    covered[owner[i], phrase] = i + k, inside
                    repeats[owner[i]] |= k == self.n or bool(2 * inside > sizes[owner[i]])
                    depth[i] += 1
                    depth[i + k] -= 1
                    items[owner[i]] |= holders
        hit = np.cumsum(depth[:-1]) > 0
        ranges: list[list] = [[] for _ in texts]
        for t in np.unique(owner[hit]).tolist():
            own = np.concatenate(([False], hit[words.first[t] : words.first[t + 1]], [False]))
            ranges[t] = np.flatnonzero(np.diff(own.astype(np.int8))).reshape(-1, 2).tolist()
        return sizes, ranges, items, repeats


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, hit_ranges, hit_items and repeats_benchmark.

    ``benchmark`` has item_id and text.  A window is ``n`` consecutive words of an
    item, or a whole item that has fewer; ``hit_ranges`` are the (first, end) word
    positions of the document that lie inside any occurrence, ``hit_items`` the ids
    of the items with an occurrence.  A short item such as "yes" occurs in many texts
    that have nothing to do with it, so ``repeats_benchmark`` asks for a window of ``n``
    words, or for one shorter item that makes up more than half of the document's
    words.  Null and empty texts
    have no words; items without words never occur; a null item id is left out of
    hit_items but its text counts; repeated items count once.  Columns named like
    the new ones are replaced.

    The benchmark is broadcast in blocks of at most ``block_bytes`` of text, or one item.  With more than one
    block, every block has tasks of its own that look through the texts, so a task's memory does
    not grow with the benchmark; what they hit is joined to the documents by a digest of the text.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    if blocks == 1:
        return _searched(docs, items, n)

    docs = docs.drop(*FOUND)
    (key,) = free_names(docs, "digest")
    texts = docs.select(F.md5("text").alias("digest"), "text")
    hits = None
    for b in range(blocks):
        found = _searched(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), n)
        found = found.where(F.size("hit_ranges") > 0).select("digest", "hit_ranges", "hit_items", "repeats_benchmark")
        hits = found if hits is None else hits.unionByName(found)
    # copies of a text and the blocks that hit it come together; equal hits are kept once
    together = hits.groupBy("digest").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hit_ranges", "hit_items")],
        F.max("repeats_benchmark").alias("repeats_benchmark"),
    ).withColumnRenamed("digest", key)
    # the same words as those of `split_words`
    count = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    return docs.withColumn(key, F.md5("text")).join(together, key, "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], count.alias("n_words"),
        F.coalesce(_merged(F.col("hit_ranges")), F.array().cast("array<array<int>>")).alias("hit_ranges"),
        F.coalesce("hit_items", F.array().cast("array<bigint>")).alias("hit_items"),
        F.coalesce("repeats_benchmark", F.lit(False)).alias("repeats_benchmark"),
    )


def _searched(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``docs`` with what one block of benchmark ``items`` hits."""
    held = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in items.toLocalIterator()])

    def start():
        passages = Passages(held.value, n)

        def search(texts):
            counts, ranges, found, repeats = passages.search(texts)
            return [counts, ranges, [sorted(x for x in ids if x is not None) for ids in found], repeats]

        return search

    return add_text_columns(docs, start, "n_words long, hit_ranges array<array<int>>, hit_items array<long>, repeats_benchmark boolean")


def _merged(ranges):
    """Sorted (first, end) ranges with those that touch or overlap joined."""
    def step(done, r):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.array(last[0], F.greatest(last[1], r[1]))))
        return F.when((F.size(done) > 0) & (F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)) >= r[0]), joined).otherwise(F.array_append(done, r))

    return F.aggregate(ranges, F.array().cast("array<array<int>>"), step)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hits = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    ids = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
