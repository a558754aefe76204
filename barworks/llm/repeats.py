"""Remove passages that occurred before, anywhere in the corpus, to the byte.

A passage is any string of 100 bytes.  Suffixes are sorted across the cluster so that
equal passages become neighbours: each chunk of documents sorts its own, sends them
front-coded (only what differs from the one before), and the receiver merges these
runs with a loser tree that knows the common prefixes and never compares them again.

Most suffixes can't matter and are not sorted.  Every passage holds an anchor, the
32 bytes in it whose hash is smallest; equal passages have equal anchors at the same
place.  So only suffixes that start at an anchor are sorted, and of those only
anchors whose hash occurs more than once in the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.words import mix, powers
from barworks.sources.tables import read_table

PASSAGE = 100
ANCHOR = 32
CHUNK_BYTES = 8 << 20  # of documents that one task sorts at a time
_PLACES = PASSAGE - ANCHOR + 1  # where an anchor can start in a passage
_PIECE = 1 << 20
_END = 0xFF  # never a byte of UTF-8; fills suffixes that end early


class Chunk(NamedTuple):
    """Documents in order of id, one after another."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


def chunk_of(docs: pd.DataFrame) -> tuple[pd.DataFrame, Chunk]:
    """The documents in a fixed order, which names their bytes by position."""
    docs = docs.sort_values(["doc", "text"], ignore_index=True)
    sizes = np.fromiter(map(len, docs["text"]), np.int64, len(docs))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(docs["text"]), dtype=np.uint8)
    return docs, Chunk(data, ends - sizes, ends, docs["doc"].to_numpy())


class Anchored(NamedTuple):
    """Runs of passages, starting at ``first`` to ``last``, that share the anchor ``at``."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray

    def only(self, rows: np.ndarray) -> Anchored:
        return Anchored(*(column[rows] for column in self))


def anchors(chunk: Chunk) -> Anchored:
    """All passages of the chunk's documents, grouped by anchor."""
    found = []
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    for begin in range(0, len(chunk.data) - PASSAGE + 1, _PIECE - PASSAGE):
        h = letters[chunk.data[begin : begin + _PIECE - 1]]
        step, factor = 1, 0x9E3779B97F4A7C15
        while step < ANCHOR:
            h = h[:-step] * np.uint64(factor) + h[step:]
            step, factor = 2 * step, factor * factor % (1 << 64)
        h = mix(h)
        # the smallest hash in reach and its place, the leftmost of equal ones
        low = (h & ~np.uint64(_PIECE - 1)) | np.arange(len(h), dtype=np.uint64)
        reach = 1
        while reach < _PLACES:
            step = min(reach, _PLACES - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        place = (low & np.uint64(_PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((place[first] + begin, first + begin, last + begin, h[place[first]]))
    if not found:
        return Anchored(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64)))
    at, first, last, hashes = (np.concatenate(c) for c in zip(*found))
    doc = np.searchsorted(chunk.ends, at, side="right")
    # passages end where their document ends
    first = np.maximum(first, chunk.begins[doc])
    last = np.minimum(last, chunk.ends[doc] - PASSAGE)
    return Anchored(at, first, last, hashes, doc).only(first <= last)


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row of bytes, how many it shares with the row before; 0 for the first."""
    out = np.zeros(len(rows), dtype=np.int64)
    if len(rows) > 1:
        same = rows[1:] == rows[:-1]
        out[1:] = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))
    return out


def sorted_rows(rows: np.ndarray) -> np.ndarray:
    """The order of rows of bytes."""
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


class Run:
    """A front-coded sorted run, read one suffix at a time."""

    def __init__(self, shared: bytes, sizes: bytes, tails: bytes):
        self.shared, self.sizes, self.tails = shared, sizes, tails
        self.i = self.at = 0
        self.suffix = b""

    def step(self) -> int:
        """Read the next suffix; returns its common prefix with the one before, -1 at the end."""
        if self.i == len(self.shared):
            self.suffix = None
            return -1
        shared, size = self.shared[self.i], self.sizes[self.i]
        self.suffix = (self.suffix[:shared] + self.tails[self.at : self.at + size]).ljust(PASSAGE, b"\xff")
        self.at += size
        self.i += 1
        return shared


def merge_runs(runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """The run that each suffix of the merged order comes from, and its common prefix with the one before.

    A loser tree: every inner node holds the run that lost there.  Each run knows
    the common prefix of its suffix with the last winner.  The longer one wins
    without a look at the bytes; only of equal ones are the bytes behind compared.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    prefix = [run.step() for run in runs] + [-1] * (width - len(runs))
    prefix = [0 if p >= 0 else -1 for p in prefix]
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs; the loser's prefix becomes that with the winner."""
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        known = prefix[a]
        if known < 0:
            return a, b
        x, y = runs[a].suffix, runs[b].suffix
        if x == y:
            prefix[b] = PASSAGE
            return a, b
        differ = int.from_bytes(x[known:]) ^ int.from_bytes(y[known:])
        shared = PASSAGE - (differ.bit_length() + 7) // 8
        if x > y:
            a, b = b, a
        prefix[b] = shared
        return a, b

    winners = list(range(width))
    node = width
    while node > 1:
        node //= 2
        played = [play(winners[2 * i], winners[2 * i + 1]) for i in range(node)]
        losers[node : 2 * node] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    best = winners[0]
    order, shared = [], []
    while prefix[best] >= 0:
        order.append(best)
        shared.append(prefix[best])
        prefix[best] = runs[best].step()
        node = (best + width) // 2
        while node:
            other = losers[node]
            if prefix[other] > prefix[best]:
                losers[node], best = best, other
            elif prefix[other] == prefix[best]:
                best, losers[node] = play(best, other)
            node //= 2
    return np.array(order, dtype=np.int64), np.array(shared, dtype=np.int64)


def _packed(*arrays: np.ndarray) -> list[bytes]:
    return [a.tobytes() for a in arrays]


def repeated_hashes(group: pd.DataFrame) -> pd.DataFrame:
    """Of the anchor hashes that chunks sent here, those that several chunks have, per chunk."""
    sent = [np.frombuffer(h, dtype=np.uint32) for h in group["hashes"]]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    several = values[counts > 1]
    back = [np.intersect1d(s, several, assume_unique=True).tobytes() for s in sent]
    return pd.DataFrame({"bucket": group["bucket"], "chunk": group["chunk"], "hashes": back})


def send_hashes(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The chunk's anchor hashes, once each, by the bucket that compares them."""
    _, chunk = chunk_of(docs)
    keys = np.unique(_keys(anchors(chunk).hashes, buckets))
    bucket = keys >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    parts = np.split(keys.astype(np.uint32), cuts[1:]) if len(keys) else []
    return pd.DataFrame({"bucket": bucket[cuts].astype(np.int64), "chunk": docs["chunk"].iat[0], "hashes": _packed(*parts)})


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, 32 more bits of the hash in the lower."""
    return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


RUN = "bucket long, chunk long, shared binary, sizes binary, tails binary, lefts binary, left_sizes binary, nearest binary, doc binary, place binary, at binary, gone binary"


def send_runs(docs: pd.DataFrame, known: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Front-coded sorted runs of the chunk's suffixes whose anchors occur more than once."""
    names = [c.split(" ")[0] for c in RUN.split(", ")]
    if not len(docs):
        return pd.DataFrame(columns=names)
    number = docs["chunk"].iat[0]
    docs, chunk = chunk_of(docs)
    found = anchors(chunk)
    keys = _keys(found.hashes, buckets)
    elsewhere = [np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, h in zip(known["bucket"], known["hashes"])]
    values, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rows = np.flatnonzero((counts[inverse] > 1) | np.isin(keys, np.concatenate(elsewhere) if elsewhere else keys[:0]))
    # in order of age: smaller document id, then earlier place
    age = np.lexsort((found.at[rows] - chunk.begins[found.doc[rows]], chunk.ids[found.doc[rows]]))
    found, keys = found.only(rows[age]), keys[rows[age]]
    if not len(keys):
        return pd.DataFrame(columns=names)

    # runs of passages that this chunk has word for word before: gone, with no need to send them
    sums = np.zeros(len(chunk.data) + 1, dtype=np.uint64)
    factor = 0xD1342543DE82EF95
    np.cumsum((chunk.data.astype(np.uint64) + np.uint64(1)) * powers(factor, len(chunk.data)), out=sums[1:])
    whole = (sums[found.last + PASSAGE] - sums[found.first]) * powers(pow(factor, -1, 1 << 64), len(chunk.data))[found.first]
    extent = (found.at - found.first) * PASSAGE + found.last - found.first
    name = mix(mix(whole) + extent.astype(np.uint64)) + found.hashes
    _, earliest, inverse = np.unique(name, return_index=True, return_inverse=True)
    place = found.at - chunk.begins[found.doc]
    doc = chunk.ids[found.doc]
    earliest = earliest[inverse]
    later = (doc[earliest] != doc) | (place[earliest] != place)
    gone = np.stack([found.first, found.last + PASSAGE], axis=1)[later]
    gone_bucket = (keys[later] >> np.uint64(32)).astype(np.int64)
    kept = ~later
    found, keys, place, doc = found.only(kept), keys[kept], place[kept], doc[kept]

    size = found.last + PASSAGE - found.at
    suffix = chunk.data[np.minimum(found.at[:, None] + np.arange(PASSAGE), len(chunk.data) - 1)]
    suffix[np.arange(PASSAGE) >= size[:, None]] = _END
    order = sorted_rows(suffix)
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    order = order[np.argsort(bucket[order], kind="stable")]
    found, size, suffix, bucket, place, doc = found.only(order), size[order], suffix[order], bucket[order], place[order], doc[order]
    heads = np.flatnonzero(np.diff(bucket, prepend=-1))
    shared = common_prefixes(suffix)
    shared[heads] = 0
    columns = np.arange(PASSAGE)
    sent = (columns >= shared[:, None]) & (columns < size[:, None])
    left_size = found.at - found.first
    back = np.arange(1, _PLACES)
    lefts = chunk.data[np.maximum(found.at[:, None] - back, 0)]
    out = []
    for a, b in zip(heads, np.append(heads[1:], len(bucket))):
        r = slice(a, b)
        out.append((
            bucket[a], number, *_packed(
                shared[r].astype(np.uint8), sent[r].sum(1).astype(np.uint8), suffix[r][sent[r]],
                lefts[r][back <= left_size[r, None]], left_size[r].astype(np.uint8),
                (found.at[r] - found.last[r] + PASSAGE).astype(np.uint8), doc[r], place[r], found.at[r],
                gone[gone_bucket == bucket[a]],
            ),
        ))
    return pd.DataFrame(out, columns=names)


def earlier_passages(group: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of a bucket and tell each chunk which of its bytes occurred before."""
    runs = [Run(*r) for r in zip(group["shared"], group["sizes"], group["tails"])]
    source, shared = merge_runs(runs)
    merged = np.argsort(source, kind="stable")  # place in the merged order, run by run

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(group[name]), dtype=kind)

    rank = merged  # of each suffix's right side
    left_size = column("left_sizes", np.uint8).astype(np.int64)
    nearest = column("nearest", np.uint8).astype(np.int64) - PASSAGE
    doc, place, at = (column(c, np.int64) for c in ("doc", "place", "at"))
    owner = np.repeat(np.arange(len(runs)), [len(r.shared) for r in runs])
    lefts = np.full((len(at), _PLACES - 1), _END, dtype=np.uint8)
    lefts[np.arange(1, _PLACES) <= left_size[:, None]] = column("lefts", np.uint8)

    age = np.lexsort((place, doc))
    rank, left_size, nearest, doc, place, at, owner, lefts = (
        c[age] for c in (rank, left_size, nearest, doc, place, at, owner, lefts)
    )
    order = sorted_rows(lefts)
    left_shared = common_prefixes(lefts[order])
    left_rank = np.empty(len(order), np.int64)
    left_rank[order] = np.arange(len(order))

    # a passage that starts ``o`` bytes before its anchor is equal to another if o bytes
    # to the left and the rest to the right are
    before = np.zeros((len(at), _PLACES + 1), dtype=bool)
    for o in range(_PLACES):
        rows = np.flatnonzero((nearest <= o) & (o <= left_size))
        if len(rows) > 1:
            right = np.cumsum(shared < PASSAGE - o)[rank[rows]]
            left = np.cumsum(left_shared < o)[left_rank[rows]]
            _, earliest, inverse = np.unique(left * (len(at) + 1) + right, return_index=True, return_inverse=True)
            earliest = rows[earliest[inverse]]
            before[rows, o] = (doc[earliest] != doc[rows]) | (place[earliest] != place[rows])
    edges = np.diff(before.astype(np.int8), axis=1, prepend=0)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    spans = np.stack([at[row] - end + 1, at[row] - begin + PASSAGE], axis=1)
    order = np.argsort(owner[row], kind="stable")
    parts = np.split(spans[order], np.searchsorted(owner[row][order], np.arange(1, len(runs))))
    return pd.DataFrame({"chunk": group["chunk"], "gone": [p.tobytes() + g for p, g in zip(parts, group["gone"])]})


def cut_documents(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The chunk's documents without the bytes that occurred before."""
    if not len(docs):
        return pd.DataFrame(columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    docs, chunk = chunk_of(docs)
    spans = np.frombuffer(b"".join(found["gone"]), dtype=np.int64).reshape(-1, 2)
    depth = np.bincount(spans[:, 0], minlength=len(chunk.data) + 1) - np.bincount(spans[:, 1], minlength=len(chunk.data) + 1)
    gone = np.cumsum(depth) > 0
    rows = []
    for doc_id, begin, end in zip(docs["doc_id"], chunk.begins, chunk.ends):
        cut = gone[begin:end]
        starts = int(cut[:1].sum()) + int((cut[1:] & ~cut[:-1]).sum())
        rows.append((doc_id, end - begin, int(cut.sum()), starts, chunk.data[begin:end][~cut].tobytes()))
    out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return out.astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    A byte goes if a 100-byte string over it also starts earlier: in a document with a
    smaller id, or before in the same one.  Strings are judged on the texts as given and
    don't reach across documents.  ``kept`` is what is left, as bytes, because a cut may
    split a character; ``n_spans`` counts maximal removed runs.  A null text is empty; a
    null id comes after all others; rows that share an id count as one document, of which
    equal places are the same place, so an exactly repeated row removes nothing.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // chunk_bytes + 1
    dealt = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("chunk"),
    )
    chunks = dealt.groupBy("chunk")
    hashes = chunks.applyInPandas(lambda d: send_hashes(d, parts), "bucket long, chunk long, hashes binary")
    known = hashes.groupBy("bucket").applyInPandas(repeated_hashes, "bucket long, chunk long, hashes binary")
    runs = chunks.cogroup(known.groupBy("chunk")).applyInPandas(lambda d, k: send_runs(d, k, parts), RUN)
    found = runs.groupBy("bucket").applyInPandas(earlier_passages, "chunk long, gone binary")
    return chunks.cogroup(found.groupBy("chunk")).applyInPandas(
        cut_documents, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
