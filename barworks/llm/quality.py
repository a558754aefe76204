"""Score the quality of texts with an additive model that can be read as tables.

The score is a sum of one number per feature and one per chosen pair of features,
each looked up by bin.  The tables are learned by boosting shallow trees, one
feature after another and round after round, so no feature takes what
another explains better; pairs then learn what single features leave over.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.texts import add_text_columns
from barworks.llm.words import mix, split_words
from barworks.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled texts that the model is fitted on, at most
THRESHOLD = 0.3

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_next",
    "repeated_lines",
    "upper",
    "digits",
    "marks",
    "symbols",
    "spaces",
    "beyond_ascii",
    "words_per_line",
)

_CLASSES = np.zeros((5, 256), dtype=bool)  # upper case, digits, sentence marks, other symbols, white space
_CLASSES[0, 65:91] = _CLASSES[1, 48:58] = _CLASSES[4, [9, 10, 11, 12, 13, 32]] = True
_CLASSES[2, list(b".,;:!?'\"()-")] = True
_CLASSES[3, 33:127] = True
_CLASSES[3] &= ~(_CLASSES[:3].any(axis=0))
_CLASSES[3, 97:123] = False


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of `FEATURES` per text; an empty text has zeros."""
    words = split_words(texts)
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(sizes) - sizes
    n_bytes, n_words = np.maximum(sizes - 1, 1), np.diff(words.first)
    some = np.maximum(n_words, 1)
    owner = words.text_of_word()

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        pairs = np.unique(mix(hashes + of.astype(np.uint64)), return_index=True)[1]
        return np.bincount(of[pairs], minlength=len(texts))

    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    # a line is known by the sum of its words' hashes
    line = np.cumsum(raw == 10)[words.starts] if len(owner) else np.empty(0, np.int64)
    heads = np.flatnonzero(np.diff(line, prepend=-1))
    lines = np.add.reduceat(words.hashes, heads) if len(heads) else np.empty(0, np.uint64)
    n_lines = np.bincount(owner[heads], minlength=len(texts))
    classes = [np.add.reduceat(c[raw].astype(np.int64), begins) / n_bytes for c in _CLASSES]
    classes[4] = np.maximum(classes[4] - 1 / n_bytes, 0)  # without the break that ends each text
    columns = [
        np.log1p(n_words),
        np.bincount(owner, weights=words.ends - words.starts, minlength=len(texts)) / some,
        distinct(words.hashes, owner) / some,
        np.bincount(owner[1:][again], minlength=len(texts)) / some,
        1 - distinct(lines, owner[heads]) / np.maximum(n_lines, 1) * (n_lines > 0) - (n_lines == 0),
        *classes,
        np.add.reduceat((raw > 127).astype(np.int64), begins) / n_bytes,
        np.log1p(n_words / np.maximum(n_lines, 1)),
    ]
    return np.stack(columns, axis=1)


class AdditiveModel:
    """Lookup tables over binned features and feature pairs, summed to log odds."""

    def __init__(self, bins: int = 64, coarse_bins: int = 12, pairs: int = 8, rounds: int = 250, rate: float = 0.08):
        self.bins, self.coarse_bins, self.n_pairs, self.rounds, self.rate = bins, coarse_bins, pairs, rounds, rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` with labels ``y`` of 0 and 1."""
        def cuts(n: int) -> list[np.ndarray]:
            return [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in x.T]

        self.edges, self.coarse = cuts(self.bins), cuts(self.coarse_bins)
        base = (y.sum() + 1) / (len(y) + 2)
        self.intercept = float(np.log(base / (1 - base)))
        fine, rough = self._binned(x, self.edges), self._binned(x, self.coarse)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        margin = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                step = self.rate * _tree(*_sums(fine[f], y, margin, len(table)), leaves=3)
                table += step
                margin += step[fine[f]]
        width = [len(e) + 1 for e in self.coarse]
        cells = {(a, b): rough[a] * width[b] + rough[b] for a, b in combinations(range(len(width)), 2)}
        gain = {
            p: _gain(*(s.reshape(width[p[0]], width[p[1]]) for s in _sums(c, y, margin, width[p[0]] * width[p[1]])))
            for p, c in cells.items()
        }
        self.pairs = {p: np.zeros(width[p[0]] * width[p[1]]) for p in sorted(gain, key=gain.get)[::-1][: self.n_pairs]}
        for _ in range(self.rounds // 2):
            for (a, b), table in self.pairs.items():
                g, h = (s.reshape(width[a], width[b]) for s in _sums(cells[a, b], y, margin, len(table)))
                step = self.rate * _cross(g, h).ravel()
                table += step
                margin += step[cells[a, b]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        fine, rough = self._binned(x, self.edges), self._binned(x, self.coarse)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[fine[f]]
        for (a, b), table in self.pairs.items():
            total += table[rough[a] * (len(self.coarse[b]) + 1) + rough[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @staticmethod
    def _binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]


def _sums(bins: np.ndarray, y: np.ndarray, margin: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log loss, summed by bin."""
    p = 1 / (1 + np.exp(-margin))
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


_CALM = 1.0  # added to the curvature of a leaf, so that few rows move it little


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """A step per bin from a tree over neighbouring bins that splits where it gains most."""
    parts = [(0, len(g))]

    def value(a: int, b: int) -> float:
        return g[a:b].sum() ** 2 / (h[a:b].sum() + _CALM)

    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            if b - a > 1:
                gl, hl = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                gain = gl**2 / (hl + _CALM) + (g[a:b].sum() - gl) ** 2 / (h[a:b].sum() - hl + _CALM) - value(a, b)
                best = max(best, (gain.max(), (a, b), a + int(gain.argmax()) + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    step = np.empty(len(g))
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + _CALM)
    return step


def _quadrants(s: np.ndarray) -> np.ndarray:
    """For every cut of rows and of columns, the sums of the four parts."""
    c = s.cumsum(0).cumsum(1)
    low, left, top = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
    return np.stack([low, left - low, top - low, c[-1, -1] - left - top + low])


def _gains(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return (_quadrants(g) ** 2 / (_quadrants(h) + _CALM)).sum(0)


def _gain(g: np.ndarray, h: np.ndarray) -> float:
    """What the best pair of cuts explains."""
    return float(_gains(g, h).max()) if min(g.shape) > 1 else 0.0


def _cross(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A step per cell from the best cut of rows and columns."""
    step = np.zeros(g.shape)
    if min(g.shape) > 1:
        gains = _gains(g, h)
        r, c = np.unravel_index(gains.argmax(), gains.shape)
        for rows in (slice(0, r + 1), slice(r + 1, None)):
            for columns in (slice(0, c + 1), slice(c + 1, None)):
                step[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + _CALM)
    return step


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on the texts of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``rows`` labels are used, those with the smallest hash of their id, so
    the choice is random but repeats.  Only their features come to one machine.
    Null ids, labels and texts are left out.  Without labels of both kinds the
    model gives every text the same score.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    )
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = add_text_columns(texts, lambda: lambda t: [text_features(t).tolist()], "features array<double>")
    known = known.select("doc_id", "quality", "features").toPandas().sort_values(["doc_id", "quality"])
    if known.empty:
        return AdditiveModel(rounds=0).fit(np.zeros((1, len(FEATURES))), np.array([1.0]))
    return AdditiveModel().fit(np.stack(known["features"].to_list()), known["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, from 0 to 1: how likely the text is a good one.

    The score comes from the text alone.  Null texts score like empty ones.  A
    column that already has that name is replaced.
    """
    return add_text_columns(docs, lambda: lambda texts: [model.score(text_features(texts))], f"{score} double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is never trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def fit_on_tables(spark: SparkSession, docs: DataFrame, data_dir: str) -> AdditiveModel:
    """The model of ``docs``, from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_on_tables(spark, docs, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
