"""Compare the vocabularies of sources: which sources of a language differ, and in which words.

Words are counted per language and source.  Every pair of sources of one language is a task
of its own: the two sorted lists of (word id, count) meet there, cut into blocks of
words, and are merged by looking up the shorter list in the longer one.  Words
that neither source uses all add the same amount, which is added once for all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.session import shared_dir
from barworks.sources.tables import read_table

LEAST_DOCS = 10  # that a word must occur in to be compared
TOP_TERMS = 10  # words reported for a source
BLOCK_TERMS = 8192  # words of a language that a pair task compares at a time
SCALE = 1_000_000_000
HELD_TERMS = 500_000  # words that a task counts before it passes them on
PIECE_BYTES = 1 << 20

# Letters and characters beyond ASCII stay, A-Z in lower case; all else separates words.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a long one in pieces."""
    text, first = text.translate(_TERMS), 0
    while first < len(text):
        end = text.find(b" ", first + PIECE_BYTES) if len(text) - first > PIECE_BYTES else -1
        end = len(text) if end < 0 else end
        yield text[first:end].split()
        first = end


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every word in every source.

    ``docs`` has text, lang and source, null standing for ''.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[tuple, Counter] = defaultdict(Counter)
        in_docs: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in used.items():
                columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(list(terms), pa.binary())]
                counts = [terms.values(), map(in_docs[lang, source].__getitem__, terms)]
                columns += [pa.array(np.fromiter(c, np.int64, len(terms))) for c in counts]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            used.clear()
            in_docs.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
                terms, found = used[lang, source], set()
                held -= len(terms)
                for words in pieces(text):
                    terms.update(words)
                    found.update(words)
                in_docs[lang, source].update(found)
                held += len(terms)
                if held > HELD_TERMS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    texts = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    parts = texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of all occurrences, in steps of 1 / `SCALE`, exactly rounded down, plus one step."""
    grown = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", grown, (total + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """How much two shares of a word differ: (p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """`share` of many counts; three decimal places at a time, so that 64 bits suffice."""
    whole, rest = np.divmod(n + 2, total + 2 * terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digits
    return whole + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merged_difference(one: tuple, other: tuple, terms: int) -> int:
    """What the words of two (ids, counts, total) lists add to a pair's difference beyond absent words.

    The shorter sorted list leaps through the longer one; words of both are priced with
    both counts, words of one side against the other side's share of an absent word.
    """
    if len(one[0]) > len(other[0]):
        one, other = other, one
    none = np.zeros(1, np.int64)
    absent_one, absent_other = (_shares(none, total, terms) for _, _, total in (one, other))
    p, q = _shares(one[1], one[2], terms), _shares(other[1], other[2], terms)
    if len(other[0]):
        at = np.minimum(np.searchsorted(other[0], one[0]), len(other[0]) - 1)
        both = other[0][at] == one[0]
    else:
        at, both = np.zeros(len(one[0]), np.int64), np.zeros(len(one[0]), bool)
    alone = np.ones(len(q), bool)
    alone[at[both]] = False
    added = (
        _differences(p[both], q[at[both]]).sum()
        + _differences(p[~both], absent_other).sum()
        + _differences(absent_one, q[alone]).sum()
    )
    return int(added - (len(p) + alone.sum()) * _differences(absent_one, absent_other)[0])


def _price(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
    """One pair task: a block of words of two sources, either of which may have none."""
    facts = one if one.num_rows else other
    terms, *totals = (facts.column(c)[0].as_py() for c in ("terms", "first_total", "second_total"))

    def side(table: pa.Table, total: int) -> tuple:
        if not table.num_rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), total
        words = table.column("words").combine_chunks().flatten()
        return words.field("id").to_numpy(), words.field("n").to_numpy(), total

    value = merged_difference(side(one, totals[0]), side(other, totals[1]), terms)
    lang, first, second = (k.as_py() for k in key[:3])
    return pa.table({"lang": [lang], "first": [first], "second": [second], "added": [value]})


class Vocabularies:
    """Word counts of every source of a corpus, ready to be compared.

    ``docs`` has text, lang and source; null stands for '', so a null and an empty name are
    one source.  Words in fewer than ``least_docs`` documents of a language are left
    out.  Sources without words are compared too.  Other columns play no part, and repeated rows count each.
    """

    def __init__(self, docs: DataFrame, least_docs: int = LEAST_DOCS, block_terms: int | None = None):
        shared_dir(docs.sparkSession)
        self.block_terms = block_terms or BLOCK_TERMS
        same = Window.partitionBy("lang", "term")
        counts = count_terms(docs).withColumns({
            "in_docs": F.sum("docs").over(same),
            "in_lang": F.sum("n").over(same),
            "leads": (F.row_number().over(same.orderBy("source")) == 1).cast("long"),
        })
        self.counts = counts.where(F.col("in_docs") >= least_docs).select(
            "lang", "source", F.col("term").cast("string").alias("term"), "n", "in_lang", "leads"
        ).checkpoint()
        names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
        found = self.counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("leads").alias("leads"))
        groups = docs.select(*names).distinct().join(found, ["lang", "source"], "left").na.fill(0, ["total", "leads"])
        whole = Window.partitionBy("lang")
        self.groups = groups.select(
            "lang", "source", "total", F.sum("total").over(whole).alias("lang_total"), F.sum("leads").over(whole).alias("terms")
        ).checkpoint()

    def pairs(self) -> DataFrame:
        """(lang, source, item, value): how much each source differs from every other one of its language."""
        one = self.groups.select("lang", F.col("source").alias("first"), F.col("total").alias("first_total"), "terms")
        other = self.groups.select("lang", F.col("source").alias("second"), F.col("total").alias("second_total"))
        tasks = one.join(other, "lang").where(F.col("first") < F.col("second"))

        blocks = F.floor(F.col("terms") / self.block_terms) + 1
        words = self.counts.join(self.groups.select("lang", "source", "terms"), ["lang", "source"]).withColumn(
            "block", F.pmod(F.xxhash64("term"), blocks)
        )
        number = F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long")
        # a block bounds how many words one list holds
        lists = words.withColumn("id", number).groupBy("lang", "source", "block").agg(
            F.sort_array(F.collect_list(F.struct("id", "n"))).alias("words")
        )
        keys = ["lang", "first", "second", "block"]
        columns = [*keys, "terms", "first_total", "second_total", "words"]
        # an alias for every column keeps the two sides apart
        sides = [
            lists.withColumnRenamed("source", name).join(tasks, ["lang", name])
            .select(*[F.col(c).alias(c) for c in columns]).groupBy(*keys)
            for name in ("first", "second")
        ]
        priced = sides[0].cogroup(sides[1]).applyInArrow(_price, "lang string, first string, second string, added long")
        added = priced.groupBy("lang", "first", "second").agg(F.sum("added").alias("added"))
        never = [share(F.lit(0).cast("long"), F.col(f"{name}_total"), F.col("terms")) for name in ("first", "second")]
        absent = F.when(F.col("terms") > 0, F.col("terms") * difference(*never)).otherwise(0)
        valued = tasks.join(added, ["lang", "first", "second"], "left").select(
            "lang", "first", "second", (absent + F.coalesce("added", F.lit(0))).cast("long").alias("value")
        )
        # the difference is the same both ways
        ends = F.explode(F.array(F.struct(F.col("first").alias("source"), F.col("second").alias("item")),
                                 F.struct(F.col("second").alias("source"), F.col("first").alias("item"))))
        return valued.select("lang", ends.alias("_ends"), "value").select("lang", "_ends.source", "_ends.item", "value")

    def terms(self) -> DataFrame:
        """(lang, source, item, value): the words that a source uses more than its language does."""
        words = self.counts.join(self.groups, ["lang", "source"])
        words = words.withColumns({
            "p": share(F.col("n"), F.col("total"), F.col("terms")),
            "q": share(F.col("in_lang"), F.col("lang_total"), F.col("terms")),
        }).where(F.col("p") > F.col("q"))
        return words.select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))


def ranked(values: DataFrame) -> DataFrame:
    """``values`` with each row's rank in its source, the largest first, ties by item."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source of every language: all other sources by difference, and the words that set it apart."""
    found = Vocabularies(read_table(spark, data_dir, "documents").select("text", "lang", "source"))
    pairs = ranked(found.pairs()).withColumn("part", F.lit("pair"))
    terms = ranked(found.terms()).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
