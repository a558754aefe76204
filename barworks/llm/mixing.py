"""Mix sources of text to target weights, to the word.

Targets are apportioned in equal blocks of words by the Sainte-Laguë method:
first to sources, then to the shards of each source, every time to the highest
quotients.  Within a shard documents lie in a seeded order on a line of words, and
the shard's blocks are taken from a seeded start onwards, around the end as often
as the quota asks.  How much of a document they cover is plain arithmetic, so no
block is ever a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.session import shared_dir
from barworks.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order of name, repeating
SHARE = 1.5  # words of the mix for each word of the corpus
REPEATS = 2  # how often a source may be used at most
BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(claims: DataFrame, group: list[str], weight: str, seats: str) -> DataFrame:
    """``claims`` with ``quota``: whole seats for each row by highest quotients.

    Row i takes its (s + 1)th seat at quotient weight / (2 s + 1); the group's
    ``seats`` go to the highest quotients, ties to the first ``tie``.  Two divisors
    that surely give too few and too many seats leave a few open quotients per
    row, so only those are ranked.  A zero or null weight gets no seat.
    """
    whole = Window.partitionBy(*group)
    ranked = Window.partitionBy(*group).orderBy(F.desc("quotient"), "tie")
    total, rows = F.sum(weight).over(whole), F.count(F.lit(1)).over(whole)
    bounds = claims.withColumns({"_total": total, "_rows": rows})
    few = F.when(
        F.col(seats) > F.col("_rows"),
        F.floor(F.col(weight) * (F.col(seats) - F.col("_rows")) / F.col("_total")),
    ).otherwise(0)
    many = F.ceil(F.col(weight) * (F.col(seats) + F.col("_rows")) / F.col("_total")) + 1
    bounds = bounds.withColumns({"_few": F.coalesce(few, F.lit(0)).cast("long"), "_many": many.cast("long")})
    given = F.sum("_few").over(whole)
    steps = bounds.withColumn("_given", given).withColumn(
        "_seat", F.explode_outer(F.when(F.col(weight) > 0, F.sequence(F.col("_few"), "_many")))
    )
    steps = steps.withColumn("quotient", F.col(weight) / (2 * F.col("_seat") + 1))
    won = (F.row_number().over(ranked) <= F.col(seats) - F.col("_given")) & F.col("_seat").isNotNull()
    steps = steps.withColumn("_won", won.cast("long"))
    return steps.groupBy(*claims.columns).agg((F.first("_few") + F.sum("_won")).alias("quota"))


def source_targets(sizes: DataFrame, weights: tuple, share: float, repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, in words.

    The mix holds ``share`` times all words.  Sources take ``weights`` in order of
    name (code points, null last).  A target stops at ``repeats`` times the source's
    size and the excess goes to the others by weight: filling sources in order of
    size per weight, each gets the smaller of its limit and its part of the rest.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_limit_per_weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(names) - 1) % len(weights) + 1)
    full = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(repeats))
    full = full.withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
    full = full.withColumns({
        "_spent": F.coalesce(F.sum("_limit").over(before), F.lit(0.0)),
        "_weights_left": F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
        "_all": F.sum("source_size").over(Window.partitionBy()) * float(share),
    })
    level = (F.col("_all") - F.col("_spent")) / F.col("_weights_left")
    # from the first source that stays under its limit on, the level is the same for all
    full = full.withColumn("_level", F.when(level <= F.col("_limit_per_weight"), level))
    reached = F.first("_level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    return full.select(
        "source", "source_size", F.coalesce(F.least("_limit", F.col("_weight") * reached), "_limit").alias("target")
    )


def mix_sources(
    docs: DataFrame,
    words: Column | None = None,
    weights: tuple = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with size, source_size, target and taken.

    ``docs`` has doc_id, source and text, or gives the number of ``words`` instead of a
    text.  Its columns are kept, except that those four replace columns of the same
    name.  ``taken`` is how many of a document's words the mix holds,
    repeats counted, and never exceeds ``repeats`` times its size.  A source is cut
    into shards of about ``shard_words``, so a large one is spread over tasks.
    The order within a shard depends on the seed, the id and the size alone; a
    rerun takes the same words.  Empty and null texts have size 0 and are not
    taken; a null source is a source; repeated rows count as documents.
    """
    shared_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    # the row travels as one column, so no name in it can meet a name used here
    docs = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), "doc_id", "source",
        (word_count(F.col("text")) if words is None else words).alias("size"),
    )
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 20))
    cells = docs.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size")).checkpoint()

    sizes = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats).withColumns({
        "shards": F.ceil(F.col("source_size") / shard_words) + 1,
        "blocks": F.round(F.sum("target").over(Window.partitionBy()) / block_words),
        "tie": _named(F.col("source")),
    })
    sources = apportion(targets, [], "target", "blocks").select(
        F.col("tie").alias("_source"), "source_size", "target", "shards", F.col("quota").alias("source_blocks")
    ).checkpoint()
    # one row per source: sent to every task while that is small, joined by key beyond
    sources = F.broadcast(sources) if sources.count() <= 50_000 else sources

    def placed(table: DataFrame, cell: Column) -> DataFrame:
        """Rows with their source's figures and their shard."""
        named = table.withColumn("_source", _named(F.col("source"))).join(sources, "_source")
        return named.withColumn("_shard", F.pmod(cell, F.col("shards")))

    shards = (
        placed(cells, F.col("cell")).groupBy("_source", "_shard", "source_blocks")
        .agg(F.sum("cell_size").alias("shard_size"))
        .withColumn("tie", F.col("_shard"))
    )
    quotas = apportion(shards, ["_source"], "shard_size", "source_blocks").select(
        "_source", "_shard", "shard_size", F.least(F.col("quota") * block_words, F.col("shard_size") * repeats).alias("_words")
    )

    line = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size")
    mixed = placed(docs, cell).join(quotas, ["_source", "_shard"]).withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    length, end = F.col("shard_size"), F.col("_end")
    rounds = F.floor(F.col("_words") / length)
    rest = F.col("_words") - rounds * length
    first = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.ceil(length / block_words)) * block_words

    def covered(start: Column, stop: Column) -> Column:
        return F.greatest(F.least(end, stop) - F.greatest(end - F.col("size"), start), F.lit(0))

    part = covered(first, F.least(first + rest, length)) + covered(F.lit(0), first + rest - length)
    taken = F.when(length > 0, rounds * F.col("size") + part).otherwise(0).cast("long")
    return mixed.select(*[F.col("_row")[c].alias(c) for c in kept], "size", "source_size", "target", taken.alias("taken"))


def _named(source: Column) -> Column:
    """A key for a source that is never null: null sorts apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
