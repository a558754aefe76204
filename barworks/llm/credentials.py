"""Find credentials in texts and tell live ones from widely copied examples.

Patterns give the candidates.  How many distinct owners and repositories hold the
same value, counted over the whole corpus, then separates the strings of a
tutorial that everybody pastes from a credential that only its owner has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.llm.texts import free_names
from barworks.session import shared_dir
from barworks.sources.tables import read_table


class Pattern(NamedTuple):
    """Matches of ``regex`` whose ``group`` has ``least`` characters or more."""

    kind: str
    regex: str
    group: int
    least: int


BASE = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    # a run either has the length from its first character on or never has it
    Pattern("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Pattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
# A long run of key characters that mixes digits, upper and lower case: a key only
# if no more than a few owners have it.
BARE = Pattern("bare", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
COMMON_OWNERS = 3  # more owners than this make a value a copied example
COMMON_REPOSITORIES = 100  # and so do more repositories, whoever owns them
BLOCK_CHARS = 1 << 14  # of a text that are masked together


def matches_of(text: Column, pattern: Pattern, rank: int) -> Column:
    """The matches of ``pattern`` in order: what lies between them, how long they are, and whether they count.

    The text between matches and the matches themselves give the positions, so
    the text is searched as a whole and matches keep the order and the extent
    that the pattern gives them.
    """
    regex = F.lit(pattern.regex)
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern.regex, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, pattern.group).alias("value"),
    )

    def piece(p: Column, place: Column) -> Column:
        value = p["value"]
        counts = F.length(value) >= pattern.least
        if pattern is BARE:
            counts = counts & value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
        return F.struct(
            F.lit(rank).alias("rank"), F.lit(pattern.kind).alias("kind"), place.alias("place"), p["gap"].alias("gap"),
            F.length(p["match"]).alias("length"), F.coalesce(counts, F.lit(False)).alias("counts"),
            F.xxhash64(value, F.length(value)).alias("value"),
        )

    kind = "struct<rank:int,kind:string,place:int,gap:int,length:int,counts:boolean,value:bigint>"
    # most texts have no match and skip the positions
    return F.when(text.rlike(pattern.regex), F.transform(pieces, piece)).otherwise(F.array().cast(f"array<{kind}>"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id",
    common_owners: int = COMMON_OWNERS, common_repositories: int = COMMON_REPOSITORIES,
) -> DataFrame:
    """``docs`` with ``credentials``: array<struct<start, rank, kind, end, owners, repositories, live>>.

    The spans lie in order of start, then kind (assign, access, hex, bare), as
    code points with an exclusive end.  ``owners`` and ``repositories`` count the
    distinct holders of the value in the corpus (a null holder counts as none, so
    a value that only null holders have has 0).  A value with at most
    ``common_owners`` owners and ``common_repositories`` repositories is ``live``; base patterns are reported either way, a
    bare key only if it is live.  Null and empty texts have no spans; repeated
    rows get the same spans, and a repeated repository counts once.  A column
    that is already named credentials is replaced.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("credentials")
    text = F.col("text")
    key = ["_doc", "_text", "owner", "repository"]
    matches = F.concat(*[matches_of(text, p, i) for i, p in enumerate([*BASE, BARE])]).alias("matches")
    # a running sum over the matches of a text gives their positions; repeated rows count once
    before = Window.partitionBy(*key, "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before).cast("int")
    found = (
        docs.where("text is not null")
        .select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), matches)
        .select(*key, F.explode("matches").alias("match"))  # only now, so that no match carries its text along
        .select(*key, "match.*").repartition("_doc", "_text").distinct()
        .withColumn("end", end).where("counts")
        .select(*key, F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "kind", "end", "value").alias("span"))
        .checkpoint()
    )
    # distinct holders in two steps, so that a value half of the corpus has is counted in many tasks
    def holders(column: str) -> DataFrame:
        return found.groupBy("span.value", column).agg(F.lit(1)).groupBy("value").agg(F.count(column).alias(f"{column}_count"))

    known = holders("owner").join(holders("repository"), "value")
    live = (F.col("owner_count") <= common_owners) & (F.col("repository_count") <= common_repositories)
    span = F.struct("span.start", "span.rank", "span.kind", "span.end", F.col("owner_count").alias("owners"), F.col("repository_count").alias("repositories"), live.alias("live"))
    spans = (
        found.withColumn("value", F.col("span.value")).join(known, "value")
        .where(live | (F.col("span.kind") != BARE.kind))
        .groupBy("_doc", "_text")
        .agg(F.array_sort(F.collect_set(span)).alias("credentials"))
    )
    # hashed before the join, so that texts stay where they are unless they are asked for
    key, doc, hashed = free_names(docs, "_key", "_doc", "_text")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (F.col(key) == F.col(hashed))
    none = F.array().cast(spans.schema["credentials"].dataType)
    spans = spans.withColumnsRenamed({"_doc": doc, "_text": hashed})
    return keyed.join(spans, same, "left").select(*docs.columns, F.coalesce("credentials", none).alias("credentials"))


def mask_credentials(docs: DataFrame, mask: str = "[credential]") -> DataFrame:
    """``docs`` of `find_credentials` with every span replaced in ``text``, and ``n_chars`` renewed if there is one.

    Spans that overlap become one mask.  Texts without spans stay as they are.
    """
    text = F.col("text")
    block_of = F.transform("credentials", lambda s: F.floor(s["start"] / BLOCK_CHARS).cast("int"))

    def cover(block: Column, first: Column):
        """One more span of a block whose first character is number ``first`` of the text."""
        def step(state: Column, span: Column) -> Column:
            gap = F.substr(block, state["at"] - first + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
            )

        return step

    def masked(parts: Column) -> Column:
        def add_block(state: Column, block: Column) -> Column:
            # spans lie in order of start, so those of a block are neighbours
            number, first = block["number"], block["number"] * BLOCK_CHARS
            place = F.array_position(parts["block_of"], number).cast("int")
            n = F.size("credentials") + 2 - place - F.array_position(parts["from_last"], number).cast("int")
            own = F.when(place > 0, F.slice("credentials", place, n)).otherwise(F.slice("credentials", 1, 0))
            begin = F.struct(F.greatest(state["at"], first).alias("at"), F.lit("").alias("out"))
            done = F.aggregate(own, begin, cover(block["text"], first), lambda s: F.struct(
                s["at"].alias("at"), F.concat(s["out"], F.substr(block["text"], s["at"] - first + 1)).alias("out")
            ))
            return F.transform(F.array(done), lambda d: F.struct(d["at"].alias("at"), F.array_append(state["out"], d["out"]).alias("out")))[0]

        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(parts["blocks"], begin, add_block, lambda s: F.array_join(s["out"], ""))

    # a long text is masked block by block: a character far into it takes long to reach
    blocks = F.transform(
        F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK_CHARS), 0), lambda t, i: F.struct(i.alias("number"), t.alias("text"))
    )
    parts = F.struct(blocks.alias("blocks"), block_of.alias("block_of"), F.reverse(block_of).alias("from_last"))
    masked = F.transform(F.array(parts), masked)[0]
    changed = F.size("credentials") > 0
    # one after the other: the new length is that of the new text
    docs = docs.withColumn("text", F.when(changed, masked).otherwise(text))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document, with digests to compare runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    spans = F.col("credentials")
    base = F.filter(spans, lambda s: s["kind"] != BARE.kind)
    return find_credentials(docs).select(
        "doc_id",
        *[_count(spans, p.kind).alias(f"n_{p.kind}") for p in BASE],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )
