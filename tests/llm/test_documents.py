"""Document operators against plain Python on small tables."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barworks.llm import credentials, decontamination, mixing, quality, repeats, similar, tokens
from tests.llm import brute


def varied_texts(seed: int, n: int) -> list:
    """Texts that share passages, near copies, copies, repeated bytes, null and empty ones."""
    draw = random.Random(seed)
    shared = [brute.sentence(1000 + i, 40) for i in range(4)]
    texts = [None, "", "x" * 350, brute.sentence(5, 90)]
    for i in range(n):
        parts = [brute.sentence(seed * 100 + i, draw.randint(1, 60)), draw.choice(shared), "é" * draw.randint(0, 80)]
        texts.append(draw.choice(["", " "]).join(parts[: draw.randint(1, 3)]))
    edited = texts[3].split(" ")
    for i in range(6):
        texts.append(" ".join(edited[:i] + ["changed"] + edited[i + 1 :]))
    return texts + [texts[5]] * 3


@pytest.mark.parametrize("chunk_bytes", [1_000, 1 << 20])
def test_repeats_are_removed_to_the_byte(spark, chunk_bytes):
    texts = varied_texts(7, 40)
    ids = random.Random(3).sample(range(1000), len(texts))
    seen, expected = {}, {}
    for i, text in sorted(zip(ids, texts)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if seen.setdefault(data[p : p + 100], (i, p)) != (i, p):
                gone[p : p + 100] = b"\1" * 100
        expected[i] = (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(data, gone) if not g))
    docs = spark.createDataFrame(brute.rows(texts, ids), brute.SCHEMA)
    got = {r[0]: (r[2], r[3], bytes(r[4])) for r in repeats.remove_repeats(docs, chunk_bytes).collect()}
    assert got == expected


def test_merging_runs_gives_the_sorted_order_and_common_prefixes():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choice(b"ab") for _ in range(100)) for _ in range(n)) for n in (0, 5, 1, 9, 30)]
    runs[1][2:2] = [runs[4][3]]
    runs[1].sort()
    coded = []
    for run in runs:
        shared = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(run, run[1:])] if run else []
        coded.append(repeats.Run(bytes(shared), bytes(100 - s for s in shared), b"".join(x[s:] for x, s in zip(run, shared))))
    source, shared = repeats.merge_runs(coded)
    at = [iter(run) for run in runs]
    merged = [next(at[s]) for s in source]
    assert merged == sorted(sum(runs, []))
    assert shared[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_similar_documents_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 3)  # clusters are compared in several blocks
    texts = varied_texts(9, 30)
    sets = []
    for text in texts:
        w = brute.words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = defaultdict(set), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) / len(a | b) >= 0.8:
                links[i].add(j)
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    docs = spark.createDataFrame(brute.rows(texts), brute.SCHEMA)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar.similar_classes(docs).collect()}
    assert got == {i + 1: (group[i] + 1, len(links[i])) for i in range(len(texts))}
    assert sorted(r["doc_id"] for r in similar.keep_one_of_each(docs).collect()) == sorted({g + 1 for g in group})


def test_copies_without_words_share_a_class(spark):
    texts = ["-- * --", "-- * --", "-- + --", " ", "", "", None, None, "-- * --"]
    docs = spark.createDataFrame(brute.rows(texts), brute.SCHEMA)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar.similar_classes(docs).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 9: (1, 2)} | {i: (i, 0) for i in range(3, 9)}
    assert sorted(r["doc_id"] for r in similar.keep_one_of_each(docs).collect()) == [1, 3, 4, 5, 6, 7, 8]


def test_bands_reach_the_recall():
    bands, rows = similar.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_benchmark_windows_are_found_word_by_word(spark, block_bytes):
    items = [(3, brute.sentence(50, 30)), (12, brute.sentence(51, 12)), (4, "Only THREE words"), (None, brute.sentence(52, 15)), (5, None)]
    text = [brute.sentence(50, 30).split(), brute.sentence(51, 12).split()]
    texts = [
        " ".join(text[0][5:18]) + ", " + brute.sentence(60, 9), "so only three, WORDS!", brute.sentence(61, 50),
        " ".join(text[0][:9]), " ".join(text[1] + text[0]), brute.sentence(52, 15), None,
    ]
    found = decontamination.find_passages(
        spark.createDataFrame(brute.rows(texts), brute.SCHEMA), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes
    )
    got = {r["doc_id"]: (r["hit_ranges"], sorted(r["hit_items"])) for r in found.collect()}
    assert got == {
        1: ([[0, 13]], [3]), 2: ([[1, 4]], [4]), 3: ([], []), 4: ([], []), 5: ([[0, 42]], [3, 12]), 6: ([[0, 15]], []), 7: ([], []),
    }


def test_short_benchmark_items_drop_only_their_copies(spark, scratch):
    items = [(1, "yes"), (2, "Only THREE words"), (3, brute.sentence(50, 30)), (4, "a b a")]
    long = brute.sentence(50, 30).split()
    kept = [
        brute.sentence(61, 50) + " yes", "only three words " + brute.sentence(62, 9), " ".join(long[:9]),
        "yes " * 12 + brute.sentence(63, 12), "a b a b a " + brute.sentence(64, 5), None, "",
    ]
    dropped = ["Yes.", "so only three, WORDS!", brute.sentence(65, 200) + " " + " ".join(long[7:17])]
    docs = spark.createDataFrame(brute.rows(kept + dropped), brute.SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    stage = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    blocks = decontamination.find_passages(docs, benchmark, block_bytes=50).where("not repeats_benchmark")
    assert sorted(r["doc_id"] for r in stage.collect()) == sorted(r["doc_id"] for r in blocks.collect()) == list(range(1, len(kept) + 1))


def test_credentials_have_positions_and_owners(spark):
    # made-up credentials
    common, own = "Aa1" * 9, "Zz9" * 9
    texts = [f"é token: '{own[:12]}' AKIA{'B' * 14} {'0af' * 6}"] + [f"key {common} end"] * 5 + [f"key {own} end", "password=short"]
    table = [(i, t, "en", f"owner{i}", len(t)) for i, t in enumerate(texts)]
    found = credentials.find_credentials(spark.createDataFrame(table, brute.SCHEMA))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["credentials"]] for r in found.collect()}
    assert got[0] == [("assign", 2, 22, True), ("access", 24, 42, True), ("hex", 43, 61, True)]
    assert got[1] == got[7] == [] and got[6] == [("bare", 4, 31, True)]
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_credentials(found).collect()}
    assert masked[0] == "é [credential]' [credential] [credential]" and masked[1] == texts[1]


def test_copied_examples_are_not_masked(spark, scratch):
    # made-up credentials: one that five owners have, and one of a single owner
    texts = ["password = example12345678"] * 5 + ["password = abcdefgh12345678 or example12345678"]
    table = [(i, t, "en", f"owner{i}", len(t)) for i, t in enumerate(texts)]
    masked = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(table, brute.SCHEMA), scratch)
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == dict(enumerate(texts[:5] + ["[credential] or example12345678"]))


def test_mix_meets_its_targets_and_repeats(spark):
    texts = [brute.sentence(i, 20 + i % 50) for i in range(900)]
    table = [(i, t, "en", None if i % 10 == 0 else "abbbbbccd"[i % 9], 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(table, brute.SCHEMA)
    out = mixing.mix_sources(docs, shard_words=5_000).collect()
    again = mixing.mix_sources(docs.repartition(7), shard_words=5_000).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in out) == sorted((r["doc_id"], r["taken"]) for r in again)
    taken, targets, sizes = defaultdict(int), {}, {}
    for r in out:
        assert r["size"] == len(r["text"].split()) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]], sizes[r["source"]] = r["target"], r["source_size"]
    expected, left = {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2)))
    total = 1.5 * sum(sizes.values())
    while left:
        level = (total - sum(expected.values())) / sum(left.values())
        full = [s for s, w in left.items() if w * level > 2 * sizes[s]]
        expected |= {s: 2 * sizes[s] if full else left[s] * level for s in full or left}
        left = {s: w for s, w in left.items() if s not in expected}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS for s in targets)


def test_seats_go_to_the_highest_quotients(spark):
    weights = [53, 24, 23, 7, 0, 7]
    claims = spark.createDataFrame([(i, float(w), 11) for i, w in enumerate(weights)], "tie int, w double, seats int")
    quotients = sorted((-w / (2 * s + 1), i) for i, w in enumerate(weights) for s in range(20) if w)[:11]
    got = {r["tie"]: r["quota"] for r in mixing.apportion(claims, [], "w", "seats").collect()}
    assert got == {i: sum(1 for _, j in quotients if i == j) for i in range(len(weights))}


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = varied_texts(4, 20) + ["It's '' don''t İs ΑΣ", "a<|endoftext|>b", "\x1c x ý", "12ab½² 'S", "日本語 é", "The  quick\nfox!"]
    library = Tokenizer.from_file(path)
    expected = {i + 1: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(brute.rows(texts), brute.SCHEMA)
    assert {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, path).collect()} == expected


def test_quality_model_learns_single_features_and_pairs():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6000, 4))
    odds = 2 * np.sin(2 * x[:, 0]) + 3 * np.sign(x[:, 1] * x[:, 2])
    y = (draw.random(len(x)) < 1 / (1 + np.exp(-odds))).astype(float)
    model = quality.AdditiveModel().fit(x[:4000], y[:4000])
    assert (1, 2) in model.pairs
    right = ((model.score(x[4000:]) > 0.5) == y[4000:]).mean()
    best = ((odds[4000:] > 0) == y[4000:]).mean()
    assert right > best - 0.04


def test_quality_scores_on_held_out_labels(spark, sf001):
    scored = quality.quality_scores(spark, sf001).where("held_out")
    known = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert ((known["predicted"] == known["quality"]).mean()) > 0.95
    assert scored.where(F.col("score").isNull()).count() == 0


def test_benchmark_report_equals_plain_python(spark, scratch, monkeypatch):
    draw = random.Random(21)
    shared = [brute.sentence(2000 + i, draw.choice([3, 9, 10, 25])) for i in range(12)]
    items = [(i, " ".join(draw.choices(shared, k=2))) for i in range(10)] + [(20, shared[0]), (21, ""), (22, None), (5, shared[1]), (None, shared[2])]
    texts = [None, "", "-"] + [" ".join([brute.sentence(i, draw.randint(0, 30)), *draw.choices(shared, k=draw.randint(0, 5))]).upper() for i in range(60)]
    texts += [texts[9]] * 4
    spark.createDataFrame(brute.rows(texts), brute.SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = set()
    for doc, text in enumerate(texts, 1):
        words, hit, found = brute.words(text), set(), set()
        for item, passage in items:
            own = brute.words(passage)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        ids = ",".join(sorted(str(i) for i in found - {None}))
        expected.add((doc, len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    assert {tuple(r) for r in decontamination.benchmark_overlap(spark, scratch).collect()} == expected
    # a benchmark that does not fit one task gives the same rows
    monkeypatch.setattr(decontamination.find_passages, "__defaults__", (10, 300))
    assert {tuple(r) for r in decontamination.benchmark_overlap(spark, scratch).collect()} == expected


def test_texts_that_share_a_template_are_no_candidates(spark):
    template = brute.sentence(1, 120)
    texts = [f"{template} {brute.sentence(100 + i, 90)}" for i in range(400)]
    texts += [texts[0].replace(" ", f" new{i} ", 1) for i in range(3)]  # near copies of the first
    bands, rows = similar.choose_bands(similar.SIMILARITY, similar.RECALL)
    names, keys, sketches = similar.signatures([t.encode() for t in texts], 5, bands, rows)
    sets = spark.createDataFrame(list(zip(range(len(names)), keys, map(bytearray, sketches))), "node long, bands array<long>, sketch binary")
    values = [k for found in keys for k in found]
    assert len(values) - len(set(values)) > 400  # the bands alone bring most of them together
    least = similar.least_agreeing(bands * rows, similar.SIMILARITY, similar.RECALL)
    found = similar.candidate_clusters(sets, least).collect()
    assert sorted(r["node"] for r in found) == [0, 400, 401, 402] and {r["component"] for r in found} == {0}


def test_hot_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SKETCHES", 3)
    # one band value for all; sketches in five groups
    rows = [(i * 7, [1], bytearray([i % 5] * 20)) for i in range(40)]
    found = similar.candidate_clusters(spark.createDataFrame(rows, "node long, bands array<long>, sketch binary"), 20)
    assert {r["node"]: r["component"] for r in found.collect()} == {i * 7: i % 5 * 7 for i in range(40)}
