"""The credential report against plain Python, and texts with very many matches.  All credentials are made up."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from barworks.llm import credentials
from tests.llm import brute

PATTERNS = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
BARE = re.compile(r"[A-Za-z0-9+/_-]{24,}")


def test_report_equals_plain_python(spark, scratch):
    draw = random.Random(12)

    def made_up(letters, n):
        return "".join(draw.choice(letters) for _ in range(n))

    shared = [made_up("abcXYZ0189", 30) for _ in range(3)]
    parts = ["password = ", "API_key:'", "tokens=", "AKIA", "é", "\n", "\U0001f600", "secret", " ", "0123456789abcdef", "=", "short=abc"]
    texts = [None, "", "x", "AKIA" + "A" * 14, "AKIA" + "A" * 13] + [shared[0]] * 101
    for _ in range(150):
        pieces = draw.choices(parts + shared, k=draw.randint(0, 12))
        texts.append("".join(p + made_up("aF3_", draw.choice([0, 0, 11, 12, 20])) for p in pieces))
    rows = [(i, t, "en", "one" if i < 110 else f"s{i % 7}", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, brute.SCHEMA).write.parquet(f"{scratch}/documents.parquet")

    owners, repositories = defaultdict(set), defaultdict(set)
    found = {}
    for i, text, _, source, _ in rows:
        base = [(m.start(), rank, kind, m.end(), m[group]) for rank, (kind, regex, group, least) in enumerate(PATTERNS)
                for m in regex.finditer(text or "") if len(m[group]) >= least]
        bare = [(m.start(), 3, "bare", m.end(), m[0]) for m in BARE.finditer(text or "")
                if all(re.search(c, m[0]) for c in ("[0-9]", "[A-Z]", "[a-z]"))]
        found[i] = base, bare
        for span in base + bare:
            owners[span[4]].add(source)
            repositories[span[4]].add(i)

    def joined(spans):
        return ",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in sorted(spans))

    got = {r["doc_id"]: r for r in credentials.document_credentials(spark, scratch).collect()}
    for i, (base, bare) in found.items():
        live = [s for s in bare if len(owners[s[4]]) <= 3 and len(repositories[s[4]]) <= 100]
        counts = [sum(s[2] == kind for s in base) for kind, *_ in PATTERNS]
        assert tuple(got[i])[:6] == (i, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + live))
    # one owner has it in more than a hundred places, so it is no live key
    assert len(owners[shared[0]]) > 0 and got[50]["spans"] == ""


def test_texts_with_very_many_matches(spark):
    draw = random.Random(1)
    text = "é".join("%032x" % draw.getrandbits(128) + " x\n" * draw.randint(0, 9) for _ in range(20_000)) + " secret=" + "x" * 40_000 + " end"
    found = credentials.find_credentials(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"))
    row = credentials.mask_credentials(found).select("text", F.size("credentials").alias("n")).first()
    assert row["n"] == 20_001
    assert row["text"] == re.sub("[0-9a-f]{16,}", "[credential]", text).replace("secret=" + "x" * 40_000, "[credential]")
