"""The reports on whole sample tables, digests and column names included, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from barworks.llm import credentials, neighbours, repeats, tokens
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sample():
    return os.path.join(data_root(), "sf0.001")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def sha256(text: bytes | str) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_documents_without_repeats(spark, sample):
    seen, expected = {}, {}
    for doc in sorted(read(sample, "documents"), key=lambda d: d["doc_id"]):
        data = (doc["text"] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if seen.setdefault(data[p : p + 100], (doc["doc_id"], p)) != (doc["doc_id"], p):
                gone[p : p + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc["doc_id"]] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept))
    found = repeats.documents_without_repeats(spark, sample)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert sum(e[1] for e in expected.values()) > 1000


BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile("[0-9a-f]+"), 16),
}


def test_document_credentials(spark, sample):
    expected = {}
    for doc in read(sample, "documents"):
        spans = []
        for order, (kind, (pattern, least)) in enumerate(BASE.items()):
            for m in pattern.finditer(doc["text"] or ""):
                if len(m[2] if kind == "assign" else m[0]) >= least:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        names = [name for *_, name in sorted(spans)]
        expected[doc["doc_id"]] = (*(sum(n.startswith(kind) for n in names) for kind in BASE), sha256(",".join(names)), names)
    found = {r["doc_id"]: r for r in credentials.document_credentials(spark, sample).collect()}
    assert set(found) == set(expected) and any(e[4] for e in expected.values())
    for doc_id, (*figures, names) in expected.items():
        row = found[doc_id]
        assert [row[c] for c in ("n_assign", "n_access", "n_hex", "base_sha256")] == figures
        assert set(names) <= set(row["spans"].split(","))  # spans of further kinds may lie between


def test_token_counts(spark, sample):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for doc in read(sample, "documents"):
        text = doc["text"] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        expected[doc["doc_id"]] = (len(text.encode()), n, n > 2048)
    found = tokens.token_counts(spark, sample).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_similar_vectors(spark, sample):
    rows = [r for r in read(sample, "embeddings") if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    steps = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], dtype=float)).astype(int) for r in rows}
    expected = set()
    for q in (i for i in steps if i % 50 == 0):
        best = sorted((-int(steps[q] @ v), i) for i, v in steps.items() if i != q and len(v) == len(steps[q]))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = neighbours.similar_vectors(spark, sample)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and {tuple(r) for r in found.collect()} == expected


def test_bounds_rule_out_cells_of_grouped_vectors():
    draw = np.random.default_rng(3)
    centres = 100 * np.linalg.qr(draw.normal(size=(16, 16)))[0]
    x = np.repeat(centres, 50, axis=0) + draw.normal(size=(800, 16))
    ids = np.arange(len(x))
    pivots = np.concatenate([ids[i::50] for i in range(5)])  # five of each group
    cells = neighbours.Cells(pivots, x[pivots])
    cell, distance = cells.nearest(x)
    held = np.unique(cell)
    cells.measured(held, np.bincount(cell)[held], np.array([distance[cell == c].max() for c in held]))
    needed = cells.needed(ids, x, 4)
    assert (needed @ cells.sizes).mean() < 0.1 * len(x)
    for q in range(0, 800, 37):
        scores = np.where(ids == q, -np.inf, x @ x[q])
        assert needed[q, cell[np.argsort(-scores)[:4]]].all()
