"""Plain Python versions of what the corpus operators compute, for small tables."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def sentence(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(n))


def rows(texts: list, ids: list | None = None) -> list[tuple]:
    ids = ids or list(range(1, len(texts) + 1))
    return [(i, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, (i, t) in enumerate(zip(ids, texts))]


def odd_documents() -> tuple[list[tuple], str]:
    """Null, empty, very long, repeated and copied texts, with columns named like results."""
    long = sentence(1, 30_000)
    texts = [None, "", "  \n ", long, sentence(2, 60), sentence(2, 60), "one two", "one two", "é" * 300]
    table = rows(texts) + rows([sentence(2, 60)], [5]) + rows([sentence(3, 40), None], [None, None])
    clashing = "size string, score string, name string, bands string, node string, owner string, chunk string, shards string"
    return [(*r[:3], None if n % 4 == 0 else r[3], r[4], *["x"] * 8) for n, r in enumerate(table)], f"{SCHEMA}, {clashing}"
