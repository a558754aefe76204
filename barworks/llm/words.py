"""Words of many texts at once, as arrays of positions and hashes.

A word is a run of digits, ASCII letters and characters beyond ASCII; A-Z are
lower-cased.  In UTF-8 that can be decided byte by byte, so a slice of texts is
split and hashed by a few array operations instead of a loop over words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0") : ord("9") + 1] = _IN_WORD[ord("a") : ord("z") + 1] = _IN_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """``first[t]`` to ``first[t + 1]`` are the words of text ``t``."""

    data: np.ndarray  # the lower-cased bytes of all texts, each followed by a line break
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrase(self, i: int, n: int) -> bytes:
        """Words ``i`` to ``i + n``, joined by spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[i : i + n], self.ends[i : i + n]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(29)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(texts: list[bytes]) -> Words:
    """The words of ``texts``, in order."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # a polynomial over the bytes of each word, as a difference of running sums
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(data))[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    first = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return Words(data, starts, ends, hashes, first)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words of one text, and the first word of each."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        total = total * _STEP + words.hashes[i : i + count]
    text = words.text_of_word()
    whole = np.flatnonzero(text[:count] == text[n - 1 :])
    return mix(total[whole]), whole


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word n-grams and the text of each; a text of fewer words is one n-gram."""
    hashes, at = windows(words, n)
    text = words.text_of_word()
    hashes, owner = [hashes], [text[at]]
    sizes = np.diff(words.first)
    for k in range(1, n):
        short = np.flatnonzero(sizes == k)
        total = np.full(len(short), k, dtype=np.uint64)
        for i in range(k):
            total = total * _STEP + words.hashes[words.first[short] + i]
        hashes.append(mix(total))
        owner.append(short)
    return np.concatenate(hashes), np.concatenate(owner)
