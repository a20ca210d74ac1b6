"""Vectorised hashes of words and word n-grams over many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. A run of texts is joined into one buffer, so that numpy works on megabytes per call rather
than on words, and a word or n-gram never spans two texts. Hashes are 64-bit polynomial (Rabin-Karp)
sums taken from running totals, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


@lru_cache(maxsize=1)
def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(_SPACES)] = True
    return table


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse for i < n, modulo 2 ** 64; grown on demand and reused."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        grown = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(grown)
    return _powers[0][:n], _powers[1][:n]


class Words:
    """Words of several texts: `start` and `end` are byte positions in `data`, `hash` identifies a
    word's bytes, and text i owns words `first[i]` to `first[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        gap = _is_space()[raw]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        self.start, self.end = edges[0::2], edges[1::2]
        powers, inverse = _power_tables(len(raw) + 1)
        totals = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[raw] * powers[:-1], out=totals[1:])
        self.hash = mix((totals[self.end] - totals[self.start]) * inverse[self.start])
        stops = np.cumsum([len(t) + 1 for t in texts]) if len(texts) else np.zeros(0, np.int64)
        self.first = np.concatenate(([0], np.searchsorted(self.start, stops))).astype(np.int64)
        self.offset = np.concatenate(([0], stops)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; those that reach past the last word are left out.

        An entry that starts less than n words before its text's end mixes two texts; `whole` tells.
        """
        if len(self.hash) < n:
            return np.zeros(0, np.uint64)
        powers, inverse = _power_tables(len(self.hash) + 1)
        totals = np.zeros(len(self.hash) + 1, np.uint64)
        np.cumsum(self.hash * powers[:-1], out=totals[1:])
        return mix((totals[n:] - totals[:-n]) * inverse[: len(totals) - n] + np.uint64(n))

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each entry of `grams(n)` on lie in one text."""
        text = self.text_of()
        return text[n - 1 :] == text[: len(text) - n + 1] if len(text) >= n else np.zeros(0, bool)


def chunks(sizes: Sequence[int], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts, given their sizes, of about `most` bytes each, so that arrays stay small."""
    begin = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield slice(begin, i)
            begin, held = i, 0
        held += size + 1
    if begin < len(sizes):
        yield slice(begin, len(sizes))
