"""Word splitting and 64-bit hashes of word sequences, in numpy.

A word is a run of characters other than space and the controls \\t \\n \\v \\f \\r.
On UTF-8 bytes these are exactly the separators of ``bytes.split()``.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One hash per word of ``text``; ``fold_case`` ignores the case of A-Z."""
    data = (text or "").encode("utf-8")
    words = (data.lower() if fold_case else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by doubling the span."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, size = None, 0, words, 1
    while True:
        if width & size:
            part = block[done:done + n]
            out = part.copy() if out is None else out * np.uint64(pow(_BASE, size, _MASK + 1)) + part
            done += size
        if size * 2 > width:
            return mix(out)
        block = block[:-size] * np.uint64(pow(_BASE, size, _MASK + 1)) + block[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(values).view(np.int64)
