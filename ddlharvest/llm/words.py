"""Word splitting and 64-bit word hashes in numpy, for code that runs inside tasks.

A word is a run of bytes other than the six ASCII white-space characters.
UTF-8 never uses those bytes inside a longer character, so the words of the
encoded text are exactly the words of the text.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
PART = 4096  # bytes of a word that are hashed in one go
SLICE = 1 << 17  # bytes that are widened to 64 bits at a time
_FACTORS = np.random.default_rng(20).integers(0, 2**64, PART, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all of them."""
    out = (values ^ (values >> np.uint64(32))) * _MIX
    out ^= out >> _SHIFT
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def find_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word, and one past its end, in an array of bytes."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def count_characters(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points of each word: its bytes but those that continue a character."""
    inner = np.flatnonzero((raw & 0xC0) == 0x80)
    if not len(inner):
        return ends - starts
    return ends - starts - (np.searchsorted(inner, ends) - np.searchsorted(inner, starts))


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: its bytes times random factors by position, summed.

    Longer words are summed in parts, each with a factor of its own. Memory besides
    the hashes is bounded by SLICE, however long the text or a word is.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    parts = (ends - starts + PART - 1) // PART
    cut = int(parts.max()) > 1
    if cut:
        first = np.cumsum(parts) - parts
        nth = np.arange(int(parts.sum())) - np.repeat(first, parts)
        starts = np.repeat(starts, parts) + nth * PART
        ends = np.minimum(starts + PART, np.repeat(ends, parts))
    sums = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SLICE, "right")))
        lengths = ends[a:b] - starts[a:b]
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        values = raw[place + np.repeat(starts[a:b], lengths)].astype(np.uint64) + np.uint64(1)
        sums[a:b] = np.add.reduceat(values * _FACTORS[place], before)
        a = b
    if cut:
        sums = np.add.reduceat(sums * (mixed(nth.astype(np.uint64)) | np.uint64(1)), first)
    return mixed(sums)


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of `length` words, one per start position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _MIX
        out ^= out >> _SHIFT
        out += hashes[k : k + n]
    return out
