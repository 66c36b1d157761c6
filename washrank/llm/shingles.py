"""Hashed word shingles of a text, computed from its bytes."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SLICE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit avalanche: every input bit changes about half the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, _SLICE), _powers(_INVERSE, _SLICE)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (a run of anything but ASCII white space),
    with A-Z folded to a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    white = np.ones(len(data) + 2, dtype=bool)
    white[1:-1] = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[0::2], edges[1::2]
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SLICE, side="right")))
        span = int(ends[last - 1] - base)
        up, down = (_UP, _DOWN) if span <= _SLICE else (_powers(_FACTOR, span), _powers(_INVERSE, span))
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[base : base + span]] * up[:span], out=sums[1:])
        begin = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[begin]) * down[begin]
        first = last
    return mix(out)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text
    is one shingle, a text without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    steps = mix(np.arange(words, dtype=np.uint64) + np.uint64(words * 1000)) | np.uint64(1)
    total = np.zeros(len(hashes) - words + 1, dtype=np.uint64)
    for i, step in enumerate(steps):
        total += hashes[i : i + len(total)] * step
    total = np.sort(mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0])
