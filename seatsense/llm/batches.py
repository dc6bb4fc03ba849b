"""Word positions and hashes of whole Arrow batches of text, computed with numpy.

Texts are never turned into Python strings. All bytes of a slice of documents
are weighted by powers of an odd base and summed up once, so the hash of any
stretch of text is a difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Documents are taken together up to this many bytes; a longer one is a slice of its own.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and document offsets of consecutive slices of a string column; NULL is empty."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


class Words:
    """The words (runs of non-space characters) of one slice of documents.

    ``start`` and ``end`` are byte positions, ``doc`` the document's place in the
    slice and ``hash`` a 64-bit hash, with A-Z lowered if ``lower`` is set.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, lower: bool):
        self.raw, self.offsets, self.documents = raw, offsets, len(offsets) - 1
        inside = np.ones(len(raw) + 2, bool)
        inside[0] = inside[-1] = False
        inside[1:-1] = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        here = inside[1:-1]
        self.start = np.flatnonzero(here & (~inside[:-2] | edge[:-1]))
        self.end = np.flatnonzero(here & (~inside[2:] | edge[1:])) + 1
        self.doc = np.searchsorted(offsets, self.start, "right") - 1
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_LOWERED if lower else _VALUES)[raw] * _power(_BASE, len(raw)), out=self._sums[1:])
        self.hash = self.stretch(self.start, self.end)

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``."""
        return mixed((self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self._sums))[start])

    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.bincount(self.doc, minlength=self.documents)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``size`` words inside one document."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_INVERSE) + self.hash[i:i + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return first, mixed(total[first])


def per_document(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte count over each document."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it is not the first of its kind."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], later[order] = same[:-1] | same[1:], same[:-1]
    return twice, later
