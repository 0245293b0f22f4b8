"""Word shingles of texts as 64-bit hash sets, and their min-hash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_STEP = 1 << 12


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than ``width`` has its whole word sequence as its one shingle; one without words
    has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = _mixed(mixed + hashes[i : len(words) - span + 1 + i])
    return np.unique(mixed)


def set_key(shingles: np.ndarray) -> bytes | None:
    """A 128-bit key that texts share when their shingle sets are equal; None for an empty set."""
    return xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


class MinHasher:
    """Minima of ``bands * rows`` universal hash functions (odd multipliers), drawn from a fixed seed."""

    def __init__(self, bands: int, rows: int, seed: int = 20) -> None:
        self.bands, self.rows = bands, rows
        self.factor = np.random.default_rng(seed).integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest 32-bit hash of the set under each function."""
        least = np.full(len(self.factor), np.iinfo(np.uint32).max, np.uint32)
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(low), _STEP):
            np.minimum(least, np.multiply.outer(self.factor, low[i : i + _STEP]).min(axis=1), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band; equal keys mean equal minima in that band."""
        grouped = minima.reshape(self.bands, self.rows).astype(np.uint64)
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in grouped.T:
            keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys.view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common, len(a) + len(b) - common
