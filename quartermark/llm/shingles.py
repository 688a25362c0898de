"""Word shingling and Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: at least ``percent`` Jaccard similarity of ``words``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size has a single shingle containing all its words.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")

    @property
    def threshold(self) -> float:
        """The minimum Jaccard similarity of a near-duplicate pair."""
        return self.percent / 100

    def shingles(self, data: bytes) -> set[bytes]:
        """Return the full shingle set of a UTF-8 text."""
        words = data.lower().split()
        shifted = (words[start:] for start in range(min(self.words, len(words))))
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def hashes(self, data: bytes) -> np.ndarray:
        """Return the shingles of a UTF-8 text as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(len(word_hashes) - self.words, 0) + 1
        hashes = np.zeros(n_shingles, np.uint64)
        for start in range(min(self.words, len(word_hashes))):
            hashes = (
                hashes ^ hashes >> 32 ^ word_hashes[start : start + n_shingles]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, using exact arithmetic."""
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )
