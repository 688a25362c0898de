"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

A sketch has a one-byte register for each of 256 buckets. Each register encodes its bucket's minimum
hash as a four-bit leading-zero count and the next four mantissa bits. Zero marks an empty bucket.
"""

import numpy as np

REGISTERS = 256

_BUCKET_BITS = 8
_MANTISSA_BITS = 4
_MAX_ZEROS = 14

# A band's registers and its index must fit in one 64-bit key.
_MAX_BAND_REGISTERS = 7

# Maximum false negative rate for a pair exactly at the threshold. Bands are as wide as this allows.
_MISS_RATE = 1e-5

# Reject a pair only if its estimate is this many standard errors below the threshold.
_DEVIATIONS = 5


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers of a set from its sorted 64-bit hashes."""
    buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    min_hashes = hashes[bucket_starts] << _BUCKET_BITS
    leading_zeros = (_MAX_ZEROS - np.frexp(min_hashes >> (64 - _MAX_ZEROS))[1]).astype(
        np.uint64
    )
    mantissas = (
        min_hashes << np.minimum(leading_zeros + 1, _MAX_ZEROS) >> (64 - _MANTISSA_BITS)
    )
    registers = np.zeros(REGISTERS, np.uint8)
    registers[buckets[bucket_starts]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissas
    return registers


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    return REGISTERS * (
        _register_probabilities(left_sizes) * _register_probabilities(right_sizes)
    ).sum(axis=-1)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's collision-corrected Jaccard estimate and number of occupied buckets."""
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_matches = n_occupied - np.count_nonzero(left ^ right, axis=-1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return (n_matches - collisions) / (n_occupied - collisions), n_occupied


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of pairs whose estimate reaches the threshold within the margin of error."""
    estimate, n_occupied = estimate_jaccard(left, left_sizes, right, right_sizes)
    standard_error = np.sqrt(threshold * (1 - threshold) / n_occupied)
    return estimate >= threshold - _DEVIATIONS * standard_error - 1 / n_occupied


class LshBanding:
    """Splits sketches into bands so that pairs meeting ``threshold`` almost always share one."""

    def __init__(self, threshold: float):
        widths = range(1, _MAX_BAND_REGISTERS + 1)
        valid_widths = (
            n for n in widths if (1 - threshold**n) ** (REGISTERS // n) <= _MISS_RATE
        )
        self.width = max(valid_widths, default=1)
        self.bands = REGISTERS // self.width
        # Entry (j, i) ranks bucket j as a source for filling bucket i and stores j in its low byte.
        ranks = np.random.default_rng(0).random((REGISTERS, REGISTERS)) - np.eye(
            REGISTERS
        )
        ranks = ranks.argsort(axis=0).argsort(axis=0)
        self._donors = (ranks << 8 | np.arange(REGISTERS)[:, None]).astype(np.uint16)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for the sketch of a non-empty set.

        Empty registers are filled from others in a fixed random order (optimal densification).
        Otherwise, all short texts would collide on their empty bands.
        """
        dense = registers[self._donors[registers > 0].min(axis=0) & 0xFF]
        keys = np.zeros((self.bands, 8), np.uint8)
        keys[:, : self.width] = dense[: self.bands * self.width].reshape(self.bands, -1)
        keys[:, -1] = np.arange(self.bands)
        return keys.view("<i8").ravel()


def _register_boundaries() -> np.ndarray:
    """Return the hash values, normalized to [0, 1], at which a register's value changes."""
    exponent_bounds = np.append(0, 2.0 ** np.arange(-_MAX_ZEROS, 1))
    lower_bounds = np.linspace(
        exponent_bounds[:-1],
        exponent_bounds[1:],
        1 << _MANTISSA_BITS,
        endpoint=False,
        axis=1,
    )
    return np.append(lower_bounds, 1)


# Log probability that an element does not hash into a given bucket below each boundary.
_LOG_MISS_PROBABILITIES = np.log1p(-_register_boundaries() / REGISTERS)


def _register_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each non-empty register value for sets of the given sizes."""
    return -np.diff(np.exp(np.multiply.outer(sizes, _LOG_MISS_PROBABILITIES)), axis=-1)
