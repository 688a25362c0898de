"""Minimizer-based text segmentation, so that identical byte windows are shuffled to the same task.

A window's anchor (its minimizer) is the minimum hash among its ``reach`` substrings of length
``window - reach + 1``. It depends only on the window's bytes. Adjacent windows usually share an
anchor, and each such run of windows forms a segment. Every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15

# The number of windows hashed per block, and the maximum number of windows per segment.
_BLOCK_WINDOWS = 1 << 15
_SEGMENT_WINDOWS = 1 << 10


class Segmenter:
    """Splits texts into segments for a given window length and reach."""

    def __init__(self, window: int, reach: int):
        self._window, self._reach = window, reach
        size = _BLOCK_WINDOWS + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def segments(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield segment anchors, start offsets, sizes and repeat flags, one block at a time.

        A segment is flagged if its anchor occurs in it more than once. Only flagged segments can
        contain duplicate windows.
        """
        symbols = np.frombuffer(data, np.uint8)
        for offset in range(0, len(data) - self._window + 1, _BLOCK_WINDOWS):
            hashes = self._hashes(
                symbols[offset : offset + _BLOCK_WINDOWS + self._window - 1]
            )
            positions = self._least_places(hashes)
            anchors = hashes[positions]
            bounds = np.concatenate(
                ([0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)])
            )
            if np.diff(bounds).max() > _SEGMENT_WINDOWS:
                runs = zip(bounds[:-1], bounds[1:], strict=True)
                split_points = [
                    np.arange(start, end, _SEGMENT_WINDOWS) for start, end in runs
                ]
                bounds = np.concatenate([*split_points, bounds[-1:]])
            first_windows = bounds[:-1]
            last_windows = bounds[1:] - 1
            sizes = last_windows - first_windows + self._window
            repeat_flags = positions[first_windows] != positions[last_windows]
            yield anchors[first_windows].view(
                np.int64
            ), offset + first_windows, sizes, repeat_flags

    def _hashes(self, symbols: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of every anchor-length substring using prefix sums."""
        length = self._window - self._reach + 1
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._inverses[: len(symbols)], out=prefix_sums[1:])
        return (prefix_sums[length:] - prefix_sums[:-length]) * self._powers[
            length : len(prefix_sums)
        ]

    def _least_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash.

        Positions are packed into the low bits so that the sliding minimum preserves them.
        """
        minima = hashes & ~self._place_mask | self._places[: len(hashes)]
        span = 1
        while step := min(span, self._reach - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return (minima & self._place_mask).view(np.int64)
