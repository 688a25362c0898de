"""Run-length Burrows-Wheeler transform (BWT) index over the strings in a single task.

See Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020), and Boucher et al., "PHONI: streamed matching statistics with
multi-genome references" (2021).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, with the suffix array sampled at both ends of each run.

    Each string ends in a unique terminator that sorts before all bytes, so no match crosses strings
    and row ``i`` of the sorted suffixes is the end of string ``i``.
    """

    text: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    first_rows: np.ndarray
    last_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, strings: Sequence[bytes]) -> "RunLengthIndex":
        """Index one or more strings. The full suffix array is discarded after sampling."""
        lengths = np.array([len(string) for string in strings])
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.int32
        ) + len(strings)
        text[np.cumsum(lengths + 1) - 1] = np.arange(len(strings))
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        first_rows = np.flatnonzero(_is_run_start(bwt)).astype(np.int32)
        last_rows = np.append(first_rows[1:], np.int32(len(text))) - 1
        samples = suffixes[first_rows], suffixes[last_rows]
        return cls(text, lengths, bwt[first_rows], first_rows, last_rows, *samples)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, for each position, the length of the longest match that starts anywhere else.

        All strings are scanned backwards together, and each step yields (string ids, offsets,
        lengths). A suffix's longest match is with its predecessor or successor in sorted order.
        Inside a run they are preceded by the same byte, so each longest common prefix (LCP) grows
        by one; at a run boundary the LCP comes from the suffix array samples.
        """
        lf_shift, run_lcp_above, run_lcp_below = self._backward_steps()
        string_ids = np.argsort(-self.lengths, kind="stable").astype(np.int32)
        rows = string_ids
        offsets = self.lengths[string_ids]
        lcp_above = lcp_below = np.zeros(len(string_ids), np.int32)
        while n_active := np.count_nonzero(offsets):
            rows = rows[:n_active]
            offsets = offsets[:n_active] - 1
            run = np.searchsorted(self.last_rows, rows)
            lcp_above = np.where(
                rows == self.first_rows[run],
                run_lcp_above[run],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[run],
                run_lcp_below[run],
                lcp_below[:n_active] + 1,
            )
            rows = rows + lf_shift[run]
            yield string_ids[:n_active], offsets, np.maximum(lcp_above, lcp_below)

    def long_matches(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Return (string id, start, end) for each maximal span covered by ``min_length`` matches."""
        string_starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        is_match_start = np.zeros(len(self.text), bool)
        for string_ids, offsets, lengths in self.matching_statistics():
            is_long = lengths >= min_length
            is_match_start[string_starts[string_ids[is_long]] + offsets[is_long]] = True
        positions = np.flatnonzero(is_match_start)
        starts = positions[np.diff(positions, prepend=-min_length - 1) > min_length]
        ends = (
            positions[
                np.diff(positions, append=len(is_match_start) + min_length) > min_length
            ]
            + min_length
        )
        string_ids = np.searchsorted(string_starts, starts, side="right") - 1
        return zip(
            string_ids,
            starts - string_starts[string_ids],
            ends - string_starts[string_ids],
            strict=True,
        )

    def _backward_steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's LF-mapping row shift and the LCP lengths at both ends of the mapped run."""
        order = np.argsort(self.symbols, kind="stable")
        run_lengths = (self.last_rows - self.first_rows + 1)[order]
        lf_shift, lcp_above, lcp_below = np.zeros((3, len(order)), np.int32)
        lf_shift[order] = np.cumsum(run_lengths) - run_lengths - self.first_rows[order]
        prev_runs, next_runs = order[:-1], order[1:]
        boundary_lcps = self._common_prefixes(
            self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1
        )
        lcp_above[next_runs] = lcp_below[prev_runs] = boundary_lcps
        return lf_shift, lcp_above, lcp_below

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        prefix_length = 0
        while len(active_pairs):
            matching = np.flatnonzero(self.text[left] == self.text[right])
            active_pairs = active_pairs[matching]
            left = left[matching] + 1
            right = right[matching] + 1
            prefix_length += 1
            lengths[active_pairs] = prefix_length
        return lengths


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end in a unique symbol."""
    suffixes, ranks = np.empty((2, len(text)), np.int32)
    rows = positions = np.arange(len(text))
    keys, prefix_length = text, 1
    while len(rows):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        is_group_start = _is_run_start(keys[order])
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        suffixes[rows], ranks[positions] = positions, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << 32 | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))
