"""Multi-probe cross-polytope locality-sensitive hashing (LSH).

See Andoni et al., "Practical and optimal LSH for angular distance" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, product

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
_SIGN_FLIPS = 3

# Below this dimension, there are so few distinct transforms that their axes coincide.
_MIN_DIMENSION = 32

# Number of vectors per batch when computing probe sequences.
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH index whose ``tables`` are keyed by nearest signed axis under ``hashes`` rotations.

    A search visits ``probes`` buckets per table. With zero hashes there is a single bucket, so the
    search is exhaustive. Table ids start at ``first_table``, and each table's id seeds its
    rotations.
    """

    dimension: int
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    first_table: int = 0

    @property
    def axes(self) -> int:
        """The number of signed axes, after padding the dimension to a power of two."""
        return 2 << (max(self.dimension, _MIN_DIMENSION) - 1).bit_length()

    @property
    def numbers(self) -> range:
        """The range of table ids."""
        return range(self.first_table, self.first_table + self.tables)

    def parts(self, max_tables: int) -> Iterator["CrossPolytope"]:
        """Split the index into sub-indexes of at most ``max_tables`` tables each."""
        for table_ids in batched(self.numbers, max_tables):
            yield replace(self, first_table=table_ids[0], tables=len(table_ids))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are unique across tables."""
        codes = np.tile(self.numbers, (len(vectors), 1))
        for (i, table_id), rotation in product(
            enumerate(self.numbers), range(self.hashes)
        ):
            nearest_axes = self._closeness(vectors, table_id, rotation).argmax(axis=1)
            codes[:, i] = codes[:, i] * self.axes + nearest_axes
        return codes

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest buckets per vector and table, starting with the vector's own."""
        batches = np.array_split(vectors, 1 + len(vectors) // _VECTOR_BATCH_SIZE)
        table_ids = self.numbers
        return np.concatenate(
            [
                np.stack([self._probe(batch, t) for t in table_ids], 1)
                for batch in batches
            ]
        )

    def _probe(self, vectors: np.ndarray, table_id: int) -> np.ndarray:
        codes = np.full((len(vectors), 1), table_id)
        scores = np.zeros((len(vectors), 1))
        for rotation in range(self.hashes):
            cosines = self._closeness(vectors, table_id, rotation)
            # The i-th best bucket so far combined with the j-th best axis ranks at best i * j.
            rank_bounds = np.outer(
                np.arange(scores.shape[1]) + 1, np.arange(self.axes) + 1
            )
            bucket_ranks, axis_ranks = np.nonzero(rank_bounds <= self.probes)
            axes = np.argsort(-cosines, axis=1, kind="stable")[:, axis_ranks]
            candidate_scores = scores[:, bucket_ranks] + np.take_along_axis(
                cosines, axes, 1
            )
            top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                :, : self.probes
            ]
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
            codes = np.take_along_axis(
                codes[:, bucket_ranks] * self.axes + axes, top_indices, 1
            )
        return codes

    def _closeness(
        self, vectors: np.ndarray, table_id: int, rotation: int
    ) -> np.ndarray:
        """Return the cosine similarity between each rotated vector and each signed axis."""
        rotated = np.zeros((self.axes // 2, len(vectors)))
        rotated[: self.dimension] = vectors.T / np.linalg.norm(vectors, axis=1)
        rng = np.random.default_rng([table_id, rotation])
        for signs in rng.choice([-1.0, 1.0], (_SIGN_FLIPS, len(rotated), 1)):
            rotated = hadamard(rotated * signs)
        return np.concatenate([rotated, -rotated]).T


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    n_rows, n_cols = columns.shape
    for level in range(n_rows.bit_length() - 1):
        halves = columns.reshape(n_rows >> (level + 1), 2, n_cols << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(n_rows, n_cols) / np.sqrt(n_rows)
