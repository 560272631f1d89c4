"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from ratingloom.llm.kernels.ragged import lengths_to_offsets, concat_ranges

# Maximum number of rotated axes per polytope. Caps the bucket count regardless of the input dimension.
MAX_AXES = 64
# Each round applies random sign flips and a Hadamard transform. Three rounds approximate a random rotation.
ROTATION_ROUNDS = 3
ROWS_PER_STEP = 64


class CrossPolytopeHash:
    """LSH tables with two polytopes each. The bucket id combines the nearest signed axes under two rotations."""

    def __init__(self, dimension: int, tables: int, seed: int):
        self.dimension = 1 << (max(dimension, 16) - 1).bit_length()
        self.tables = tables
        self._axes = min(self.dimension, MAX_AXES)
        self._vertices = 2 * self._axes
        self.bucket_count = self._vertices**2
        signs = np.random.default_rng(seed).choice(
            [-1, 1], size=(ROTATION_ROUNDS, self.dimension, 1, 2 * tables)
        )
        self._signs = signs.astype(np.float32)

        # Probe buckets in descending order of the query's expected similarity to their two vertices.
        expected_scores = [
            -NormalDist().inv_cdf((rank + 0.5) / self._vertices)
            for rank in range(self._vertices)
        ]
        self._probe_order = np.argsort(
            -np.add.outer(expected_scores, expected_scores).ravel(), kind="stable"
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector (row) in each table (column)."""
        nearest = np.concatenate(
            [scores.argmax(axis=-1) for scores in self._closeness(vectors)]
        )
        return (nearest[..., 0] * self._vertices + nearest[..., 1]).astype(np.int16)

    def candidates(
        self, buckets: np.ndarray, queries: np.ndarray, probes: int
    ) -> Iterator[np.ndarray]:
        """For each query, yield the row indices of ``buckets`` that match its first ``probes`` buckets in any table."""
        table_offsets = np.arange(self.tables) * self.bucket_count
        global_bucket_ids = (buckets + table_offsets).ravel()
        rows_by_bucket = np.argsort(global_bucket_ids, kind="stable") // self.tables
        sizes = np.bincount(
            global_bucket_ids, minlength=self.tables * self.bucket_count
        ).astype(np.int32)
        offsets = lengths_to_offsets(sizes).astype(np.int32)

        first_ranks, second_ranks = np.divmod(
            self._probe_order[:probes], self._vertices
        )
        for nearest in self._vertices_by_closeness(queries):
            probed = (
                nearest[:, 0, first_ranks] * self._vertices
                + nearest[:, 1, second_ranks]
                + table_offsets[:, None]
            )
            non_empty = probed[sizes[probed] > 0]
            is_candidate = np.zeros(len(buckets), dtype=bool)
            is_candidate[
                rows_by_bucket[concat_ranges(offsets[non_empty], sizes[non_empty])]
            ] = True
            yield np.flatnonzero(is_candidate)

    def probes_to_reach(self, queries: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return how many probes per table ``queries[i]`` needs to retrieve the vector hashed to ``buckets[i]``."""
        probe_numbers = np.argsort(self._probe_order) + 1
        vertices = np.stack(np.divmod(buckets, self._vertices), axis=-1)
        min_probes = []
        for nearest, target in zip(self._vertices_by_closeness(queries), vertices):
            ranks = (nearest == target[..., None]).argmax(axis=-1)
            min_probes.append(
                probe_numbers[ranks[:, 0] * self._vertices + ranks[:, 1]].min()
            )
        return np.array(min_probes)

    def _vertices_by_closeness(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for scores in self._closeness(queries):
            yield from np.argsort(-scores, axis=-1)

    def _closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of inner products between the rotated unit vectors and all signed axes.

        Each batch has shape (rows, tables, 2 polytopes, vertices).
        """
        for start in range(0, len(vectors), ROWS_PER_STEP):
            batch = vectors[start : start + ROWS_PER_STEP]
            scaled = batch / np.abs(batch).max(
                axis=1, keepdims=True, initial=np.finfo(float).tiny
            )
            unit_vectors = scaled / np.maximum(
                np.linalg.norm(scaled, axis=1, keepdims=True), 1
            )
            transformed = np.zeros((self.dimension, len(batch), 1), dtype=np.float32)
            transformed[: batch.shape[1], :, 0] = unit_vectors.T
            for signs in self._signs:
                transformed = hadamard(transformed * signs)
            rotated = np.moveaxis(transformed[: self._axes], 0, -1).reshape(
                len(batch), self.tables, 2, self._axes
            )
            yield np.concatenate([rotated, -rotated], axis=-1)


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    length = len(values)
    source = np.ascontiguousarray(values * values.dtype.type(length**-0.5))
    target = np.empty_like(source)
    for stage in range(length.bit_length() - 1):
        halves = source.reshape(2**stage, 2, -1)
        result = target.reshape(2**stage, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        source, target = target, source
    return source
