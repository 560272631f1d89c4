"""An impact-ordered index over one shard of integer vectors, searched score-at-a-time (Anh and Moffat, 2006)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ratingloom.llm.kernels.ragged import run_offsets

IMPACT_LEVELS = 127
# Queries are batched to share each segment scan. The batch size limits accumulator memory.
QUERIES_PER_PASS = 256
# An early-termination check costs about as much as reading this many postings per vector.
POSTINGS_PER_BOUND_CHECK = 16


class Segment(NamedTuple):
    """Postings for the rows that share the same quantized value in one dimension."""

    dimension: int
    impact: float
    rows: np.ndarray


class ImpactIndex:
    """Inverted index with dimensions as terms, non-zero components as postings and quantized values as impacts."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        scale = max(1, -(-int(np.abs(vectors).max()) // IMPACT_LEVELS))
        levels = np.rint(vectors / scale).astype(np.int8)
        dimensions, rows = np.nonzero(levels.T)
        levels = levels[rows, dimensions].astype(np.int16)
        order = np.argsort((levels > 0) - 2 * np.abs(levels), kind="stable")
        dimensions, rows, levels = dimensions[order], rows[order], levels[order]
        offsets = run_offsets(dimensions, levels)
        segments = [
            Segment(dimensions[start], float(levels[start]) * scale, rows[start:stop])
            for start, stop in zip(offsets[:-1], offsets[1:])
        ]

        tier_offsets = (
            run_offsets(offsets[:-1] // (POSTINGS_PER_BOUND_CHECK * len(vectors)))
            if segments
            else [0, 0]
        )
        self._tiers = [
            segments[start:stop]
            for start, stop in zip(tier_offsets[:-1], tier_offsets[1:])
        ]
        self._unread = len(rows) - offsets[tier_offsets[1:]]
        self._doubts = list(self._unexplained_lengths())
        self.postings_read = 0

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with candidate rows guaranteed to contain its top ``k``, including ties."""
        for start in range(0, len(queries), QUERIES_PER_PASS):
            for index, rows in self._traverse(
                queries[start : start + QUERIES_PER_PASS], min(k, len(self._vectors))
            ):
                yield start + index, rows

    def _traverse(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Scan segments by descending impact until rescoring the remaining candidates is cheaper than continuing.

        By Cauchy-Schwarz, an accumulator's error is at most the query norm times the norm of the row's
        residual (the row minus the postings read so far). A row is pruned once its upper bound falls
        below the ``k``-th largest lower bound.
        """
        active = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, dtype=np.float32)
        query_norms = np.linalg.norm(queries.astype(np.float64), axis=1).astype(
            np.float32
        )
        accumulators = np.zeros((len(self._vectors), len(queries)), dtype=np.float32)
        for segments, num_unread, residual_norms in zip(
            self._tiers, self._unread, self._doubts
        ):
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(active)

            scores = np.ascontiguousarray(accumulators.T)
            max_error = np.outer(query_norms[active], residual_norms)
            thresholds = np.partition(scores - max_error, -k, axis=1)[:, -k]
            is_candidate = scores + max_error >= thresholds[:, None]
            done = (
                np.count_nonzero(is_candidate, axis=1) * len(weights) <= num_unread
            ) | (num_unread == 0)
            for i in np.flatnonzero(done):
                yield active[i], np.flatnonzero(is_candidate[i])
            if done.all():
                return
            if done.any():
                active, weights, accumulators = (
                    array.compress(~done, -1)
                    for array in (active, weights, accumulators)
                )

    def _unexplained_lengths(self) -> Iterator[np.ndarray]:
        """Yield the per-row residual norms after each tier, plus a margin for float32 rounding error."""
        residuals = self._vectors.astype(np.float64)
        rounding_margin = (
            (residuals.shape[1] + 8) * 2.0**-22 * np.linalg.norm(residuals, axis=1)
        )
        for segments in self._tiers:
            for dimension, impact, rows in segments:
                residuals[rows, dimension] -= impact
            yield (np.linalg.norm(residuals, axis=1) + rounding_margin).astype(
                np.float32
            )
