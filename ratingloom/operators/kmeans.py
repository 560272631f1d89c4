"""K-means with k-means|| initialization (Bahmani et al., 2012), fitting all clusterings in shared passes.

MLlib's DataFrame k-means cannot warm-start from stored centers, fits one k at a time, and its initialization
depends on how the rows are partitioned. Here the same points and seed give the same centers on any Spark cluster.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from math import dist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    log,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from ratingloom.cluster import cached
from ratingloom.functions.constants import collection_literal
from ratingloom.kernels.arrays import to_lists, to_matrix
from ratingloom.kernels.clusters import cluster_sums, nearest_centers, init_centers

Centers = dict[int, Sequence[float]]

FEATURES_COLUMN = "scaled_features"
MAX_ITERATIONS = 20
# A fit has converged when updating the centers would lower the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 2e-3
# Number of initializations tried for each k.
RESTARTS = 8
# Number of k-means|| passes, and of candidate centers sampled in each.
INIT_STEPS = 3
CANDIDATES_PER_INIT_STEP = 50


@dataclass(frozen=True)
class Clustering:
    """Cluster centers, the count and mean of the points assigned to each, and the sum of squared distances."""

    centers: Centers
    sizes: dict[int, int]
    means: Centers
    cost: float

    @property
    def gain(self) -> float:
        """Lower bound on the cost reduction from moving every center to its cluster mean."""
        return sum(
            size * dist(self.centers[key], self.means[key]) ** 2
            for key, size in self.sizes.items()
        )


def nearest_center(centers: Centers) -> Column:
    """Return a struct of the nearest center's ``squared_distance`` and ``segment_id``, breaking ties by lowest id."""
    dimensions = max(map(len, centers.values()), default=0)
    entries = [
        {"id": segment_id, "at": list(center)} for segment_id, center in centers.items()
    ]

    def to_distance_struct(center: Column) -> Column:
        diffs = (
            col(FEATURES_COLUMN)[dim] - center["at"][dim] for dim in range(dimensions)
        )
        squared_distance = sum((diff * diff for diff in diffs), lit(0.0))
        return struct(
            squared_distance.alias("squared_distance"), center["id"].alias("segment_id")
        )

    return array_min(
        transform(
            collection_literal(entries, "array<struct<id: bigint, at: array<double>>>"),
            to_distance_struct,
        )
    )


def refine_centers(
    points: DataFrame, centers: Centers, iterations: int = MAX_ITERATIONS
) -> Clustering:
    """Run up to ``iterations`` passes of Lloyd's algorithm from ``centers``. An empty cluster keeps its center."""
    with cached(points.select(FEATURES_COLUMN)) as cached_points:
        return _run_lloyd_iterations(
            cached_points, [dict(sorted(centers.items()))], iterations, min_gain=0.0
        )[0]


def fit(
    points: DataFrame, id_col: str, k_values: Sequence[int], seed: int
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering found for each k in ``k_values``. ``id_col`` identifies a point."""
    with cached(points.select(id_col, FEATURES_COLUMN)) as cached_points:
        candidates = _sample_candidate_centers(cached_points, id_col, seed)
        if not candidates:
            return {k: Clustering({}, {}, {}, 0.0) for k in k_values}
        (clustering,) = _assign_points(cached_points, [candidates])
        means = np.array(list(clustering.means.values()))
        weights = np.array(list(clustering.sizes.values()), np.float64)
        initial_centers = [
            dict(
                enumerate(
                    init_centers(
                        means, weights, k, np.random.default_rng([seed, k, restart])
                    ).tolist()
                )
            )
            for k in k_values
            for restart in range(RESTARTS)
        ]
        results = _run_lloyd_iterations(
            cached_points, initial_centers, MAX_ITERATIONS, CONVERGENCE_TOLERANCE
        )
    return {
        k: _select_lowest_cost(results[i * RESTARTS :][:RESTARTS])
        for i, k in enumerate(k_values)
    }


def _sample_candidate_centers(points: DataFrame, id_col: str, seed: int) -> Centers:
    """Sample points weighted by their squared distance to the nearest candidate from earlier passes."""
    candidates: Centers = {}
    for step in range(INIT_STEPS):
        weight = (
            _min_squared_distance(np.array(list(candidates.values())))
            if candidates
            else lit(1.0)
        )
        uniform = xxhash64(id_col, lit(seed), lit(step)) / 2.0**64 + 0.5
        # Taking the smallest exponential waiting times, with the weights as rates, gives a weighted sample.
        wait_times = points.withColumn("wait", try_divide(-log(uniform), weight))
        sampled = (
            wait_times.orderBy(asc_nulls_last("wait"))
            .limit(CANDIDATES_PER_INIT_STEP)
            .collect()
        )
        candidates |= dict(
            enumerate(
                (row[FEATURES_COLUMN] for row in sampled if row.wait is not None),
                len(candidates),
            )
        )
    return candidates


def _min_squared_distance(centers: np.ndarray) -> Column:
    """Return the squared distance to the nearest center. Faster than :func:`nearest_center` for many centers."""

    @arrow_udf("double")
    def squared_distance(points: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centers(to_matrix(points, centers.shape[1]), centers)[1]
        )

    return squared_distance(FEATURES_COLUMN)


def _select_lowest_cost(results: list[Clustering]) -> Clustering:
    """Return the first lowest-cost clustering, ignoring floating-point differences due to summation order."""
    min_cost = min(result.cost for result in results)
    return next(result for result in results if result.cost <= min_cost * (1 + 1e-9))


def _run_lloyd_iterations(
    points: DataFrame, initial_centers: list[Centers], iterations: int, min_gain: float
) -> list[Clustering]:
    results = _assign_points(points, initial_centers)
    for _ in range(iterations - 1):
        unconverged = [
            i
            for i, result in enumerate(results)
            if result.gain > min_gain * result.cost
        ]
        if not unconverged:
            break
        for i, updated in zip(
            unconverged, _assign_points(points, [results[i].means for i in unconverged])
        ):
            results[i] = updated
    return results


def _assign_points(points: DataFrame, center_sets: list[Centers]) -> list[Clustering]:
    """Assign points to their nearest center for every set of centers in a single pass."""
    matrices = [np.array(list(centers.values()), np.float64) for centers in center_sets]
    width = matrices[0].shape[1] + 2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(centers), width)) for centers in matrices]
        for features in (
            to_matrix(batch[FEATURES_COLUMN], width - 2) for batch in batches
        ):
            for centers, total in zip(matrices, totals):
                labels, sq_dists = nearest_centers(features, centers)
                total += cluster_sums(
                    np.column_stack([np.ones(len(features)), sq_dists, features]),
                    labels,
                    len(centers),
                )
        stacked = np.concatenate(totals)
        yield pa.record_batch(
            {"center": np.arange(len(stacked)), "totals": to_lists(stacked)}
        )

    partial_sums = points.select(FEATURES_COLUMN).mapInArrow(
        aggregate_partition, "center bigint, totals array<double>"
    )
    totals = array(*(F.sum(col("totals")[i]) for i in range(width)))
    center_totals = partial_sums.groupBy("center").agg(totals.alias("totals"))
    # Pad with zeros, since an empty input may run no tasks and so produce no rows.
    rows = chain(
        center_totals.toArrow().sort_by("center")["totals"].to_pylist(),
        repeat([0.0] * width),
    )
    return [
        _build_clustering(centers, {segment_id: next(rows) for segment_id in centers})
        for centers in center_sets
    ]


def _build_clustering(centers: Centers, totals: dict[int, list[float]]) -> Clustering:
    return Clustering(
        centers=centers,
        sizes={key: int(size) for key, (size, *_) in totals.items()},
        means=centers
        | {
            key: [total / size for total in sums]
            for key, (size, _, *sums) in totals.items()
            if size
        },
        cost=sum(cost for _, cost, *_ in totals.values()),
    )
