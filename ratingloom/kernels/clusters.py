"""K-means kernels that operate on one bounded-size block of points."""

import numpy as np

MAX_ITERATIONS = 25


def nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance to it. Ties resolve to the lowest index."""
    labels = np.zeros(len(points), np.int64)
    min_sq_distances = np.full(len(points), np.inf)
    points_t = np.ascontiguousarray(points.T)
    for index, center in enumerate(centers):
        sq_distances = ((points_t - center[:, None]) ** 2).sum(axis=0)
        labels[sq_distances < min_sq_distances] = index
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    return labels, min_sq_distances


def nearest_centers_fast(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's nearest center index, subject to floating-point rounding.

    Much faster than :func:`nearest_centers` when there are many centers.
    """
    half_sq_norms = (centers**2).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) * len(centers) // 2**20)
    return np.concatenate(
        [(chunk @ centers.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def cluster_sums(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the sum of the points in each cluster."""
    return np.column_stack(
        [
            np.bincount(labels, feature_values, num_clusters)
            for feature_values in points.T
        ]
    )


def init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ once and return the centers in sorted order.

    Returns fewer than ``k`` centers if there are not enough distinct points.
    """
    center_indices, sampling_weights = [], weights
    while len(center_indices) < k and sampling_weights.sum() > 0:
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * (
            (points[:, None] - points[center_indices]) ** 2
        ).sum(axis=2).min(axis=1)
    centers = refine_centers(points, weights, points[center_indices], MAX_ITERATIONS)
    return centers[np.lexsort(centers.round(9).T[::-1])]


def refine_centers(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Refine the centers with weighted Lloyd's algorithm until convergence or ``max_iterations`` is reached."""
    for _ in range(max_iterations):
        labels = nearest_centers_fast(points, centers)
        cluster_weights = np.bincount(labels, weights, len(centers))[:, None]
        sums = cluster_sums(points * weights[:, None], labels, len(centers))
        prev_centers = centers
        centers = np.divide(
            sums, cluster_weights, out=centers.copy(), where=cluster_weights > 0
        )
        if np.array_equal(prev_centers, centers):
            break
    return centers
