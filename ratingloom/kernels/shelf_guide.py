"""Pack item blocks into single rows, and prune and prioritize blocks by their summary statistics."""

import numpy as np
import pyarrow as pa

from ratingloom.kernels.arrays import to_lists, to_matrix

SUMMARY_FIELDS = (
    "size bigint, mean array<double>, variance array<double>, axis array<double>, "
    "angle double, norm double, bonus double"
)
# A block's top score is estimated as its mean score plus this many standard deviations.
STDDEV_MULTIPLIER = 2.5
# Covers the rounding error of angles, which near 0 is about the square root of the cosine's error.
_ANGLE_TOLERANCE = 1e-6


def pack_block(items: pa.Table) -> pa.Table:
    """Pack one block (``shelf``) into a row of summary statistics and list columns, sorted by descending norm."""
    vectors = to_matrix(items["features"])
    bonus = np.asarray(items["bonus"])
    order = np.lexsort((-bonus, -np.linalg.norm(vectors, axis=1)))
    keys = items["item"].take(order).to_pylist()
    contents = {
        "items": keys,
        "vectors": vectors[order].ravel(),
        "bonuses": bonus[order],
    }
    return pa.Table.from_pylist(
        [
            {"shelf": items["shelf"][0].as_py()}
            | _summarize_block(vectors, bonus)
            | contents
        ]
    )


def unpack_block(block: pa.Table) -> pa.Table:
    """Expand a row from :func:`pack_block` into one row per item, with ``item``, ``features`` and ``bonus``."""
    items, vectors, bonuses = (
        block[name][0].values for name in ("items", "vectors", "bonuses")
    )
    features = to_lists(np.asarray(vectors).reshape(len(items), -1))
    return pa.table({"item": items, "features": features, "bonus": bonuses})


class ItemBlockIndex:
    """Summary statistics of all item blocks. Results have a row per user and a column per block in :attr:`shelves`."""

    def __init__(self, summaries: pa.Table):
        self.shelves, self._sizes, self._angles, self._norms, self._bonus = (
            np.asarray(summaries[name])
            for name in ("shelf", "size", "angle", "norm", "bonus")
        )
        self._means, self._variances, self._axes = (
            to_matrix(summaries[name]) for name in ("mean", "variance", "axis")
        )

    def ceilings(self, users: np.ndarray) -> np.ndarray:
        """Return an upper bound on the item scores in each block (the cone bound of Ram and Gray, 2012)."""
        # Unlike matmul, einsum gives bit-identical results for a user in any batch, which keeps the block order stable.
        axis_angles = np.arccos(
            np.clip(np.einsum("ud,sd->us", _unit_vectors(users), self._axes), -1, 1)
        )
        cone_gaps = np.clip(axis_angles - self._angles - _ANGLE_TOLERANCE, 0, np.pi / 2)
        return (
            np.linalg.norm(users, axis=1)[:, None]
            * self._norms
            * np.cos(cone_gaps)
            * (1 + 1e-9)
            + self._bonus
        )

    def items_ahead(self, users: np.ndarray) -> np.ndarray:
        """Count the items that precede each block when blocks are ranked by the user's estimated top score."""
        estimates = (
            users @ self._means.T
            + STDDEV_MULTIPLIER * np.sqrt(users**2 @ self._variances.T)
            + self._bonus
        )
        order = np.argsort(-estimates, axis=1, kind="stable")
        offsets = np.empty(order.shape, np.int64)
        np.put_along_axis(
            offsets,
            order,
            np.cumsum(self._sizes[order], axis=1) - self._sizes[order],
            axis=1,
        )
        return offsets


def _summarize_block(vectors: np.ndarray, bonus: np.ndarray) -> dict:
    """Compute the moments of the item vectors and their bounding cone: ``axis``, ``angle`` and maximum ``norm``."""
    norms = np.linalg.norm(vectors, axis=1)
    directions = _unit_vectors(vectors)[norms > 0]
    (axis,) = _unit_vectors(directions.sum(axis=0, keepdims=True))
    angle = np.arccos(np.clip(directions @ axis, -1, 1).min()) if axis.any() else np.pi
    moments = {
        "size": len(vectors),
        "mean": vectors.mean(axis=0),
        "variance": vectors.var(axis=0),
    }
    return moments | {
        "axis": axis,
        "angle": angle,
        "norm": norms.max(),
        "bonus": bonus.max(),
    }


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
