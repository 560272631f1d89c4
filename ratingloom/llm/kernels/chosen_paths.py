"""The Chosen Path algorithm over MinHash signatures (Christiani, Pagh and Sivertsen, 2018).

A path is a sequence of tokens, and its bucket holds the sets that contain all of them. Each path samples
on average 1 / threshold further token positions, so a pair at the threshold is expected to collide
in one child bucket, while less similar pairs are quickly separated.
"""

import math

import numpy as np

from ratingloom.llm.kernels.ragged import concat_ranges, run_offsets
from ratingloom.llm.kernels.shingles import SIGNATURE_LENGTH
from ratingloom.llm.kernels.words import mix64

# A pair is still verified if its signature similarity is up to this many standard deviations below the threshold.
AGREEMENT_MARGIN = 4.5


def extend_paths(
    paths: np.ndarray,
    row_indices: np.ndarray,
    signatures: np.ndarray,
    threshold: float,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the paths by ``levels`` levels; ``row_indices`` maps each path to its row in ``signatures``.

    Returns, for each new path, the index of the input path it descends from and its hash.
    """
    parents = np.arange(len(paths))
    paths = paths.astype(np.uint64)
    for _ in range(levels):
        seeds = mix64(paths + 1)
        num_branches = (1 / threshold + (seeds >> 11) / 2.0**53).astype(np.int64)
        parents = np.repeat(parents, num_branches)
        branch_hashes = mix64(
            np.repeat(seeds, num_branches)
            + concat_ranges(1, num_branches).astype(np.uint64)
        )
        paths = mix64(
            branch_hashes
            + signatures[row_indices[parents], branch_hashes % SIGNATURE_LENGTH]
        )
    return parents, paths.astype(np.int64)


def min_signature_matches(threshold: float) -> int:
    """Return the number of signature positions that must match for two sets to be compared exactly."""
    stddev = math.sqrt(SIGNATURE_LENGTH * threshold * (1 - threshold))
    return max(
        0, math.floor(SIGNATURE_LENGTH * threshold - AGREEMENT_MARGIN * stddev - 1)
    )


def recall(threshold: float, depth: int, runs: int) -> float:
    """Return the probability of finding a pair exactly at the threshold if its buckets are split ``depth`` times."""
    match_counts = np.arange(min_signature_matches(threshold), SIGNATURE_LENGTH + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
    )
    pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
    )
    p_extra_branch, num_branches = math.modf(1 / threshold)
    p_miss = np.zeros(len(match_counts))
    for _ in range(depth):
        p_branch_miss = 1 - match_counts / SIGNATURE_LENGTH * (1 - p_miss)
        p_miss = p_branch_miss**num_branches * (
            1 - p_extra_branch + p_extra_branch * p_branch_miss
        )
    return float(pmf @ (1 - p_miss**runs))


def connect_buckets(
    buckets: np.ndarray, signatures: np.ndarray, threshold: float
) -> np.ndarray:
    """Compare signatures within each contiguous bucket and return the smallest index in each row's component."""
    offsets = run_offsets(buckets)
    bucket_end = np.repeat(offsets[1:], np.diff(offsets))
    roots = rows = np.arange(len(buckets))
    for distance in range(1, np.diff(offsets).max()):
        rows = rows[rows + distance < bucket_end[rows]]
        unmerged = rows[roots[rows] != roots[rows + distance]]
        match_counts = (signatures[unmerged] == signatures[unmerged + distance]).sum(
            axis=1, dtype=np.int16
        )
        similar = unmerged[match_counts >= min_signature_matches(threshold)]
        roots = merge_components(roots, similar, similar + distance)
    return roots


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair and return the smallest member of each node's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
