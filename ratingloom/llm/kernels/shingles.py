"""Digests, MinHash signatures and exact Jaccard similarity for sets of word n-grams (shingles)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_slices,
)
from ratingloom.llm.kernels.words import NOT_WHITE_SPACE, find_words, mix64

SIGNATURE_LENGTH = 128
# A shingle shared by more pairs than this is cheaper to count with a matrix product than by enumerating pairs.
SMALL_PAIR_COUNT = 16
COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSets:
    """One non-empty set of 64-bit shingle hashes per text, stored as ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each set."""
        return np.diff(self.bounds)

    def part(self, start: int, stop: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.bounds[start : stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        return np.stack(
            [
                np.add.reduceat(hashes, self.bounds[:-1])
                for hashes in (self.values, mix64(self.values))
            ],
            1,
        )

    def signatures(self) -> np.ndarray:
        """Return 16-bit MinHash values. Two sets match at a position with probability equal to their Jaccard index."""
        hashes32 = self.values.astype(np.uint32)
        odd_factors = (
            mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(hashes32 * factor, self.bounds[:-1])
            for factor in odd_factors
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of lowercased ``width``-word shingles. Shorter or empty texts produce one shingle."""
    sets = [
        shingles
        for chunk in text_slices(texts)
        for shingles in _unique_shingles(texts[chunk], width)
    ]
    return ShingleSets(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def jaccard_matrix(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute the exact Jaccard similarity between every set in ``left`` and every set in ``right``."""
    overlap = _intersection_sizes(left, right)
    return overlap / (left.sizes[:, None] + right.sizes - overlap)


def jaccard_pairs(left: pa.Array, right: pa.Array, width: int) -> list[float]:
    """Compute the exact row-wise Jaccard similarity between the texts in ``left`` and ``right``."""
    similarities = []
    for chunk in text_slices(left):
        for left_set, right_set in zip(
            _unique_shingles(left[chunk], width), _unique_shingles(right[chunk], width)
        ):
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            similarities.append(overlap / (len(left_set) + len(right_set) - overlap))
    return similarities


def _unique_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = find_words(pc.utf8_lower(texts), NOT_WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, dtype=np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for i in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    rolling_hashes = mix64(rolling_hashes)

    shingle_counts = np.maximum(word_counts - width + 1, 1)
    sorted_hashes = (
        np.sort(rolling_hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    )
    return [
        hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        for hashes in sorted_hashes
    ]


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    left_postings = _Postings(left)
    right_postings = left_postings if right is left else _Postings(right)
    _, left_idx, right_idx = np.intersect1d(
        left_postings.shingles,
        right_postings.shingles,
        assume_unique=True,
        return_indices=True,
    )
    is_rare = (
        left_postings.lengths[left_idx] * right_postings.lengths[right_idx]
        <= SMALL_PAIR_COUNT
    )

    left_sets, shingle_idx = left_postings.holders(left_idx[is_rare])
    right_sets, posting_idx = right_postings.holders(right_idx[is_rare][shingle_idx])
    shape = (len(left.sizes), len(right.sizes))
    overlap = np.bincount(
        left_sets[posting_idx] * shape[1] + right_sets, minlength=shape[0] * shape[1]
    ).reshape(shape)

    frequent_idx = np.flatnonzero(~is_rare)
    for start in range(0, len(frequent_idx), COLUMNS_PER_PRODUCT):
        cols = frequent_idx[start : start + COLUMNS_PER_PRODUCT]
        overlap += (
            left_postings.matrix(left_idx[cols])
            @ right_postings.matrix(right_idx[cols]).T
        ).astype(np.int64)
    return overlap


class _Postings:
    """Inverted index from each distinct shingle to the sets that contain it."""

    def __init__(self, sets: ShingleSets):
        order = np.argsort(sets.values)
        sorted_hashes = sets.values[order]
        offsets = run_offsets(sorted_hashes)
        self._set_count = len(sets.sizes)
        self._sets = np.repeat(np.arange(self._set_count), sets.sizes)[order]
        self._starts = offsets[:-1]
        self.shingles = sorted_hashes[self._starts]
        self.lengths = np.diff(offsets)

    def holders(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of the selected shingles as parallel arrays of set id and position in ``indices``."""
        lengths = self.lengths[indices]
        return self._sets[concat_ranges(self._starts[indices], lengths)], np.repeat(
            np.arange(len(indices)), lengths
        )

    def matrix(self, indices: np.ndarray) -> np.ndarray:
        """Return the binary incidence matrix of sets (rows) by selected shingles (columns)."""
        matrix = np.zeros((self._set_count, len(indices)), dtype=np.float32)
        matrix[self.holders(indices)] = 1
        return matrix
