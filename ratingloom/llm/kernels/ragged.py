"""Utilities for indexing flattened ragged arrays and splitting data into bounded-size batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of roughly this size so that per-byte and per-word arrays stay in the CPU cache.
SLICE_BYTES = 2**19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys, in :func:`lengths_to_offsets` format."""
    is_boundary = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of roughly ``slice_bytes`` bytes each."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // slice_bytes).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by the numeric ``keys``.

    Unlike a grouped map, this lets a function process thousands of small groups in one call.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(*(np.asarray(combined[key]) for key in keys))[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
