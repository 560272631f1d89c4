"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.kernels.ragged import lengths_to_offsets, concat_ranges

# Lookup tables that flag which byte values are part of a word. Non-ASCII bytes are always included.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, as byte offsets into ``data``, which holds the newline-terminated texts."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def find_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    """Find maximal runs of the bytes flagged in ``word_byte_table``, treating nulls as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    text_offsets = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
    data = terminated.buffers()[2][: text_offsets[-1]].to_pybytes()
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.translate(word_byte_table), dtype=bool), prepend=False
        )
    )
    return Words(data, text_offsets, boundaries[::2].copy(), boundaries[1::2].copy())


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` span, reading eight bytes at a time."""
    windows = np.ndarray(
        len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        windows[starts[span_idx] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + offsets.astype(np.uint64)),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes


def lookup_ids(values: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each 64-bit value in ``vocab``, or 0 for out-of-vocabulary values."""
    return (
        np.asarray(
            pc.index_in(values, pa.array(vocab, pa.int64())).fill_null(-1),
            dtype=np.int64,
        )
        + 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
