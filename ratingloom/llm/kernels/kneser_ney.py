"""Vectorized hashing of stems, words and bigrams into the keys used by the Kneser-Ney models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.kernels.ragged import run_offsets, text_slices
from ratingloom.llm.kernels.words import ALPHANUMERIC, find_words, hash_spans

# Hash of the boundary token that marks both the start and the end of a text.
BOUNDARY = 0x5851F42D4C957F2D
# Words are stemmed by truncating to this many bytes, so inflected forms share a stem.
STEM_BYTES = 5
_NON_ASCII_MARK = r"[^\x00-\x7f\pL\pM\pN]"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased alphanumeric words (row 0) and their stems (row 1), plus word counts per text."""
    words = find_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_MARK, " "),
        ALPHANUMERIC,
    )
    stems = hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    return np.stack([words.hashes(), ~stems]).view(np.int64), np.diff(words.bounds)


def extract_symbols(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, stem, word, previous word) arrays, with a :data:`BOUNDARY` token appended to each text."""
    hashes, word_counts = map(
        np.hstack, zip(*(word_hashes(texts[chunk]) for chunk in text_slices(texts)))
    )
    words, stems = (
        np.insert(row, np.cumsum(word_counts), end)
        for row, end in zip(hashes, (BOUNDARY, ~BOUNDARY))
    )
    return (
        np.repeat(np.arange(len(texts)), word_counts + 1),
        stems,
        words,
        np.roll(words, 1),
    )


def bigram_keys(prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of word hashes into a single bigram key."""
    return prev_words << 1 ^ words


def count_keys_per_text(
    text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return one position in ``keys`` per distinct key, then the text id, key id and count of each (text, key) pair."""
    encoded = pa.array(keys).dictionary_encode()
    key_ids = np.asarray(encoded.indices)
    positions = np.zeros(len(encoded.dictionary), dtype=np.int64)
    positions[key_ids] = np.arange(len(keys))
    pairs = np.sort(text_ids << 32 | key_ids)
    offsets = run_offsets(pairs)
    distinct_pairs = pairs[offsets[:-1]]
    return (
        positions,
        distinct_pairs >> 32,
        distinct_pairs & 0xFFFFFFFF,
        np.diff(offsets),
    )
