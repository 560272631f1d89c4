"""Feature extraction for the secret tagger: token shape, neighboring tokens, separators and file type."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.kernels.words import (
    ALPHANUMERIC,
    Words,
    find_words,
    hash_spans,
    lookup_ids,
)

# One bit per character class. A token's shape combines the class bits of all its bytes with its length bucket.
_CHAR_CLASSES = (
    rb"0123456789",
    rb"abcdefghijklmnopqrstuvwxyz",
    rb"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    bytes(range(0x80, 0x100)),
)
_CHAR_CLASS_BITS = bytes(
    sum((byte in chars) << bit for bit, chars in enumerate(_CHAR_CLASSES))
    for byte in range(256)
)
_LENGTH_CLASS = np.digitize(np.arange(33), [3, 6, 9, 13, 19, 24, 32])
NUM_TOKEN_SHAPES = 2 ** len(_CHAR_CLASSES) * 8
NUM_FILE_KINDS = 4


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens from a batch of texts, with per-token attributes."""

    words: Words
    shapes: np.ndarray
    word_hashes: np.ndarray
    gap_hashes: np.ndarray
    file_kinds: np.ndarray


@dataclass(frozen=True)
class FeatureSpace:
    """Vocabularies of the words and gaps (separators between words) that have dedicated feature ids."""

    known_words: np.ndarray
    known_gaps: np.ndarray

    def templates(self, tokens: Tokens) -> list[tuple[np.ndarray, int]]:
        """Return the per-token feature ids and the cardinality of each feature template."""
        offsets = tokens.words.bounds
        word_ids = lookup_ids(tokens.word_hashes, self.known_words)
        num_word_ids = len(self.known_words) + 1
        gap_ids = lookup_ids(tokens.gap_hashes, self.known_gaps)
        num_gap_ids = len(self.known_gaps) + 1
        shape_ids = tokens.shapes
        prev_word_ids = _shifted(word_ids, offsets, 1)
        return [
            (shape_ids, NUM_TOKEN_SHAPES),
            (_shifted(shape_ids, offsets, 1), NUM_TOKEN_SHAPES),
            (_shifted(shape_ids, offsets, -1), NUM_TOKEN_SHAPES),
            (
                tokens.file_kinds * NUM_TOKEN_SHAPES + shape_ids,
                NUM_FILE_KINDS * NUM_TOKEN_SHAPES,
            ),
            (word_ids, num_word_ids),
            (prev_word_ids, num_word_ids),
            (_shifted(prev_word_ids, offsets, 1), num_word_ids),
            (gap_ids, num_gap_ids),
            (_shifted(gap_ids, offsets, 1), num_gap_ids),
            (_shifted(gap_ids, offsets, -1), num_gap_ids),
        ]


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize complete texts, treating nulls as empty strings."""
    words = find_words(texts, ALPHANUMERIC)
    token_counts = np.diff(words.bounds)
    class_bits = np.bitwise_or.reduceat(
        np.frombuffer(words.data.translate(_CHAR_CLASS_BITS), dtype=np.uint8),
        words.starts,
    )
    gap_starts = np.roll(words.ends, 1)
    gap_starts[words.bounds[:-1][token_counts > 0]] = words.text_bounds[:-1][
        token_counts > 0
    ]
    return Tokens(
        words,
        shapes=class_bits.astype(np.int64) * 8
        + _LENGTH_CLASS.take(words.ends - words.starts, mode="clip"),
        word_hashes=hash_spans(words.data.lower(), words.starts, words.ends).view(
            np.int64
        ),
        gap_hashes=hash_spans(words.data, gap_starts, words.starts).view(np.int64),
        file_kinds=np.repeat(_file_kinds(texts.fill_null("")), token_counts),
    )


def _file_kinds(texts: pa.Array) -> np.ndarray:
    """Return a bitmask per file: bit 0 if most lines are key-value settings, bit 1 if it contains a private key."""
    line_counts = np.asarray(pc.count_substring_regex(texts, "\n")) + 1
    setting_counts = np.asarray(
        pc.count_substring_regex(
            texts, r"""(?m)^[ \t"']*(?:export )?[\w.-]+["' ]*[:=]"""
        )
    )
    has_private_key = np.asarray(pc.match_substring_regex(texts, "PRIVATE KEY-----"))
    return (
        (setting_counts >= 2) & (2 * setting_counts >= line_counts)
    ) + 2 * has_private_key


def _shifted(ids: np.ndarray, offsets: np.ndarray, shift: int) -> np.ndarray:
    """Return the id of the previous (``shift=1``) or next (``shift=-1``) token, or 0 at text boundaries."""
    shifted = np.roll(ids, shift)
    has_tokens = np.diff(offsets) > 0
    shifted[offsets[:-1][has_tokens] if shift > 0 else offsets[1:][has_tokens] - 1] = 0
    return shifted
