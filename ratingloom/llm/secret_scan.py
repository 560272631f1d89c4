"""Detect credentials in documents using regex patterns and a conditional random field (CRF) tagger.

The patterns reliably match well-known formats. The tagger uses each token's shape and context to catch
what they miss, such as vendor tokens, private keys and passwords in prose or URLs.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from ratingloom.llm.kernels.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from ratingloom.llm.kernels.ragged import text_slices
from ratingloom.llm.kernels.secret_features import FeatureSpace, Tokens, tokenize
from ratingloom.llm.secret_examples import Example, generate_synthetic_examples


class Pattern(NamedTuple):
    """A regex for one kind of secret. The first capture group must have at least ``min_length`` characters."""

    kind: str
    expression: str
    min_length: int


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Pattern("access", r"(AKIA[A-Z0-9]+)", 20),
    Pattern("hex", r"([0-9a-f]{24,})", 24),
)
TAGGER_KIND = "crf"
KINDS = (*(pattern.kind for pattern in PATTERNS), TAGGER_KIND)
ANY_PATTERN = "|".join(pattern.expression for pattern in PATTERNS)

EXCERPT_LENGTH = 120
# Minimum frequency in the training examples for a word or gap to get its own features.
MIN_OCCURRENCES = 5


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF tagger and its feature space."""

    features: FeatureSpace
    crf: Crf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for every tagged span, with offsets in code points."""
        tokens = tokenize(texts)
        words = tokens.words
        tags = self.crf.decode(
            [feature_ids for feature_ids, _ in self.features.templates(tokens)],
            words.bounds,
        )
        starts = words.starts[tags == BEGIN]
        ends = words.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
        rows = np.searchsorted(words.text_bounds, starts, side="right") - 1

        continuation_bytes = np.flatnonzero(
            np.frombuffer(words.data, dtype=np.uint8) >> 6 == 0b10
        )
        byte_offsets = np.stack([words.text_bounds[rows], starts, ends])
        text_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return zip(
            rows.tolist(),
            (starts - text_offsets).tolist(),
            (ends - text_offsets).tolist(),
        )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of every span in the full ``text``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, with ties broken by
    their order in :data:`KINDS`; spans of different kinds may overlap. Null and empty texts have no spans.
    Rows are scanned independently, without a shuffle, so duplicate rows, other columns and their nulls
    are preserved, and empty input produces empty output.

    The span of an assignment covers only its value. With ``whole_matches`` it starts at the key instead.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_secrets(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, ANY_PATTERN).fill_null(False)
        ):
            spans_by_row[row] += _find_pattern_spans(texts[row].as_py(), whole_matches)
        for chunk in text_slices(texts):
            for row, start, end in tagger.spans(texts[chunk]):
                spans_by_row[chunk.start + row].append((TAGGER_KIND, start, end))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            pa.list_(span_type),
        )

    return docs.withColumn("secrets", detect_secrets("text"))


def train_tagger(
    examples: Sequence[Example], iterations: int = 40, penalty: float = 0.02
) -> SecretTagger:
    """Train a tagger on examples with labeled secret spans."""
    tokens = tokenize(pa.array([example.text for example in examples], pa.string()))
    features = FeatureSpace(
        _frequent_hashes(tokens.word_hashes), _frequent_hashes(tokens.gap_hashes)
    )
    feature_ids, template_sizes = zip(*features.templates(tokens))
    crf = fit_crf(
        feature_ids,
        template_sizes,
        _label_tokens(tokens, examples),
        tokens.words.bounds,
        iterations,
        penalty,
    )
    return SecretTagger(features, crf)


def train_secret_tagger(
    docs: DataFrame, example_count: int = 2_500, seed: int = 0
) -> SecretTagger:
    """Train a tagger on synthetic secrets injected into corpus excerpts, so it also learns the corpus's ordinary text.

    ``example_count`` limits the training data: at most that many documents contribute one short excerpt each.
    """
    sample_hash = xxhash64("doc_id", lit(seed))
    start = (
        pmod(F.hash("doc_id"), greatest(length("text") - EXCERPT_LENGTH, lit(1))) + 1
    )
    sampled_docs = docs.filter(
        pmod(sample_hash, lit(max(1, docs.count()))) < 2 * example_count
    )
    excerpts = sampled_docs.select(
        sample_hash.alias("lot"),
        substring("text", start, EXCERPT_LENGTH).alias("excerpt"),
    )
    sample = (
        excerpts.dropna()
        .orderBy("lot", "excerpt")
        .limit(example_count)
        .toArrow()["excerpt"]
    )
    clean_excerpts = sample.filter(
        pc.invert(pc.match_substring_regex(sample, ANY_PATTERN))
    )
    return train_tagger(
        generate_synthetic_examples(clean_excerpts.to_pylist(), example_count, seed)
    )


def _find_pattern_spans(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, regex, min_length in PATTERNS:
        for match in re.finditer(regex, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(0 if whole_matches else 1)


def _frequent_hashes(hashes: np.ndarray) -> np.ndarray:
    values, counts = np.unique(hashes, return_counts=True)
    return values[counts >= MIN_OCCURRENCES]


def _label_tokens(tokens: Tokens, examples: Sequence[Example]) -> np.ndarray:
    words = tokens.words
    tags = np.full(len(words.starts), OUTSIDE)
    for text_offset, (text, secrets) in zip(words.text_bounds, examples):
        for start, end in secrets:
            first_token = np.searchsorted(
                words.ends, text_offset + len(text[:start].encode()), side="right"
            )
            span_tags = tags[
                first_token : np.searchsorted(
                    words.starts, text_offset + len(text[:end].encode())
                )
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tags
