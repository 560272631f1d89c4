"""Test text functions against pure-Python reference implementations and worked examples."""

import re

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratingloom.functions.sentiment import (
    NEGATIVE_CUES,
    POSITIVE_CUES,
    sentiment_category,
)
from ratingloom.functions.text import tokens

TEXT_FRAGMENTS = [*"aeYbt_7é日😀.!?-' \t\n\u00a0\u2003\u0301", "GOOD", "bad", "love"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=100, max_size=100
)


def compute_expected_text_features(text: str) -> dict:
    words = re.findall(r"\w+", text)
    punctuation_count = sum(map(text.count, ".!?"))
    sentences = sum(
        bool(re.search(r"\w", segment)) for segment in re.split("[.!?]", text)
    )
    syllables = sum(max(1, len(re.findall("[aeiouyAEIOUY]+", word))) for word in words)
    scores = [
        sign
        for sign, cues in ((1, POSITIVE_CUES), (-1, NEGATIVE_CUES))
        for cue in cues
        if cue in text.lower()
    ]
    return {
        "text_length": len(text),
        "word_count": len(re.split(r"\s+", text, flags=re.ASCII)),
        "sentence_count": punctuation_count + 1,
        "avg_word_length": len("".join(words)) / max(len(words), 1),
        "punctuation_ratio": punctuation_count / max(len(text.split()), 1),
        "words": len(words),
        "sentences": sentences,
        "syllables": syllables,
        "readability_grade": (
            0.39 * len(words) / sentences + 11.8 * syllables / len(words) - 15.59
            if words
            else None
        ),
        "sentiment": sum(scores) / max(len(scores), 1),
    }


def test_unicode_tokenization_preserves_accented_words(spark):
    text = lit("Crème brûlée!")
    row = spark.range(1).select(tokens(text), tokens(text, unicode=True)).first()
    assert tuple(row) == (["cr", "me", "br", "l", "e"], ["crème", "brûlée"])


def test_neutral_sentiment_bounds_are_inclusive(spark):
    row = (
        spark.range(1)
        .select(
            *(
                sentiment_category(lit(score))
                for score in (0.31, 6 / 20, -6 / 20, -0.31)
            )
        )
        .first()
    )
    assert tuple(row) == ("positive", "neutral", "neutral", "negative")
