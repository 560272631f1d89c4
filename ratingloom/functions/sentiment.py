"""Sentiment scores from -1 (only negative words) to 1 (only positive words)."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, try_divide, when

# Cue words used by substring_sentiment.
POSITIVE_CUES = ("great", "good", "excellent", "amazing", "love", "perfect", "best")
NEGATIVE_CUES = ("bad", "poor", "terrible", "worst", "hate", "disappointing", "awful")

# Scores within this distance of 0 are neutral.
NEUTRAL_BAND = 0.3


def polarity_balance(positive_count: Column, negative_count: Column) -> Column:
    """Compute the sentiment score from positive and negative match counts; 0 if there are no matches."""
    return coalesce(
        try_divide(positive_count - negative_count, positive_count + negative_count),
        lit(0.0),
    )


def substring_sentiment(text: Column) -> Column:
    """Compute a cheap sentiment score without a lexicon. Each cue counts once, even inside a longer word."""
    lower_text = lower(text)
    return polarity_balance(
        _count_cues(lower_text, POSITIVE_CUES), _count_cues(lower_text, NEGATIVE_CUES)
    )


def sentiment_category(score: Column) -> Column:
    """Classify a score as ``positive``, ``neutral`` or ``negative``."""
    return (
        when(F.abs(score) <= NEUTRAL_BAND, "neutral")
        .when(score > 0, "positive")
        .when(score < 0, "negative")
    )


def _count_cues(text: Column, cues: Sequence[str]) -> Column:
    return reduce(add, (text.contains(cue).cast("int") for cue in cues))
