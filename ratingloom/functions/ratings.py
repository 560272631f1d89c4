"""Column expressions for validating, weighting and scoring reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

# Reviews with at most this many characters of text are too short to use.
SHORT_TEXT_LENGTH = 5

# Rating multipliers for verified and unverified purchases.
VERIFIED_WEIGHT = 1.2
UNVERIFIED_WEIGHT = 0.8

# Engagement score coefficients, and the default score for reviews without a date.
ENGAGEMENT_PER_CHARACTER = 0.003
ENGAGEMENT_PER_RATING = 0.03
ENGAGEMENT_RECENCY_WEIGHT = 0.4
RECENCY_DAYS = 365
UNDATED_ENGAGEMENT = 0.5


def is_usable(text: Column) -> Column:
    """Return whether the review text is long enough to use, or null for null text."""
    return length(text) > SHORT_TEXT_LENGTH


def verified_weight(verified: Column) -> Column:
    """Return the rating weight. A null flag is treated as unverified."""
    return when(verified, VERIFIED_WEIGHT).otherwise(UNVERIFIED_WEIGHT)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or ``value - mean`` if the standard deviation is zero or null."""
    return (value - mean) / when(stddev > 0, stddev).otherwise(1.0)


def engagement_score(
    text_length: Column, rating_count: Column, age_days: Column
) -> Column:
    """Compute a score that favors long, recent reviews by active users. It is unbounded in both directions."""
    score = (
        ENGAGEMENT_PER_CHARACTER * text_length
        + ENGAGEMENT_PER_RATING * rating_count
        + ENGAGEMENT_RECENCY_WEIGHT * (1 - age_days / RECENCY_DAYS)
    )
    return coalesce(score, lit(UNDATED_ENGAGEMENT))


def activity_level(
    rating_count: Column, medium_min: int = 5, high_min: int = 20
) -> Column:
    """Bucket a user's rating count into ``low``, ``medium`` or ``high``."""
    return (
        when(rating_count >= high_min, "high")
        .when(rating_count >= medium_min, "medium")
        .otherwise("low")
    )
