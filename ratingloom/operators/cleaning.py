"""Clean raw review records for downstream use."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, length, lit

from ratingloom.functions.dates import utc_date
from ratingloom.functions.ratings import is_usable, verified_weight
from ratingloom.functions.sentiment import substring_sentiment


def filter_valid_reviews(raw: DataFrame) -> DataFrame:
    """Keep reviews with enough text and apply :func:`add_rating_columns`. Does not deduplicate."""
    return add_rating_columns(raw.filter(is_usable(col("review_text"))))


def clean_reviews(raw: DataFrame, as_of: date) -> DataFrame:
    """Return valid reviews with all derived columns, computing review age relative to ``as_of``."""
    return add_age_and_sentiment(filter_valid_reviews(raw), as_of)


def add_rating_columns(raw: DataFrame) -> DataFrame:
    """Rename ``overall`` to ``rating`` and add the verified weight, weighted rating, review date and text length."""
    weight = verified_weight(col("verified"))
    return raw.withColumnRenamed("overall", "rating").withColumns(
        {
            "review_date": utc_date(col("unix_review_time")),
            "verified_weight": weight,
            "weighted_rating": col("rating") * weight,
            "review_length": length("review_text"),
        }
    )


def add_age_and_sentiment(reviews: DataFrame, as_of: date) -> DataFrame:
    """Add ``recency`` (age in days at ``as_of``) and the substring-based ``sentiment_score``."""
    return reviews.withColumns(
        {
            "recency": datediff(lit(as_of.isoformat()).cast("date"), "review_date"),
            "sentiment_score": substring_sentiment(col("review_text")),
        }
    )


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null rating."""
    return reviews.filter(isnotnull("rating"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate redelivered events by ``event_id``."""
    return events.dropDuplicates(["event_id"])
