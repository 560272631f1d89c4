"""Deduplicate reviews to the latest record per user-product pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, struct

from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.dictionaries import PAIR


def latest_per_pair(
    reviews: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Return each pair's ``columns`` from the row with the greatest ``order_by`` value, and its ``row_count``.

    Nulls sort lowest. Partial aggregation keeps one row per pair and task before the shuffle, however
    many duplicates a pair has.
    """
    latest_record = max_by(struct(*columns), struct(*order_by))
    pairs = reviews.groupBy(*PAIR).agg(
        latest_record.alias("winner"), count("*").alias("row_count")
    )
    return pairs.select(*PAIR, "winner.*", "row_count")


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return each pair's latest rating and total rating count, breaking ties by highest ``review_id``."""
    latest = latest_per_pair(
        filter_rated(reviews),
        ["unix_review_time", "review_id"],
        ["review_id", "rating", "weighted_rating"],
    )
    return latest.withColumnRenamed("row_count", "times_rated")
