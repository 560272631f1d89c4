"""Product and user rating statistics, and the per-review features derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp

from ratingloom.cluster import checkpoint
from ratingloom.functions.ratings import engagement_score, z_score
from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.dictionaries import (
    ITEM,
    SIDE_KEY,
    USER,
    Side,
    assign_ids,
    by_side,
)
from ratingloom.operators.joins import lookup_join, lookup_join_all
from ratingloom.operators.totals import rating_aggregates

# Feature table columns, in storage order.
MODEL_COLUMNS = (
    "user_id",
    "item_id",
    "rating",
    "weighted_rating",
    "sentiment_score",
    "engagement_score",
    "user_zscore",
    "review_count",
    "user_review_count",
    "reviewer_id",
    "asin",
)

_USER_STAT_ALIASES = {
    name: f"user_{name}" for name in ("review_count", "avg_rating", "rating_stddev")
}


def count_and_mean_aggs() -> list[Column]:
    """Return the ``review_count`` and ``avg_rating`` aggregates. Both ignore null ratings."""
    return [count("rating").alias("review_count"), avg("rating").alias("avg_rating")]


def product_stats(reviews: DataFrame) -> DataFrame:
    """Compute each product's rating count, mean and sample standard deviation (0 for a single rating)."""
    return reviews.groupBy("asin").agg(*_rating_stat_aggs())


def user_stats(reviews: DataFrame) -> DataFrame:
    """Compute the same statistics as :func:`product_stats` for each user, prefixed with ``user_``."""
    return (
        reviews.groupBy("reviewer_id")
        .agg(*_rating_stat_aggs())
        .withColumnsRenamed(_USER_STAT_ALIASES)
    )


def add_features(reviews: DataFrame) -> DataFrame:
    """Add product and user statistics, ``user_zscore`` and ``engagement_score`` to cleaned reviews."""
    return _join_features(reviews, checkpoint(_key_stats(reviews)))


def build_feature_table(
    reviews: DataFrame, *passthrough_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Build the feature table, with ``passthrough_columns`` first, and its id dictionaries from cleaned reviews.

    Ids are assigned on the statistics table, so reviews need only one join per side.
    """
    stats = checkpoint(assign_ids(_key_stats(reviews)))
    features = _join_features(reviews, stats).select(
        *passthrough_columns, *MODEL_COLUMNS
    )
    return features, stats.select(*SIDE_KEY, "id", "row_count")


def add_prior_stats(reviews: DataFrame) -> DataFrame:
    """Add point-in-time ``prior_`` rating statistics per product and user, using only strictly earlier timestamps.

    Each key's history is aggregated over previous days and over earlier seconds of the same day, which bounds
    window sizes even for hot keys. Reviews with a null timestamp have no history and contribute to none.
    """
    aggs = rating_aggregates()
    day_key = [*SIDE_KEY, "review_date"]
    time_col = "unix_review_time"
    aggs_with_count = aggs.plus(row_count=(F.sum, lit(1)))
    timestamped = by_side(
        reviews.dropna(subset=time_col), "rating", "review_date", time_col
    )
    per_second = checkpoint(aggs_with_count.of(timestamped, *day_key, time_col))
    prior_days = aggs.preceding(
        aggs.merged(per_second, *day_key), *SIDE_KEY, order="review_date"
    )
    partials = per_second.select(*day_key, time_col, "row_count").join(
        prior_days, day_key
    )
    partials = partials.unionByName(
        aggs.preceding(per_second, *day_key, order=time_col), allowMissingColumns=True
    )
    prior_stats = checkpoint(aggs_with_count.merged(partials, *SIDE_KEY, time_col))

    def build_lookup(side: Side, prefix: str) -> tuple[DataFrame, list[str]]:
        stat_columns = (col(name).alias(prefix + name) for name in _USER_STAT_ALIASES)
        return side.of(prior_stats).select(
            side.key, time_col, "row_count", *stat_columns
        ), [side.key, time_col]

    prefixes = {ITEM: "prior_", USER: "prior_user_"}
    joined = lookup_join_all(
        reviews,
        [build_lookup(*entry) for entry in prefixes.items()],
        row_count="row_count",
    )
    zero_fill_columns = [
        prefix + name
        for prefix in prefixes.values()
        for name in ("review_count", "rating_stddev")
    ]
    return joined.fillna(0, zero_fill_columns)


def find_rating_outliers(
    reviews: DataFrame, zscore_threshold: float = 2.0
) -> DataFrame:
    """Return ratings at least ``zscore_threshold`` standard deviations from their user's mean."""
    ratings = filter_rated(reviews)
    users_with_variance = checkpoint(
        user_stats(ratings).filter(col("user_rating_stddev") > 0)
    )
    scored = lookup_join(
        ratings, users_with_variance, "reviewer_id", "inner"
    ).withColumn("user_zscore", _user_zscore())
    return scored.filter(F.round(F.abs("user_zscore"), 6) >= zscore_threshold)


def _rating_stat_aggs() -> list[Column]:
    return [
        *count_and_mean_aggs(),
        coalesce(stddev_samp("rating"), lit(0.0)).alias("rating_stddev"),
    ]


def _key_stats(reviews: DataFrame) -> DataFrame:
    return (
        by_side(reviews, "rating")
        .groupBy(*SIDE_KEY)
        .agg(count("*").alias("row_count"), *_rating_stat_aggs())
    )


def _join_features(reviews: DataFrame, stats: DataFrame) -> DataFrame:
    products = ITEM.of(stats)
    users = USER.of(stats).withColumnsRenamed(_USER_STAT_ALIASES)
    with_stats = lookup_join_all(
        reviews, [(products, ITEM.key), (users, USER.key)], row_count="row_count"
    )
    engagement = engagement_score(
        col("review_length"), col("user_review_count"), col("recency")
    )
    return with_stats.withColumns(
        {"user_zscore": _user_zscore(), "engagement_score": engagement}
    )


def _user_zscore() -> Column:
    return z_score(col("rating"), col("user_avg_rating"), col("user_rating_stddev"))
