"""Feature engineering queries that prepare reviews for modeling."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import new_output_dir
from ratingloom.jobs.model_table import publish_model_table
from ratingloom.operators import features
from ratingloom.operators.cleaning import add_age_and_sentiment
from ratingloom.operators.dictionaries import build_dictionaries
from ratingloom.operators.latest import latest_ratings
from ratingloom.operators.splits import DEFAULT_SPLIT, Split
from ratingloom.plans.inputs import AS_OF, load_cleaned_history, history


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per product."""
    return features.product_stats(history(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per user."""
    return features.user_stats(history(spark, data_dir))


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's length, age, product and user statistics, z-score and engagement score."""
    return features.add_features(
        add_age_and_sentiment(history(spark, data_dir), AS_OF)
    ).select(
        "review_id",
        "review_length",
        "recency",
        "review_count",
        "avg_rating",
        "rating_stddev",
        "user_review_count",
        "user_avg_rating",
        "user_rating_stddev",
        "user_zscore",
        "engagement_score",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and user statistics for each review, computed from strictly earlier reviews."""
    columns = [
        "review_id",
        "reviewer_id",
        "asin",
        "rating",
        "review_date",
        "unix_review_time",
    ]
    reviews = history(spark, data_dir).select(*columns)
    with_prior_stats = features.add_prior_stats(reviews)
    return with_prior_stats.select("review_id", with_prior_stats.colRegex("`prior_.*`"))


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings at least two standard deviations from the user's mean rating."""
    outliers = features.find_rating_outliers(history(spark, data_dir))
    return outliers.select(
        "review_id", "reviewer_id", "asin", "rating", "user_avg_rating", "user_zscore"
    )


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and product keys to consecutive numeric IDs, by descending review count."""
    return build_dictionaries(history(spark, data_dir))


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews with their features and numeric IDs, along with both ID dictionaries."""
    return publish_model_table(
        load_cleaned_history(spark, data_dir), new_output_dir(spark, "model-table")
    )


def split_ratings(
    spark: SparkSession, data_dir: str, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Deterministically assign each review to the train, validation or test split."""
    return history(spark, data_dir).select(
        "review_id", "reviewer_id", "asin", split.name().alias("split_name")
    )


def latest_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the latest per user and product."""
    return latest_ratings(history(spark, data_dir))
