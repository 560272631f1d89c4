"""Queries that segment users by behavior."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import new_output_dir
from ratingloom.jobs.segments import publish_segments
from ratingloom.operators import kmeans, segments
from ratingloom.operators.cleaning import (
    add_rating_columns,
    deduplicate_events,
    filter_rated,
)
from ratingloom.operators.evaluation import prediction_metrics
from ratingloom.plans.inputs import load_cleaned_history, history
from ratingloom.sources.models import load_model
from ratingloom.sources.tables import read_table


def user_behavior_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating, sentiment and engagement, both raw and min-max scaled."""
    return _vectors(spark, data_dir).drop("row_count")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users into five segments and store the assignments."""
    assignments = publish_segments(
        load_cleaned_history(spark, data_dir), new_output_dir(spark, "segments")
    )
    return assignments.selectExpr(
        "reviewer_id", "scaled_features", "int(segment_id) AS segment", "center"
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for 2 to 10 segments to help choose k."""
    return segments.build_sweep_table(
        spark, segments.fit_segments(_vectors(spark, data_dir), segments.SWEEP_COUNTS)
    )


def refine_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on current users, warm-starting from the stored centers so segments keep their IDs and meaning."""
    refined = kmeans.refine_centers(
        _vectors(spark, data_dir), _load_stored_centers(spark, data_dir)
    )
    return segments.build_centers_table(spark, refined.means, refined.sizes)


def assign_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the nearest stored cluster center and return the segment ID and distance."""
    return _load_segment_members(spark, data_dir).select(
        "reviewer_id", "segment_id", "distance"
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count, rating count, mean rating and mean sentiment of each stored segment."""
    return segments.segment_profiles(_load_segment_members(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated products for each stored segment."""
    return segments.segment_top_products(
        history(spark, data_dir), _load_segment_members(spark, data_dir)
    )


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's coverage and RMSE on the feed's ratings for each stored segment."""
    feed = filter_rated(add_rating_columns(read_table(spark, data_dir, "review_feed")))
    events = deduplicate_events(
        feed.select("event_id", "reviewer_id", "asin", "weighted_rating")
    )
    predictions = load_model(spark, data_dir).predict(
        segments.add_segment(events, _load_segment_members(spark, data_dir))
    )
    metrics = prediction_metrics(predictions, "segment_id")
    return metrics.selectExpr(
        "segment_id", "test_rows AS event_count", "coverage", "rmse"
    )


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.build_behavior_vectors(load_cleaned_history(spark, data_dir))


def _load_stored_centers(spark: SparkSession, data_dir: str) -> kmeans.Centers:
    return segments.read_centers(read_table(spark, data_dir, "segment_centers"))


def _load_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.assign_segments(
        _vectors(spark, data_dir), _load_stored_centers(spark, data_dir)
    )
