"""Queries that incrementally update stored tables from the review feed."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import new_output_dir
from ratingloom.jobs import incremental
from ratingloom.plans.inputs import load_history_and_feed
from ratingloom.sources.models import load_model
from ratingloom.sources.tables import read_table

FEED_BATCHES = 3


def merge_review_feed(
    spark: SparkSession, data_dir: str, num_batches: int = FEED_BATCHES
) -> DataFrame:
    """Store the latest review per user and product, then upsert the feed in batches."""
    output_dir = new_output_dir(spark, "current-reviews")
    table = incremental.open_current_reviews(
        read_table(spark, data_dir, "reviews"), output_dir
    )
    for events in incremental.split_by_received_at(
        read_table(spark, data_dir, "review_feed"), num_batches
    ):
        incremental.merge_events(table, events)
    return table.read()


def refresh_product_stats(
    spark: SparkSession, data_dir: str, num_batches: int = FEED_BATCHES
) -> DataFrame:
    """Store each product's rating statistics, then update them incrementally from each feed batch."""
    output_dir = new_output_dir(spark, "product-stats")
    table = incremental.open_product_stats(
        read_table(spark, data_dir, "reviews"), output_dir
    )
    for events in incremental.split_by_received_at(
        read_table(spark, data_dir, "review_feed"), num_batches
    ):
        incremental.add_to_product_stats(table, events)
    return table.read().select(
        "asin", "review_count", "avg_rating", "rating_stddev", "added_ratings"
    )


def append_feed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history partitioned by year, append the feed to the affected partitions, and summarize by year."""
    table = incremental.open_history(
        read_table(spark, data_dir, "reviews"), new_output_dir(spark, "history")
    )
    incremental.append_to_history(table, read_table(spark, data_dir, "review_feed"))
    return incremental.history_by_year(table.read())


def extend_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign and store IDs for users and products missing from the model, preserving existing IDs."""
    return incremental.publish_extended_dictionaries(
        load_model(spark, data_dir).by_side(),
        load_history_and_feed(spark, data_dir),
        new_output_dir(spark, "dictionaries"),
    )
