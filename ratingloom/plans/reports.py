"""Queries that produce summary statistics and reports for the reviews."""

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingloom.cluster import checkpoint, new_output_dir, run_concurrently
from ratingloom.jobs.reports import (
    export_top_rows,
    write_product_rankings,
    write_summary,
)
from ratingloom.operators import reports, sketches
from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.splits import DEFAULT_SPLIT, TEST
from ratingloom.plans.inputs import history
from ratingloom.sources.models import load_model


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by rating."""
    return reports.rating_distribution(history(spark, data_dir))


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings by verified purchase status."""
    return reports.rating_by_verified(history(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each month."""
    return reports.monthly_trend(history(spark, data_dir))


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating by calendar month across all years."""
    return reports.seasonal_pattern(history(spark, data_dir))


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of review lengths with 50 equal-width bins."""
    return reports.length_histogram(history(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the most ratings."""
    return reports.most_active_users(history(spark, data_dir))


def cold_start_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products to recommend to cold-start users."""
    return reports.recommend_cold_start(history(spark, data_dir))


def product_rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten most reviewed and the ten top-rated products as two text reports."""
    return write_product_rankings(
        history(spark, data_dir), new_output_dir(spark, "rankings")
    )


def rank_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rank by review count and by mean rating."""
    return reports.product_ranks(history(spark, data_dir))


def export_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Write the top and bottom ``n`` products by rating count and by mean rating as text files."""
    products = checkpoint(reports.product_ratings(history(spark, data_dir)))
    output_dir = new_output_dir(spark, "exports")

    def export_ranking(column: str, direction: str) -> DataFrame:
        path = f"{output_dir}/{column}_{direction}.txt"
        title = f"Products by {column} ({direction})"
        top_rows = export_top_rows(products, path, n, column, direction == "asc", title)
        return top_rows.select(
            lit(column).alias("sort_column"), lit(direction).alias("direction"), "*"
        )

    sort_orders = itertools.product(("review_count", "avg_rating"), ("asc", "desc"))
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(export_ranking, *order) for order in sort_orders)
        ),
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown report with the dataset size and the stored model's test metrics."""
    reviews = history(spark, data_dir)
    predictions = load_model(spark, data_dir).predict(
        DEFAULT_SPLIT.rows(filter_rated(reviews), TEST)
    )
    return write_summary(
        reviews, predictions, f"{new_output_dir(spark, 'summary')}/summary.md"
    )


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts per year and overall without shuffling the keys."""
    return sketches.approximate_summary(history(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length for each rating in one pass."""
    return sketches.length_quantiles(history(spark, data_dir))
