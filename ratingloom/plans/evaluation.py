"""Queries that evaluate the stored model."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.jobs.serving import evaluate
from ratingloom.operators import evaluation
from ratingloom.operators.audits import audit_model_coverage
from ratingloom.operators.cleaning import filter_rated, filter_valid_reviews
from ratingloom.operators.recommend import Recommender
from ratingloom.operators.splits import DEFAULT_SPLIT, TEST, TRAIN
from ratingloom.plans.inputs import history
from ratingloom.sources.models import load_model
from ratingloom.sources.tables import read_table, table_path


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error, coverage and joint hit rate on the test split, overall and by user activity level."""
    return evaluate(
        spark, model_location=data_dir, reviews_location=table_path(data_dir, "reviews")
    )


def model_versus_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with mean-rating baselines on the test split."""
    ratings = filter_rated(history(spark, data_dir))
    training = DEFAULT_SPLIT.rows(ratings, TRAIN)
    test = DEFAULT_SPLIT.rows(ratings, TEST)
    return evaluation.compare_with_baselines(
        load_model(spark, data_dir), training, test
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@k and recall@k for k = 5 and 10 against products users later liked in the review feed."""
    recommender = Recommender(load_model(spark, data_dir), history(spark, data_dir))
    return evaluation.ranking_metrics(
        recommender, filter_valid_reviews(read_table(spark, data_dir, "review_feed"))
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with most-reviewed and top-rated baselines by hits on products users later liked."""
    feed = filter_valid_reviews(read_table(spark, data_dir, "review_feed"))
    return evaluation.compare_strategies(
        load_model(spark, data_dir), history(spark, data_dir), feed
    )


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and products that are missing from the model or have no reviews, as a pre-serving check."""
    return audit_model_coverage(load_model(spark, data_dir), history(spark, data_dir))
