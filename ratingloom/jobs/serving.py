"""Recommendation and evaluation jobs that use a saved model without retraining.

Both jobs read the model table saved alongside the model, unless ``reviews_location`` overrides it.
A missing model or table raises :class:`FileNotFoundError` before any processing starts.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratingloom.jobs.model_table import MODEL_TABLE, load_processed_reviews
from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.evaluation import metrics_by_activity
from ratingloom.operators.model import FactorModel
from ratingloom.operators.recommend import DEFAULT_TOP_K
from ratingloom.operators.requests import serve_requests
from ratingloom.operators.splits import DEFAULT_SPLIT, TEST, Split
from ratingloom.sources.models import load_model, resolve_model_path
from ratingloom.sources.versions import publish_table

log = logging.getLogger(__name__)


def recommend(
    spark: SparkSession,
    model_location: str,
    requests: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    reviews_location: str | None = None,
    rejected_location: str | None = None,
) -> DataFrame:
    """For each request, recommend the top products that the user has not reviewed.

    ``top_k`` is the default for requests without ``num_recs``. Requests with a missing or unknown
    user are skipped, counted in the log, and written to ``rejected_location`` if provided.
    """
    recommendations, rejected = serve_requests(
        *_load(spark, model_location, reviews_location), requests, top_k
    )
    if rejected_location is not None:
        rejected = publish_table(rejected, rejected_location)
    for reason, count in sorted(rejected.groupBy("reason").count().collect()):
        log.warning("Requests left unanswered (%s): %d", reason, count)
    return recommendations


def evaluate(
    spark: SparkSession,
    model_location: str,
    reviews_location: str | None = None,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Compute the model's metrics on the test split, overall and by user activity level."""
    model, reviews = _load(spark, model_location, reviews_location)
    return metrics_by_activity(model.predict(split.rows(filter_rated(reviews), TEST)))


def _load(
    spark: SparkSession, model_location: str, reviews_location: str | None
) -> tuple[FactorModel, DataFrame]:
    # Resolve the location once so the model and table match even if a new version is published concurrently.
    model_dir = resolve_model_path(spark, model_location)
    return load_model(spark, model_dir), load_processed_reviews(
        spark, reviews_location or f"{model_dir}/{MODEL_TABLE}"
    )
