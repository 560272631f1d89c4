"""Input loaders shared by several queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import repartition_if_needed
from ratingloom.operators.cleaning import (
    clean_reviews,
    deduplicate_events,
    filter_valid_reviews,
)
from ratingloom.operators.terms import add_tokens, fit_vocabulary, product_term_weights
from ratingloom.sources.tables import read_table

# Reference date for computing review age. It is fixed to keep results reproducible.
AS_OF = date(2025, 1, 1)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``reviews``."""
    return filter_valid_reviews(read_table(spark, data_dir, "reviews"))


def load_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load :func:`history` with each review's age and substring-based sentiment score."""
    return clean_reviews(
        repartition_if_needed(read_table(spark, data_dir, "reviews")), AS_OF
    )


def load_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the keys and ratings from :func:`history` and the valid, deduplicated ``review_feed`` events."""
    columns = ["reviewer_id", "asin", "rating", "weighted_rating"]
    events = deduplicate_events(
        filter_valid_reviews(read_table(spark, data_dir, "review_feed")).select(
            "event_id", *columns
        )
    )
    return (
        history(spark, data_dir).select(*columns).unionByName(events.select(*columns))
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load :func:`history` and tokenize the review text."""
    return add_tokens(
        filter_valid_reviews(
            repartition_if_needed(read_table(spark, data_dir, "reviews"))
        )
    )


def load_vocabulary(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> DataFrame:
    """Fit a vocabulary on tokenized documents, excluding the words in ``stop_words``."""
    return fit_vocabulary(documents, read_table(spark, data_dir, "stop_words"))


def load_product_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's TF-IDF term weights from :func:`load_documents`."""
    documents = load_documents(spark, data_dir)
    return product_term_weights(documents, load_vocabulary(spark, data_dir, documents))
