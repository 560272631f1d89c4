"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import new_output_dir
from ratingloom.operators.lexicon import Lexicon
from ratingloom.operators.shortlist import ShortlistRecommender
from ratingloom.operators.terms import TermWeigher
from ratingloom.plans.inputs import load_documents, history, load_vocabulary
from ratingloom.sources.models import load_model
from ratingloom.sources.tables import read_table, stream_table
from ratingloom.streaming import statistics
from ratingloom.streaming.answers import (
    read_served_recommendations,
    start_recommendation_serving,
)
from ratingloom.streaming.enrichment import read_enriched_events, start_text_enrichment
from ratingloom.streaming.lists import (
    read_updated_recommendations,
    start_recommendation_updates,
)


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's ratings by product and day, dropping reviews that arrive more than a day late."""
    output_dir = new_output_dir(spark, "daily-popularity")
    statistics.start_daily_popularity(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return statistics.read_daily_popularity(spark, output_dir)


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's monthly rating trend by event time, including late-arriving reviews."""
    output_dir = new_output_dir(spark, "monthly-trend")
    statistics.start_monthly_trend(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return statistics.read_monthly_trend(spark, output_dir)


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating features over the combined history and feed for users with feed events."""
    output_dir = new_output_dir(spark, "user-features")
    reviews = read_table(spark, data_dir, "reviews")
    statistics.start_user_features(
        _read_feed_stream(spark, data_dir), reviews, output_dir
    ).awaitTermination()
    return statistics.read_user_features(spark, output_dir).filter("new_events > 0")


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stored model's daily error and coverage on the feed to show when it needs retraining."""
    output_dir = new_output_dir(spark, "model-error")
    statistics.start_model_error(
        _read_feed_stream(spark, data_dir), load_model(spark, data_dir), output_dir
    ).awaitTermination()
    return statistics.read_model_error(spark, output_dir)


def stream_text_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the feed's reviews with sentiment and keywords, using a vocabulary fitted on the history."""
    output_dir = new_output_dir(spark, "enriched-events")
    lexicon = Lexicon(read_table(spark, data_dir, "opinion_words"))
    term_weigher = TermWeigher(
        load_vocabulary(spark, data_dir, load_documents(spark, data_dir))
    )
    start_text_enrichment(
        _read_feed_stream(spark, data_dir), lexicon, term_weigher, output_dir
    ).awaitTermination()
    return read_enriched_events(spark, output_dir)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each streamed request the top five of 100 popular products that the user has not reviewed."""
    output_dir = new_output_dir(spark, "answers")
    recommender = ShortlistRecommender(
        load_model(spark, data_dir), history(spark, data_dir)
    )
    start_recommendation_serving(
        stream_table(spark, data_dir, "rec_requests"), recommender, output_dir
    ).awaitTermination()
    return read_served_recommendations(spark, output_dir)


def stream_dynamic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each user with feed ratings, refitting user factors after each micro-batch."""
    output_dir = new_output_dir(spark, "updated-lists")
    reviews, item_factors = (
        read_table(spark, data_dir, name) for name in ("reviews", "item_factors")
    )
    start_recommendation_updates(
        _read_feed_stream(spark, data_dir), reviews, item_factors, output_dir
    ).awaitTermination()
    return read_updated_recommendations(spark, output_dir)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "review_feed")
