"""Streaming job that incrementally updates stored recommendations without retraining the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratingloom.cluster import checkpoint
from ratingloom.operators.cleaning import deduplicate_events, filter_valid_reviews
from ratingloom.operators.dictionaries import PAIR
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.least_squares import fit_users
from ratingloom.operators.recommend import DEFAULT_TOP_K, nest_recommendations
from ratingloom.operators.search import ExactSearch
from ratingloom.operators.totals import MergeableAggregates
from ratingloom.sources.upserts import StaticLookupTable, UpsertTable
from ratingloom.streaming.runner import start_foreach_batch, output_table_path

_RECOMMENDATION_TYPE = "struct<rank: int, asin: string, score: double>"
_RECOMMENDATIONS_SCHEMA = f"reviewer_id string, ratings_used bigint, recommendations array<{_RECOMMENDATION_TYPE}>"
_USER_KEY = ["reviewer_id"]


def start_recommendation_updates(
    review_stream: DataFrame,
    history: DataFrame,
    item_factors: DataFrame,
    location: str,
    top_k: int = DEFAULT_TOP_K,
    reg_param: float = 0.1,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that refits each batch's users against fixed ``item_factors`` and upserts their recommendations.

    A user becomes eligible once the stream contains a rating of theirs that the model can use. Their factors
    are fitted on all their ratings, including those in the raw reviews of ``history``. Only products that
    appear in ``history`` are recommended.
    """
    spark = review_stream.sparkSession
    label = col("weighted_rating")
    is_rated = label.isNotNull()
    agg_specs = {
        "repeats": (F.sum, is_rated.cast("long")),
        "is_due": (F.max, is_rated & col("is_event")),
    }
    aggregates = MergeableAggregates(
        agg_specs | {"label_sum": (F.sum, label)},
        {"weighted_rating": try_divide("label_sum", "repeats")},
    )

    valid_history = filter_valid_reviews(history).withColumn("is_event", lit(False))
    history_totals = aggregates.of(valid_history, *PAIR)
    interactions_table = UpsertTable.open_or_create(
        spark, f"{location}/pairs", history_totals.schema, PAIR, bucket_by=_USER_KEY
    )
    if interactions_table.is_new:
        interactions_table.replace(history_totals)
    output_table = UpsertTable.open_or_create(
        spark,
        output_table_path(location),
        StructType.fromDDL(_RECOMMENDATIONS_SCHEMA),
        _USER_KEY,
    )
    factor_lookup = StaticLookupTable(item_factors, "asin")
    search = ExactSearch(
        item_factors.join(valid_history.select("asin").distinct(), "asin")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        interactions_table.accumulate(aggregates, batch_df, batch_id)
        interactions = checkpoint(interactions_table.rows_for(batch_df, on=_USER_KEY))
        seen_item_factors = factor_lookup.rows_for(interactions)
        ratings = checkpoint(
            lookup_join(
                interactions.filter("repeats > 0"), seen_item_factors, "asin", "inner"
            ).drop("features")
        )
        eligible_users = ratings.filter("is_due").select(*_USER_KEY).distinct()
        user_factors = (
            fit_users(ratings, seen_item_factors, reg_param)
            .join(eligible_users, _USER_KEY)
            .withColumn("wanted", lit(top_k))
        )
        output_table.upsert(
            user_factors.join(
                nest_recommendations(search.best_items(user_factors, interactions)),
                _USER_KEY,
                "left",
            )
        )

    events = deduplicate_events(
        filter_valid_reviews(review_stream).select("event_id", *PAIR, label)
    )
    return start_foreach_batch(
        events.withColumn("is_event", lit(True)),
        process_batch,
        location,
        trigger_interval,
    )


def read_updated_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Read the recommendations written by :func:`start_recommendation_updates`, one row per user and rank."""
    return (
        UpsertTable(spark, output_table_path(location))
        .read()
        .select(*_USER_KEY, inline("recommendations"), "ratings_used")
    )
