"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingloom.cluster import cached, checkpoint
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.requests import (
    RESPONSE_COLUMNS,
    build_user_key_lookup,
    resolve_users,
)
from ratingloom.operators.shortlist import ShortlistRecommender
from ratingloom.sources.appends import AppendOnlyTable
from ratingloom.sources.upserts import StaticLookupTable
from ratingloom.streaming.runner import start_foreach_batch, output_table_path

_SCHEMA = "request_id bigint, rank int, reviewer_id string, asin string, score double"


def start_recommendation_serving(
    requests: DataFrame,
    recommender: ShortlistRecommender,
    location: str,
    top_k: int = 5,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends the ``top_k`` shortlisted products for each request, once per ``request_id``.

    Each user is scored once per micro-batch, regardless of how many requests reference them. Requests
    with a missing or unknown user produce no rows.
    """
    table = AppendOnlyTable(requests.sparkSession, output_table_path(location), _SCHEMA)
    profiles = checkpoint(recommender.profiles)
    user_key_lookup = StaticLookupTable(build_user_key_lookup(profiles), "user_id")
    profile_lookup = StaticLookupTable(profiles, "reviewer_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_requests = resolve_users(batch_df, user_key_lookup.rows_for(batch_df))
        batch_profiles = profile_lookup.rows_for(resolved_requests).join(
            resolved_requests.select("reviewer_id").distinct(),
            "reviewer_id",
            "left_semi",
        )
        with cached(recommender.lists(batch_profiles, top_k)) as recommendations:
            table.append(
                lookup_join(
                    resolved_requests, recommendations, "reviewer_id", "inner"
                ).select(*RESPONSE_COLUMNS),
                batch_id,
            )

    unique_requests = requests.select(
        "request_id", "user_id", "reviewer_id"
    ).dropDuplicates(["request_id"])
    return start_foreach_batch(
        unique_requests, process_batch, location, trigger_interval
    )


def read_served_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by :func:`start_recommendation_serving`."""
    return AppendOnlyTable(spark, output_table_path(location), _SCHEMA).read()
