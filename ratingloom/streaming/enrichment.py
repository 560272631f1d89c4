"""Streaming job that enriches reviews with sentiment scores and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingloom.operators.cleaning import deduplicate_events, filter_valid_reviews
from ratingloom.operators.lexicon import Lexicon
from ratingloom.operators.terms import TermWeigher, add_tokens, keywords
from ratingloom.sources.appends import AppendOnlyTable
from ratingloom.streaming.runner import start_foreach_batch, output_table_path

_SCHEMA = "event_id bigint, asin string, sentiment_score double, keywords array<string>"


def start_text_enrichment(
    review_stream: DataFrame,
    lexicon: Lexicon,
    term_weigher: TermWeigher,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each valid event once, with its lexicon sentiment and most frequent vocabulary terms.

    The vocabulary is fixed in advance, so an event's keywords do not depend on when it arrives.
    """
    table = AppendOnlyTable(
        review_stream.sparkSession, output_table_path(location), _SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = term_weigher.add_weights(
            lexicon.add_sentiment(add_tokens(batch_df), key="event_id")
        )
        output_df = enriched_df.select(
            "event_id",
            "asin",
            "sentiment_score",
            keywords("term_count").alias("keywords"),
        )
        table.append(output_df, batch_id)

    events = deduplicate_events(
        filter_valid_reviews(review_stream).select("event_id", "asin", "review_text")
    )
    return start_foreach_batch(events, process_batch, location, trigger_interval)


def read_enriched_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by :func:`start_text_enrichment`."""
    return AppendOnlyTable(spark, output_table_path(location), _SCHEMA).read()
