"""Incremental table updates from batches of an at-least-once event feed.

All updates are idempotent and can be safely replayed in whole or in part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    year,
)

from ratingloom.cluster import checkpoint
from ratingloom.jobs.model_table import write_dictionaries
from ratingloom.operators.cleaning import deduplicate_events, filter_valid_reviews
from ratingloom.operators.dictionaries import PAIR, extend_dictionaries
from ratingloom.operators.latest import latest_per_pair
from ratingloom.operators.totals import MergeableAggregates, rating_aggregates
from ratingloom.sources.appends import AppendOnlyTable
from ratingloom.sources.tables import REVIEW_FIELDS
from ratingloom.sources.upserts import UpsertTable
from ratingloom.sources.versions import VersionedFolder

_CURRENT_COLUMNS = [
    "origin",
    "source_id",
    *(name for name in REVIEW_FIELDS if name not in PAIR),
]

_HISTORY_SCHEMA = (
    "review_id bigint, event_id bigint, reviewer_id string, asin string, rating double, review_text string, "
    "summary string, unix_review_time bigint, verified boolean, review_date date, weighted_rating double, "
    "review_length int, review_year int"
)


def split_by_received_at(events: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an event backlog into ``num_batches`` batches covering equal ``received_at`` intervals."""
    min_ts, max_ts = events.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    ).first()
    if min_ts is None:
        return []
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    received_at = col("received_at")
    return [
        events.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def open_current_reviews(raw_reviews: DataFrame, location: str) -> UpsertTable:
    """Open the table of the latest review per user and product, initializing it from ``raw_reviews`` if new."""
    latest_reviews = _get_latest_records(
        _as_records(raw_reviews, "reviews", "review_id")
    )
    table = UpsertTable.open_or_create(
        raw_reviews.sparkSession, location, latest_reviews.schema, PAIR
    )
    if table.is_new:
        table.replace(latest_reviews)
    return table


def merge_events(table: UpsertTable, events: DataFrame) -> None:
    """Upsert reviews that are new or take precedence over the stored row. Stored review text is not read."""
    existing = table.rows_for(events).select(
        *PAIR, struct(*_precedence()).alias("to_beat")
    )
    incoming = _get_latest_records(_as_records(events, "feed", "event_id")).join(
        existing, PAIR, "left"
    )
    table.upsert(
        incoming.filter(isnull("to_beat") | (struct(*_precedence()) > col("to_beat")))
    )


def open_product_stats(raw_reviews: DataFrame, location: str) -> UpsertTable:
    """Open the table of per-product rating statistics, initializing it from ``raw_reviews`` if new."""
    stats = _product_totals().of(
        filter_valid_reviews(raw_reviews).withColumn("is_added", lit(False)), "asin"
    )
    table = UpsertTable.open_or_create(
        raw_reviews.sparkSession, location, stats.schema, ["asin"]
    )
    if table.is_new:
        table.replace(stats)
    return table


def add_to_product_stats(table: UpsertTable, events: DataFrame) -> None:
    """Update the statistics with events that have not been applied yet, without rescanning the history."""
    ratings = deduplicate_events(
        filter_valid_reviews(events).select("event_id", "asin", "rating")
    )
    # Ids mostly increase over time, so predicate pushdown skips nearly all Parquet files from earlier batches.
    min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
    applied_ids = table.applied_event_ids().filter(
        col("event_id").between(lit(min_id), lit(max_id))
    )
    new_ratings = checkpoint(ratings.join(applied_ids, "event_id", "left_anti"))
    table.accumulate(
        _product_totals(),
        new_ratings.withColumn("is_added", lit(True)),
        event_ids=new_ratings.select("event_id"),
    )


def open_history(raw_reviews: DataFrame, location: str) -> AppendOnlyTable:
    """Open the table of valid reviews, partitioned by ``review_year``, initializing it from ``raw_reviews`` if new.

    Each row has a ``review_id`` or, if it came from the feed, an ``event_id``.
    """
    table = AppendOnlyTable(
        raw_reviews.sparkSession,
        location,
        _HISTORY_SCHEMA,
        partition_by=["review_year"],
    )
    if table.is_new:
        table.append(_history_rows(raw_reviews))
    return table


def append_to_history(table: AppendOnlyTable, events: DataFrame) -> None:
    """Append valid events not yet in the history. Only their year partitions get new files; none are rewritten."""
    # Predicate pushdown skips the Parquet files from the initial load, which contain no event ids.
    stored_ids = table.read().filter(isnotnull("event_id")).select("event_id")
    table.append(
        deduplicate_events(_history_rows(events)).join(
            stored_ids, "event_id", "left_anti"
        )
    )


def history_by_year(history: DataFrame) -> DataFrame:
    """Return the initial row count, appended row count and overall mean rating for each year."""
    return history.groupBy("review_year").agg(
        count("review_id").alias("stored_rows"),
        count("event_id").alias("added_rows"),
        avg("rating").alias("avg_rating"),
    )


def publish_extended_dictionaries(
    dictionaries: DataFrame, reviews: DataFrame, location: str
) -> DataFrame:
    """Extend ``dictionaries`` with ids for the new keys in ``reviews`` and publish the result."""
    with VersionedFolder(reviews.sparkSession, location).publish() as version_dir:
        return write_dictionaries(
            extend_dictionaries(dictionaries, reviews), version_dir
        )


def _as_records(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    return df.withColumns({"origin": lit(origin), "source_id": col(id_column)}).select(
        *PAIR, *_CURRENT_COLUMNS
    )


def _precedence() -> list[Column | str]:
    """Return the sort keys for record precedence: latest review time, then feed over history, then highest id."""
    return ["unix_review_time", col("origin") == "feed", "source_id"]


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_pair(records, _precedence(), _CURRENT_COLUMNS).drop("row_count")


def _product_totals() -> MergeableAggregates:
    return rating_aggregates().plus(
        added_ratings=(F.sum, (col("is_added") & isnotnull("rating")).cast("long"))
    )


def _history_rows(raw_df: DataFrame) -> DataFrame:
    missing_id_column = "review_id" if "event_id" in raw_df.columns else "event_id"
    return filter_valid_reviews(raw_df).withColumns(
        {missing_id_column: lit(None).cast("long"), "review_year": year("review_date")}
    )
