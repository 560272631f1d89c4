"""Streaming aggregations over the review event stream.

Each job filters out reviews with invalid text and deduplicates events. None uses a watermark:
the rows a watermark drops depend on arrival order, and these results must be order-independent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from ratingloom.cluster import run_concurrently
from ratingloom.functions.dates import utc_date_of_timestamp
from ratingloom.operators.cleaning import deduplicate_events, filter_valid_reviews
from ratingloom.operators.features import count_and_mean_aggs
from ratingloom.operators.model import FactorModel, predict_pairs
from ratingloom.operators.totals import error_aggregates, rating_aggregates
from ratingloom.sources.appends import AppendOnlyTable
from ratingloom.sources.upserts import StaticLookupTable, UpsertTable
from ratingloom.streaming.runner import start, start_foreach_batch, output_table_path

_REJECTED_EVENTS_SCHEMA = "event_id bigint, asin string, rating double, review_date date, received_date date, reason string"


def start_monthly_trend(
    stream_df: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the rating count and mean per month. Late reviews update the month of their review date."""
    events_df = _deduplicate_valid_events(
        stream_df, trunc("review_date", "month").alias("month_start"), "rating"
    )
    monthly_df = events_df.groupBy("month_start").agg(*count_and_mean_aggs())
    table = UpsertTable.open_or_create(
        stream_df.sparkSession,
        output_table_path(location),
        monthly_df.schema,
        ["month_start"],
    )
    # Update mode emits the full aggregates of each changed month, so the upsert is idempotent.
    writer = monthly_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(stream_df.sparkSession, writer, location, trigger_interval)


def read_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Read the output table of :func:`start_monthly_trend`."""
    return _read_output_table(spark, location)


def start_daily_popularity(
    stream_df: DataFrame,
    location: str,
    max_days_late: int = 1,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the rating count and mean per product and day.

    Events with no review date, or received more than ``max_days_late`` days after it, go to the rejected events table.
    """
    spark = stream_df.sparkSession
    is_late = datediff("received_date", "review_date") > max_days_late
    reason = when(isnull("review_date"), "undated").when(is_late, "late")
    events_df = _deduplicate_valid_events(
        stream_df, "asin", "rating", "review_date", _received_date()
    ).withColumn("reason", reason)
    aggregates = rating_aggregates()
    keys = ["review_date", "asin"]
    schema = aggregates.of(events_df, *keys).schema
    table = UpsertTable.open_or_create(
        spark, output_table_path(location), schema, keys, bucket_by=["review_date"]
    )
    rejected_table = _rejected_events_table(spark, location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.accumulate(
                aggregates, batch_df.filter("reason IS NULL"), batch_id
            ),
            lambda: rejected_table.append(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    return start_foreach_batch(events_df, process_batch, location, trigger_interval)


def read_daily_popularity(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily aggregates written by :func:`start_daily_popularity`."""
    return _read_output_table(spark, location).select(
        "review_date", "asin", "review_count", "avg_rating"
    )


def read_rejected_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the events rejected by :func:`start_daily_popularity`, each with its ``reason``."""
    return _rejected_events_table(spark, location).read()


def start_user_features(
    stream_df: DataFrame,
    history_df: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-user rating features. A new table is backfilled from the raw reviews in ``history_df``."""
    aggregates = rating_aggregates().plus(
        new_events=(F.sum, col("is_event").cast("long")),
        last_review_date=(F.max, col("review_date")),
    )
    backfill_df = aggregates.of(
        filter_valid_reviews(history_df).withColumn("is_event", lit(False)),
        "reviewer_id",
    )
    table = UpsertTable.open_or_create(
        stream_df.sparkSession,
        output_table_path(location),
        backfill_df.schema,
        ["reviewer_id"],
    )
    if table.is_new:
        table.replace(backfill_df)

    events_df = _deduplicate_valid_events(
        stream_df, "reviewer_id", "rating", "review_date"
    ).withColumn("is_event", lit(True))
    return start_foreach_batch(
        events_df,
        lambda batch_df, batch_id: table.accumulate(aggregates, batch_df, batch_id),
        location,
        trigger_interval,
    )


def read_user_features(spark: SparkSession, location: str) -> DataFrame:
    """Read the features of all users from the output table of :func:`start_user_features`."""
    return _read_output_table(spark, location).selectExpr(
        "reviewer_id",
        "new_events",
        "review_count AS user_review_count",
        "avg_rating AS user_avg_rating",
        "rating_stddev AS user_rating_stddev",
        "last_review_date",
    )


def start_model_error(
    stream_df: DataFrame,
    model: FactorModel,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track a model's error and coverage on incoming ratings, grouped by received date."""
    events_df = _deduplicate_valid_events(
        stream_df, "reviewer_id", "asin", "weighted_rating", _received_date()
    ).dropna(subset="weighted_rating")
    aggregates = error_aggregates()
    schema = aggregates.of(
        events_df.withColumn("prediction", lit(None).cast("double")), "received_date"
    ).schema
    table = UpsertTable.open_or_create(
        stream_df.sparkSession, output_table_path(location), schema, ["received_date"]
    )
    factor_lookups = [
        (StaticLookupTable(factors_df, join_key), join_key)
        for factors_df, join_key in model.lookups
    ]

    # Score per micro-batch instead of using a stream-static join, so hot keys can be detected and salted.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_factors = [
            (lookup.rows_for(batch_df), join_key) for lookup, join_key in factor_lookups
        ]
        table.accumulate(aggregates, predict_pairs(batch_df, batch_factors), batch_id)

    return start_foreach_batch(events_df, process_batch, location, trigger_interval)


def read_model_error(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily metrics written by :func:`start_model_error`."""
    return _read_output_table(spark, location).selectExpr(
        "received_date",
        "test_rows AS event_count",
        "scored_rows AS scored_count",
        "coverage",
        "rmse",
        "mae",
    )


def _deduplicate_valid_events(
    stream_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate valid events, selecting only ``event_id`` and ``columns`` before the shuffle."""
    return deduplicate_events(
        filter_valid_reviews(stream_df).select("event_id", *columns)
    )


def _received_date() -> Column:
    return utc_date_of_timestamp(col("received_at")).alias("received_date")


def _read_output_table(spark: SparkSession, location: str) -> DataFrame:
    return UpsertTable(spark, output_table_path(location)).read()


def _rejected_events_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{location}/set_aside", _REJECTED_EVENTS_SCHEMA)
