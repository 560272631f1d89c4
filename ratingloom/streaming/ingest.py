"""Streaming job that ingests and cleans review files from a landing directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingloom.sources.intake import PARTITION_FIELDS, intake_rows, read_intake
from ratingloom.sources.json_lines import stream_lines
from ratingloom.streaming.runner import start, output_table_path


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each line of every new JSON Lines file to an intake table exactly once.

    Cleaned reviews and quarantined lines share a single file sink, so they are committed together.
    """
    intake_df = intake_rows(stream_lines(spark, landing_dir), as_of).hint(
        "rebalance", *PARTITION_FIELDS
    )
    writer = (
        intake_df.writeStream.format("parquet")
        .partitionBy(*PARTITION_FIELDS)
        .option("path", output_table_path(location))
    )
    return start(spark, writer, location, trigger_interval)


def read_ingested(spark: SparkSession, location: str) -> DataFrame:
    """Read the intake table written by :func:`start_ingest`."""
    return read_intake(spark, output_table_path(location))
