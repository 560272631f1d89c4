"""Queries that validate, clean and convert incoming reviews."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingloom.cluster import new_output_dir, run_concurrently, repartition_if_needed
from ratingloom.jobs.ingest import quarantine_lines
from ratingloom.operators.audits import audit_review_quality
from ratingloom.plans.inputs import AS_OF, load_cleaned_history
from ratingloom.sources.formats import load_table, save_table
from ratingloom.sources.intake import CLEAN_FIELDS, lines_per_file
from ratingloom.sources.json_lines import parse_lines
from ratingloom.sources.tables import read_table

FILE_FORMATS = ("parquet", "orc", "json", "csv")


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that meet the minimum text length, with date, age, weighted rating, length and sentiment."""
    return load_cleaned_history(spark, data_dir).select("review_id", *CLEAN_FIELDS)


def rejected_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that fail validation, with their source file and rejection reason."""
    lines = repartition_if_needed(read_table(spark, data_dir, "review_lines"))
    return quarantine_lines(lines, new_output_dir(spark, "quarantine"))


def review_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and skipped lines per raw file to help identify broken exports."""
    return lines_per_file(
        parse_lines(repartition_if_needed(read_table(spark, data_dir, "review_lines")))
    )


def review_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that fail each of nine data quality checks, to validate the data before training."""
    return audit_review_quality(
        repartition_if_needed(read_table(spark, data_dir, "reviews")), AS_OF
    )


def convert_review_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as Parquet, ORC, JSON and CSV, then read each copy back and return their union."""
    reviews = read_table(spark, data_dir, "reviews")
    output_dir = new_output_dir(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        save_table(reviews, f"{output_dir}/{file_format}", file_format)
        reloaded = load_table(
            spark, f"{output_dir}/{file_format}", file_format, reviews.schema
        )
        return reloaded.select(lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(round_trip, fmt) for fmt in FILE_FORMATS)),
    )
