"""Data quality and model coverage checks to run before training and serving."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from ratingloom.functions.dates import utc_date
from ratingloom.functions.ratings import is_usable
from ratingloom.operators.dictionaries import SIDE_KEY, SIDES, count_keys
from ratingloom.operators.model import FactorModel

MIN_RATING = 1
MAX_RATING = 5

_CONTENT_COLUMNS = ("overall", "review_text", "summary", "unix_review_time", "verified")


def audit_review_quality(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the count and fraction of raw reviews that fail each check, computed in a single scan.

    Duplicates are detected by a SHA-256 digest of their content, so no text is shuffled.
    """
    violations = {
        "null_text": isnull("review_text"),
        "short_text": ~is_usable(col("review_text")),
        "null_rating": isnull("overall"),
        "rating_out_of_range": ~col("overall").between(MIN_RATING, MAX_RATING),
        "null_time": isnull("unix_review_time"),
        "future_time": utc_date(col("unix_review_time"))
        > lit(as_of.isoformat()).cast("date"),
        "null_verified": isnull("verified"),
    }
    # Adding 0.0 normalizes -0.0 to 0.0; they are the same rating but would serialize differently.
    hashed = raw.withColumn("overall", col("overall") + 0.0).withColumn(
        "content", unhex(sha2(to_json(struct(*_CONTENT_COLUMNS)), 256))
    )
    record_counts = hashed.groupBy("reviewer_id", "asin", "content").agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    sums = [F.sum(name).alias(name) for name in ("rows", *violations)]
    pair_counts = record_counts.groupBy("reviewer_id", "asin").agg(
        count("*").alias("records"), *sums
    )
    totals = pair_counts.agg(
        *sums,
        (F.sum("rows") - F.sum("records")).alias("repeated_record"),
        (F.sum("rows") - count("*")).alias("repeated_pair"),
    )
    checks = totals.unpivot(
        "rows",
        [*violations, "repeated_record", "repeated_pair"],
        "check_name",
        "failing_rows",
    )
    return checks.select(
        "check_name", "failing_rows", try_divide("failing_rows", "rows").alias("share")
    ).fillna(0)


def audit_model_coverage(model: FactorModel, reviews: DataFrame) -> DataFrame:
    """Report key overlap between model and reviews, uncovered reviews and zero vectors, with one row per side."""
    model_keys = model.by_side().select(
        *SIDE_KEY, forall("features", lambda value: value == 0).alias("is_zero")
    )
    keys = count_keys(reviews).join(model_keys, SIDE_KEY, "full").drop("source_key")
    # Placeholder rows keep a side with no keys in the report without affecting the counts.
    placeholders = reviews.sparkSession.range(1).select(
        explode(lit([side.name for side in SIDES])).alias("side")
    )

    in_reviews = isnotnull("row_count")
    in_model = isnotnull("is_zero")
    return (
        keys.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            count_if(in_reviews & in_model).alias("keys_in_both"),
            count_if(in_reviews & ~in_model).alias("keys_only_in_reviews"),
            count_if(in_model & ~in_reviews).alias("keys_only_in_model"),
            F.sum(when(in_reviews & ~in_model, col("row_count")).otherwise(0)).alias(
                "uncovered_reviews"
            ),
            count_if("is_zero").alias("zero_vectors"),
        )
    )
