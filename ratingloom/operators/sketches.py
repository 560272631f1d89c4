"""Approximate aggregations using mergeable sketches: single pass, fixed memory and minimal shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
    year,
)

from ratingloom.cluster import checkpoint

# A theta sketch with 2^14 entries is exact up to that many distinct keys, with about 0.8% error above it.
THETA_BITS = 14
# The relative rank error of a returned quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Term sketches are merged in this many groups first, so no task receives one per input partition.
MERGE_GROUPS = 64


def approximate_summary(reviews: DataFrame) -> DataFrame:
    """Return the row count, mean rating and approximate distinct users and products per period.

    Periods are each year, ``undated`` and ``all``. The ``all`` row merges the others, so reviews are scanned once.
    """
    period = coalesce(year("review_date").cast("string"), lit("undated"))
    periods = checkpoint(
        reviews.groupBy(period.alias("period")).agg(
            count("*").alias("rows"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("rating_sum"),
            theta_sketch_agg(xxhash64("reviewer_id"), THETA_BITS).alias("users"),
            theta_sketch_agg(xxhash64("asin"), THETA_BITS).alias("products"),
        )
    )
    overall = periods.agg(
        lit("all").alias("period"),
        *(F.sum(name).alias(name) for name in ("rows", "ratings", "rating_sum")),
        *(
            theta_union_agg(name, THETA_BITS).alias(name)
            for name in ("users", "products")
        ),
    )
    return periods.unionByName(overall).select(
        "period",
        coalesce("rows", lit(0)).alias("total_ratings"),
        try_divide("rating_sum", "ratings").alias("avg_rating"),
        theta_sketch_estimate("users").alias("approx_users"),
        theta_sketch_estimate("products").alias("approx_products"),
    )


def length_quantiles(
    reviews: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the review count and approximate review length percentiles (``p50`` etc.) per rating."""
    quantiles = percentile_approx(
        "review_length", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    by_rating = reviews.groupBy("rating").agg(
        count("*").alias("review_count"), quantiles.alias("quantiles")
    )
    columns = (
        col("quantiles")[i].alias(f"p{percent}")
        for i, percent in enumerate(percentiles)
    )
    return by_rating.select("rating", "review_count", *columns)


def frequent_terms(
    terms: DataFrame, min_support: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Return the ``term`` values with relative frequency of at least ``min_support``, using a frequent-items sketch.

    Terms below ``min_support - tolerance`` are never reported, and the error of each count is less than
    ``tolerance`` times the row count.
    """
    # A sketch that tracks n terms has an error below 3.5 / n of the total, here half the tolerance.
    tracked = math.ceil(7 / tolerance)
    group = pmod(spark_partition_id(), lit(MERGE_GROUPS))
    sketch = expr(f"approx_top_k_accumulate(term, {tracked})")
    partial = (
        terms.withColumn("group", group)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail on zero sketches.
    merged = partial.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked}) AS leaders"
        ),
        F.sum("rows").alias("total_occurrences"),
    )
    top_terms = merged.select(
        inline("leaders").alias("term", "approx_occurrences"), "total_occurrences"
    )
    return top_terms.filter(
        col("approx_occurrences")
        >= (min_support - tolerance / 2) * col("total_occurrences")
    )
