"""Report tables over cleaned reviews. Each uses partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    month,
    sequence,
    trunc,
    year,
)

from ratingloom.cluster import checkpoint, run_concurrently
from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.features import count_and_mean_aggs
from ratingloom.operators.ranking import top_n

# Support thresholds: a product must have more ratings than this to be listed.
MOST_REVIEWED_SUPPORT = 5
TOP_RATED_SUPPORT = 10
COLD_START_SUPPORT = 5

# Means of weighted ratings are compared at this precision, so summation order cannot break a tie.
MEAN_DECIMALS = 9


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews by rating value, including null."""
    return reviews.groupBy("rating").agg(count("*").alias("review_count"))


def rating_by_verified(reviews: DataFrame) -> DataFrame:
    """Return the rating count and mean by ``verified`` purchase status, including null."""
    return reviews.groupBy("verified").agg(*count_and_mean_aggs())


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Return the rating count and mean for each month. Undated reviews are grouped under a null month."""
    monthly = reviews.groupBy(trunc("review_date", "month").alias("month_start")).agg(
        *count_and_mean_aggs()
    )
    return monthly.select(
        year("month_start").alias("review_year"),
        month("month_start").alias("review_month"),
        "*",
    )


def seasonal_pattern(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings by calendar month across all years, with each month's share of the total."""
    dated_reviews = filter_rated(reviews).filter(isnotnull("review_date"))
    monthly = dated_reviews.groupBy(month("review_date").alias("review_month")).agg(
        *count_and_mean_aggs(), count_distinct(year("review_date")).alias("year_count")
    )
    all_months_window = Window.partitionBy()
    return monthly.withColumn(
        "review_share",
        col("review_count") / F.sum("review_count").over(all_months_window),
    )


def length_histogram(reviews: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of review lengths, including empty bins. Empty input gives no rows.

    Bins are half-open, except that the last one includes the maximum length. If all lengths are
    equal, the bins span a range of one character centered on that length.
    """
    length_counts = checkpoint(
        reviews.groupBy("review_length").agg(count("*").alias("review_count"))
    )
    bounds = length_counts.agg(
        F.min("review_length").alias("low"), F.max("review_length").alias("high")
    ).dropna()
    low, high = bounds.first() or (0, 0)
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_index = least(
        floor((col("review_length") - low) * bins / (high - low)), lit(bins - 1)
    )
    binned = length_counts.select(bin_index.cast("int").alias("bin"), "review_count")
    empty_bins = bounds.select(
        explode(sequence(lit(0), lit(bins - 1))).alias("bin"),
        lit(0).alias("review_count"),
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy("bin")
        .agg(F.sum("review_count").alias("review_count"))
    )
    return counts.select(
        "bin",
        (low + col("bin") * float(high - low) / bins).alias("bin_start"),
        (low + (col("bin") + 1) * float(high - low) / bins).alias("bin_end"),
        "review_count",
    )


def dataset_summary(reviews: DataFrame) -> DataFrame:
    """Return one row with the distinct user and product counts, review count (rated or not) and mean rating."""
    return reviews.agg(
        count_distinct("reviewer_id").alias("total_users"),
        count_distinct("asin").alias("total_products"),
        count("*").alias("total_ratings"),
        avg("rating").alias("avg_rating"),
    )


def most_active_users(reviews: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` users with the most ratings."""
    counts = reviews.groupBy("reviewer_id").agg(count("rating").alias("review_count"))
    return top_n(counts, n, [desc("review_count"), "reviewer_id"])


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Return the rating count and mean for every product with at least one rating."""
    return filter_rated(reviews).groupBy("asin").agg(*count_and_mean_aggs())


def most_reviewed(
    products: DataFrame, n: int | None = 10, support: int = MOST_REVIEWED_SUPPORT
) -> DataFrame:
    """Return the top ``n`` rows of :func:`product_ratings` (all if ``None``) by rating count."""
    return top_n(
        products.filter(col("review_count") > support),
        n,
        [desc("review_count"), "asin"],
    )


def top_rated(
    products: DataFrame, n: int | None = 10, support: int = TOP_RATED_SUPPORT
) -> DataFrame:
    """Return the top ``n`` rows of :func:`product_ratings` (all if ``None``) by mean rating, then rating count."""
    order_by = [desc("avg_rating"), desc("review_count"), "asin"]
    return top_n(products.filter(col("review_count") > support), n, order_by)


def product_ranks(reviews: DataFrame) -> DataFrame:
    """Return every product with its most-reviewed and top-rated ranks, null where it has too few ratings."""
    products = checkpoint(reviews.groupBy("asin").agg(*count_and_mean_aggs()))
    ranks_by_count, ranks_by_mean = run_concurrently(
        reviews.sparkSession,
        lambda: most_reviewed(products, None).selectExpr(
            "asin", "rank AS most_reviewed_rank"
        ),
        lambda: top_rated(products, None).selectExpr("asin", "rank AS top_rated_rank"),
    )
    return products.join(ranks_by_count, "asin", "left").join(
        ranks_by_mean, "asin", "left"
    )


def cold_start_products(
    reviews: DataFrame, support: int = COLD_START_SUPPORT
) -> DataFrame:
    """Return the products with enough ratings to recommend to cold-start users, with their mean weighted rating."""
    aggs = [
        avg("weighted_rating").alias("avg_weighted_rating"),
        count("weighted_rating").alias("review_count"),
    ]
    return reviews.groupBy("asin").agg(*aggs).filter(col("review_count") > support)


def recommend_cold_start(
    reviews: DataFrame, n: int = 10, support: int = COLD_START_SUPPORT
) -> DataFrame:
    """Return the top ``n`` rows of :func:`cold_start_products` by mean weighted rating."""
    order_by = [F.round("avg_weighted_rating", MEAN_DECIMALS).desc(), "asin"]
    return top_n(cold_start_products(reviews, support), n, order_by)
