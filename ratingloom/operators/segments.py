"""User segmentation: behavioral features, k-means clustering and segment profiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    sqrt,
    when,
)

from ratingloom.cluster import checkpoint, create_small_dataframe
from ratingloom.functions.ratings import UNDATED_ENGAGEMENT, engagement_score
from ratingloom.operators import kmeans
from ratingloom.operators.features import count_and_mean_aggs
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.kmeans import Centers, Clustering
from ratingloom.operators.ranking import top_n_per_group
from ratingloom.operators.splits import DEFAULT_SEED

BEHAVIOR_COLUMNS = ("avg_rating", "avg_sentiment", "avg_engagement", "review_count")
CENTER_COLUMNS = (
    "center_rating",
    "center_sentiment",
    "center_engagement",
    "center_count",
)

SEGMENT_COUNT = 5
SWEEP_COUNTS = range(2, 11)


def build_behavior_vectors(reviews: DataFrame) -> DataFrame:
    """Return ``BEHAVIOR_COLUMNS``, ``scaled_features`` and ``row_count`` for each user with a rating.

    Each feature is min-max scaled to [0, 1] across users, or set to 0.5 if it is constant.
    """
    # Engagement is linear in length and age, so its mean can be derived from their means without a self-join.
    dated_length = when(isnotnull("recency"), col("review_length"))
    dated_engagement = engagement_score(
        avg(dated_length), count("rating"), avg("recency")
    )
    dated_fraction = count("recency") / count("*")
    users = checkpoint(
        reviews.groupBy("reviewer_id")
        .agg(
            *count_and_mean_aggs(),
            avg("sentiment_score").alias("avg_sentiment"),
            (
                dated_fraction * dated_engagement
                + (1 - dated_fraction) * UNDATED_ENGAGEMENT
            ).alias("avg_engagement"),
            count("*").alias("row_count"),
        )
        .filter("review_count > 0")
    )
    ranges = users.selectExpr(
        *(f"array(min({name}), max({name}))" for name in BEHAVIOR_COLUMNS)
    ).first()
    scaled = array(
        *(
            _min_max_scale(name, *bounds)
            for name, bounds in zip(BEHAVIOR_COLUMNS, ranges)
        )
    )
    return users.select(
        "reviewer_id",
        *BEHAVIOR_COLUMNS,
        scaled.alias(kmeans.FEATURES_COLUMN),
        "row_count",
    )


def read_centers(table: DataFrame) -> Centers:
    """Collect cluster centers from a table with ``segment_id`` and the ``CENTER_COLUMNS``."""
    rows = table.select("segment_id", *CENTER_COLUMNS).collect()
    if not rows:
        raise ValueError("Expected at least one segment center.")
    return {segment_id: center for segment_id, *center in rows}


def build_centers_table(
    spark: SparkSession, centers: Centers, sizes: dict[int, int]
) -> DataFrame:
    """Return the cluster centers in their storage schema, with the ``user_count`` of each."""
    schema = f"segment_id bigint, {', '.join(f'{name} double' for name in CENTER_COLUMNS)}, user_count bigint"
    return create_small_dataframe(
        spark,
        ((key, *center, sizes[key]) for key, center in sorted(centers.items())),
        schema,
    )


def fit_segments(
    vectors: DataFrame, k_values: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, Clustering]:
    """Fit k-means on the user vectors for each segment count in ``k_values``."""
    return kmeans.fit(vectors, "reviewer_id", k_values, seed)


def build_sweep_table(spark: SparkSession, models: dict[int, Clustering]) -> DataFrame:
    """Return the centers and training cost for each k, for choosing k with the elbow method."""
    rows = (
        (k, sum(model.sizes.values()), list(model.centers.values()), model.cost)
        for k, model in models.items()
    )
    return create_small_dataframe(
        spark,
        rows,
        "k int, user_count bigint, centers array<array<double>>, training_cost double",
    )


def assign_segments(vectors: DataFrame, centers: Centers) -> DataFrame:
    """Add the ``segment_id`` of the nearest center and the Euclidean ``distance`` to it."""
    nearest = vectors.withColumn("nearest", kmeans.nearest_center(centers))
    return nearest.select(
        *vectors.columns,
        "nearest.segment_id",
        sqrt("nearest.squared_distance").alias("distance"),
    )


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the size, rating count, mean rating and mean sentiment of each segment from :func:`assign_segments`.

    Per-user means are weighted by their counts, which is equivalent to averaging over the reviews.
    """
    return assignments.groupBy("segment_id").agg(
        count("*").alias("user_count"),
        F.sum("review_count").alias("num_ratings"),
        expr("sum(avg_rating * review_count) / sum(review_count) AS avg_rating"),
        expr("sum(avg_sentiment * row_count) / sum(row_count) AS avg_sentiment"),
    )


def add_segment(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``segment_id`` from ``assignments``, dropping rows whose user has no segment."""
    return lookup_join(
        df, assignments.select("reviewer_id", "segment_id"), "reviewer_id", "inner"
    )


def segment_top_products(
    reviews: DataFrame, assignments: DataFrame, n: int = 10, support: int = 5
) -> DataFrame:
    """Return each segment's ``n`` top-rated products among those its users rated more than ``support`` times."""
    ratings = add_segment(reviews.select("reviewer_id", "asin", "rating"), assignments)
    products = (
        ratings.groupBy("segment_id", "asin")
        .agg(*count_and_mean_aggs())
        .filter(col("review_count") > support)
    )
    ranked = top_n_per_group(
        products, ["segment_id"], n, [desc("avg_rating"), desc("review_count"), "asin"]
    )
    return ranked.select("segment_id", "rank", "asin", "review_count", "avg_rating")


def _min_max_scale(
    name: str, min_value: float | None, max_value: float | None
) -> Column:
    # Mathematically equal means can differ by floating-point error, which must not be scaled up to [0, 1].
    if min_value is None or math.isclose(
        min_value, max_value, rel_tol=1e-12, abs_tol=1e-12
    ):
        return lit(0.5)
    return (col(name) - min_value) / (max_value - min_value)
