"""Jobs that cluster users into segments and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ratingloom.cluster import run_concurrently
from ratingloom.operators.segments import (
    SEGMENT_COUNT,
    assign_segments,
    build_behavior_vectors,
    build_centers_table,
    fit_segments,
    segment_profiles,
    build_sweep_table,
)
from ratingloom.operators.splits import DEFAULT_SEED
from ratingloom.sources.versions import VersionedFolder, write_table


def publish_segments(
    reviews: DataFrame,
    location: str,
    segment_count: int = SEGMENT_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Atomically replace the stored segments (see :func:`write_segments`) and return the ``members`` table."""
    with VersionedFolder(reviews.sparkSession, location).publish() as version_dir:
        return write_segments(reviews, version_dir, segment_count, seed=seed)


def write_segments(
    reviews: DataFrame,
    output_dir: str,
    segment_count: int = SEGMENT_COUNT,
    compared_counts: Sequence[int] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users from cleaned reviews, write four tables to a new directory and return ``members``.

    ``members`` holds each user's raw and scaled behavior features, ``segment_id`` and ``center``. ``profiles``
    summarizes the segments, ``centers`` holds their centers and sizes, and ``costs`` compares the
    clustering cost for ``segment_count`` and each of ``compared_counts``.
    """
    spark = reviews.sparkSession
    vectors = build_behavior_vectors(reviews)
    fits_by_k = fit_segments(vectors, sorted({segment_count, *compared_counts}), seed)
    selected_fit = fits_by_k[segment_count]

    all_centers = lit(list(selected_fit.centers.values())).cast("array<array<double>>")
    members = assign_segments(vectors, selected_fit.centers).withColumn(
        "center", all_centers[expr("int(segment_id)")]
    )
    stored_members, *_ = run_concurrently(
        spark,
        lambda: write_table(members, f"{output_dir}/members"),
        lambda: segment_profiles(members).write.parquet(f"{output_dir}/profiles"),
        lambda: build_centers_table(
            spark, selected_fit.centers, selected_fit.sizes
        ).write.parquet(f"{output_dir}/centers"),
        lambda: build_sweep_table(spark, fits_by_k).write.parquet(
            f"{output_dir}/costs"
        ),
    )
    return stored_members
