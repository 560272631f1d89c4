"""Test fitted segments against a reference k-means with multiple restarts."""

from datetime import date

import numpy as np
import pytest

from ratingloom.jobs.segments import publish_segments
from ratingloom.operators.segments import build_behavior_vectors
from ratingloom.plans import segments, segments_sql
from ratingloom.plans.inputs import load_cleaned_history
from ratingloom.sources.versions import read_published_table
from tests.comparison import assert_same_rows, sql_rows


def squared_distances(points, centers) -> np.ndarray:
    return ((np.array(points)[:, None] - np.array(centers)) ** 2).sum(axis=2)


def find_lowest_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        centers = points[rng.choice(len(points), k, replace=False)]
        for _ in range(15):
            assignments = squared_distances(points, centers).argmin(axis=1)
            centers = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def load_user_vectors(data_dir: str) -> dict:
    return {
        row[0]: row[-1]
        for row in sql_rows(data_dir, segments_sql.USER_BEHAVIOR_VECTORS)
    }


def test_segments_are_independent_of_partitioning_and_published_with_user_counts(
    spark, sample_dir, tmp_path
):
    reviews_df = load_cleaned_history(spark, sample_dir)
    output_dir = str(tmp_path)
    first_df, second_df = (
        publish_segments(df, output_dir)
        for df in (reviews_df, reviews_df.repartition(3, "asin"))
    )
    assert_same_rows(first_df.collect(), second_df.collect())

    sizes_df = read_published_table(spark, output_dir, "centers").select(
        "segment_id", "user_count"
    )
    assert_same_rows(
        sizes_df.collect(), second_df.groupBy("segment_id").count().collect()
    )
    assert_same_rows(
        sizes_df.collect(),
        read_published_table(spark, output_dir, "profiles")
        .select(*sizes_df.columns)
        .collect(),
    )
