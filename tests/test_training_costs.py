"""Tests for shuffle volume and disk usage during training."""

import pytest
from pyspark.sql.functions import crc32, expr, lit

from ratingloom.jobs import warm_start
from tests.shuffles import track_shuffle_bytes

RATINGS, RANK = 6_000, 50


@pytest.fixture
def ratings(spark):
    keys = ["string(id) AS reviewer_id", "string(id % 200) AS asin"]
    return spark.range(RATINGS).selectExpr(
        *keys, "3 + hash(id) / 2e9 AS weighted_rating"
    )


def make_item_vectors(ratings_df):
    features = expr(
        f"transform(sequence(1, {RANK}), place -> float(0.3 + hash(asin, place) / 1e10))"
    )
    return ratings_df.select("asin").distinct().withColumn("features", features)


def test_warm_start_cleans_up_vector_shuffle_files_after_saving_iterations(
    spark, ratings, monkeypatch, tmp_path
):
    shuffle_bytes = []
    as_model = warm_start._as_model
    get_shuffle_bytes = track_shuffle_bytes(spark)
    monkeypatch.setattr(
        warm_start,
        "_as_model",
        lambda *args: shuffle_bytes.append(get_shuffle_bytes()) or as_model(*args),
    )
    reviews_df = ratings.withColumn("rating", lit(3))
    items_df = make_item_vectors(ratings).withColumn("item_id", crc32("asin"))
    progress_df = warm_start.continue_training(
        reviews_df, items_df, str(tmp_path / "progress"), str(tmp_path / "model"), 2
    )
    assert progress_df.count() == 2 and shuffle_bytes[0] < 3 * RANK * RATINGS
