"""Test the relational operators on examples that can be verified by hand."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_repeat, desc, lit, repeat

from ratingloom.cluster import (
    CHECKPOINT_SETTING,
    new_output_dir,
    run_concurrently,
    get_shared_dir,
    create_small_dataframe,
)
from ratingloom.functions.ratings import activity_level
from ratingloom.operators import joins
from ratingloom.operators.features import add_features
from ratingloom.operators.ranking import add_row_number
from ratingloom.operators.recommend import nest_recommendations
from tests.comparison import assert_same_rows


def test_activity_levels(spark):
    row = (
        spark.range(1)
        .select(*(activity_level(lit(count)) for count in (4, 5, 19, 20)))
        .first()
    )
    assert tuple(row) == ("low", "medium", "medium", "high")


def test_rows_are_numbered_across_partitions(spark, configure):
    df = spark.range(5_000).selectExpr("id", "id < 1234 AS early")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_number(df, [desc("id")], "number", restart_by=["early"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df.collect(),
        ((n, n < 1234, (1233 if n < 1234 else 4999) - n) for n in range(5_000)),
    )


@pytest.mark.parametrize("threshold", ["10240", "10240b", "10k", "10KB"])
def test_is_broadcastable_uses_actual_data_size(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins.is_broadcastable(spark.range(100))
    assert not joins.is_broadcastable(
        spark.range(100).select(repeat(lit("x"), 200).alias("text"))
    )
    assert not joins.is_broadcastable(
        spark.range(100).select(array_repeat("id", 50).alias("vector"))
    )


def test_recommendations_are_nested_in_rank_order(spark):
    recommendations_df = create_small_dataframe(
        spark,
        [("u", 2, "a", 1.0), ("u", 1, "b", 2.0)],
        "reviewer_id string, rank int, asin string, score double",
    )
    assert [
        entry.asin
        for entry in nest_recommendations(recommendations_df).first().recommendations
    ] == ["b", "a"]


def test_output_dirs_are_unique_and_under_shared_dir(spark):
    assert new_output_dir(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_output_dir(spark, "x") != new_output_dir(spark, "x")


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
