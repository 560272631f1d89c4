"""Test shared-reviewer counts for product pairs."""

from ratingloom.cluster import create_small_dataframe
from ratingloom.operators import audiences


def test_counting_prunes_pairs_that_cannot_reach_min_support(spark):
    products = [("a", 1, 3), ("b", 1, 2), ("c", 0, 2), ("d", 0, 3)]
    rows = [
        (str(user), asin, slack)
        for asin, slack, reviewer_count in products
        for user in range(reviewer_count)
    ]
    pairs_df = create_small_dataframe(
        spark, rows, "reviewer_id string, asin string, spare int"
    )
    result_df = audiences._count_shared_reviewers(
        pairs_df, pairs_df.groupBy("reviewer_id").count(), support=2
    )
    assert sorted(result_df.collect()) == [
        ("a", "b", 2),
        ("a", "d", 3),
        ("b", "a", 2),
        ("d", "a", 3),
    ]
