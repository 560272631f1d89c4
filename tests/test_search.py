"""Test exact and approximate top-k search on synthetic factors with similar norms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from ratingloom.kernels.arrays import to_lists
from ratingloom.operators import search
from ratingloom.operators.catalog import Catalog
from ratingloom.operators.model import FactorModel
from ratingloom.operators.recommend import Recommender

NUM_USERS = 300


@pytest.fixture
def scored_pairs(monkeypatch) -> list[int]:
    """Record the maximum number of user-item pairs that each ``Catalog.search`` call may score."""
    pair_counts, original_search = [], Catalog.search

    def search_spy(catalog, probes_df, *args):
        block_sizes = dict(
            zip(*catalog.descriptions.select(["shelf", "size"]).to_pydict().values())
        )
        pair_counts.append(
            sum(
                block_sizes[block_id] * count
                for block_id, count in probes_df.groupBy("shelf").count().collect()
            )
        )
        return original_search(catalog, probes_df, *args)

    monkeypatch.setattr(Catalog, "search", search_spy)
    return pair_counts


def make_factors(count: int, spread: float) -> np.ndarray:
    """Generate non-negative vectors with roughly unit norm, clustered around 20 centers."""
    centers = np.random.default_rng(0).gamma(0.3, size=(20, 16))
    rng = np.random.default_rng(count)
    vectors = rng.choice(centers, count) + spread * rng.gamma(0.3, size=(count, 16))
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        * rng.uniform(0.97, 1.0, (count, 1))
    )


def make_search_inputs(
    spark, user_vectors: np.ndarray, item_vectors: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return user, item and seen-pair DataFrames and the expected top 10. Each user's top 2 items are marked seen."""
    ranked_items = np.argsort(-user_vectors @ item_vectors.T, axis=1)
    user_keys = np.arange(len(user_vectors)).astype(str)
    tables = [
        {"reviewer_id": user_keys, "features": to_lists(user_vectors)},
        {
            "asin": np.arange(len(item_vectors)).astype(str),
            "features": to_lists(item_vectors),
        },
        {
            "reviewer_id": np.repeat(user_keys, 2),
            "asin": ranked_items[:, :2].ravel().astype(str),
        },
    ]
    return [spark.createDataFrame(pa.table(table)) for table in tables], ranked_items[
        :, 2:12
    ]


def as_matrix(recommendations_df) -> np.ndarray:
    rows = sorted(
        (int(row.reviewer_id), row.rank, int(row.asin))
        for row in recommendations_df.collect()
    )
    return np.array(rows)[:, 2].reshape(NUM_USERS, 10)


def test_exact_search_prunes_dissimilar_blocks(spark, monkeypatch, scored_pairs):
    monkeypatch.setattr(search, "SHELF_ITEMS", 300)
    (users_df, items_df, seen_df), expected = make_search_inputs(
        spark, make_factors(NUM_USERS, 0.1), make_factors(3000, 0.1)
    )
    result_df = search.ExactSearch(items_df).best_items(
        users_df.withColumn("wanted", lit(10)), seen_df
    )
    assert as_matrix(result_df).tolist() == expected.tolist()
    assert sum(scored_pairs) < 0.25 * NUM_USERS * 3000


def test_full_catalog_results_are_ranked_across_tasks(spark, monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(search, "SHELF_ITEMS", 1200)
    user_vectors = make_factors(3, 0.1)
    item_vectors = make_factors(1500, 0.1)
    k_per_user = [10, 1100, 10**9]
    (users_df, items_df, seen_df), _ = make_search_inputs(
        spark, user_vectors, item_vectors
    )
    queries_df = users_df.withColumn(
        "wanted", lit(k_per_user)[col("reviewer_id").cast("int")]
    )
    actual = search.ExactSearch(items_df).best_items(queries_df, seen_df).collect()

    unseen = np.argsort(-user_vectors @ item_vectors.T, axis=1)[:, 2:].tolist()
    expected = [
        (user, *entry)
        for user, item_ids in enumerate(unseen)
        for entry in enumerate(item_ids[: k_per_user[user]], 1)
    ]
    assert (
        sorted((int(row.reviewer_id), row.rank, int(row.asin)) for row in actual)
        == expected
    )


def test_approximate_search_scales_sublinearly_with_catalog_size(
    spark, monkeypatch, scored_pairs
):
    monkeypatch.setattr(search, "AUDITED_USERS", 60)
    for item_count in (1000, 16_000):
        input_dfs, expected = make_search_inputs(
            spark, make_factors(NUM_USERS, 1.0), make_factors(item_count, 1.0)
        )
        actual = as_matrix(
            search.approximate_top_k(*input_dfs, k=10, target_recall=0.97)
        )
        assert (
            np.mean(
                [
                    np.isin(actual_ids, expected_ids)
                    for actual_ids, expected_ids in zip(actual, expected)
                ]
            )
            >= 0.9
        )
    small_scan_fraction, large_scan_fraction = (
        np.array(scored_pairs) / NUM_USERS / [1000, 16_000]
    )
    assert large_scan_fraction < 0.6 * small_scan_fraction < 0.3


def test_users_resolved_by_first_block_skip_later_search_rounds(spark, monkeypatch):
    input_counts = []
    original_search = search._search_in_waves

    def search_spy(catalog, users_df, top_k_df, *args):
        input_counts.append((users_df.count(), top_k_df.count()))
        return original_search(catalog, users_df, top_k_df, *args)

    monkeypatch.setattr(search, "_search_in_waves", search_spy)
    monkeypatch.setattr(search, "SHELF_ITEMS", 100)
    user_vectors = make_factors(NUM_USERS, 0.1) + 1
    item_vectors = make_factors(110, 0.1) + 1
    item_vectors[100:] /= 10
    # Put nearly all of one user's weight on a feature that is zero in every high-norm item vector.
    user_vectors[0, 1:], item_vectors[:100, 0] = 0, 0
    user_vectors[0, 1] = 1e-3
    (users_df, items_df, seen_df), expected = make_search_inputs(
        spark, user_vectors, item_vectors
    )
    result_df = search.ExactSearch(items_df).best_items(
        users_df.withColumn("wanted", lit(10)), seen_df
    )
    assert as_matrix(result_df).tolist() == expected.tolist()
    assert input_counts == [(1, 10)]


@pytest.mark.parametrize(("item_count", "shelved"), [(150, []), (200, [40])])
def test_first_block_grows_with_user_count_up_to_a_limit(
    spark, monkeypatch, item_count, shelved
):
    catalog_sizes = []
    monkeypatch.setattr(
        search, "Catalog", lambda *args: catalog_sizes.append(args[1]) or Catalog(*args)
    )
    monkeypatch.setattr(search, "SHELF_ITEMS", 20)
    monkeypatch.setattr(search, "USERS_PER_BROADCAST_SHELF", 10)
    (users_df, items_df, seen_df), expected = make_search_inputs(
        spark, make_factors(NUM_USERS, 1.0), make_factors(item_count, 1.0)
    )
    # Only reviewed products can be recommended, so add a dummy user who has reviewed them all.
    reviews_df = seen_df.union(items_df.selectExpr("'stranger'", "asin"))
    assert (
        as_matrix(
            Recommender(FactorModel(users_df, items_df), reviews_df).best_unseen()
        ).tolist()
        == expected.tolist()
    )
    assert catalog_sizes == shelved


def test_first_block_includes_low_norm_items_with_high_bonus(
    spark, monkeypatch, scored_pairs
):
    monkeypatch.setattr(search, "SHELF_ITEMS", 20)
    user_vectors = make_factors(NUM_USERS, 0.1)
    item_vectors = make_factors(60, 0.1)
    item_vectors[:20] /= 2
    (users_df, items_df, _), _ = make_search_inputs(spark, user_vectors, item_vectors)
    boosted_items_df = items_df.withColumn("bonus", expr("if(int(asin) < 20, 5D, 0D)"))
    result_df = search.ExactSearch(boosted_items_df).best_items(
        users_df.withColumn("wanted", lit(10))
    )
    assert (
        as_matrix(result_df).tolist()
        == np.argsort(-user_vectors @ item_vectors[:20].T)[:, :10].tolist()
    )
    assert scored_pairs == []


def test_inlining_seen_items_gives_same_results_without_shuffling_users(
    spark, monkeypatch
):
    shuffled_counts = []
    original_search = Catalog._search_in_parties

    def search_spy(catalog, probes_df, *args):
        shuffled_counts.append(probes_df.count())
        return original_search(catalog, probes_df, *args)

    monkeypatch.setattr(Catalog, "_search_in_parties", search_spy)
    input_dfs, _ = make_search_inputs(
        spark, make_factors(NUM_USERS, 1.0), make_factors(400, 1.0)
    )
    inlined_result = as_matrix(
        search.approximate_top_k(*input_dfs, k=10, target_recall=0.97)
    )
    monkeypatch.setattr(search, "MAX_CARRIED_ITEMS", 1)
    assert (
        as_matrix(
            search.approximate_top_k(*input_dfs, k=10, target_recall=0.97)
        ).tolist()
        == inlined_result.tolist()
    )
    assert shuffled_counts[0] == 0 and shuffled_counts[1] >= NUM_USERS
