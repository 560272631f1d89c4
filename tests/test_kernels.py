"""Test the NumPy kernels against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from ratingloom.kernels.arrays import to_lists, to_matrix
from ratingloom.kernels.clusters import init_centers
from ratingloom.kernels.shelf_guide import ItemBlockIndex, pack_block, unpack_block
from ratingloom.kernels.top_k import ItemBlock


@pytest.mark.parametrize("seed", range(6))
def test_block_search_matches_full_sort(seed):
    rng = np.random.default_rng(seed)
    item_count = int(rng.integers(1, 1500))
    user_count = 60
    # Use coarse values to produce many tied scores.
    items = (
        rng.integers(-1, 4, (item_count, 3)) * rng.integers(0, 4, (item_count, 1)) / 4
    )
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    users = rng.integers(-1, 3, (user_count, 3)) / 2
    keys = rng.permutation(item_count)
    bonus = rng.choice([0.0, 0.25, -np.inf], item_count)
    k_per_user = rng.choice(
        [1, 10, 300, 2**31 - 1] if seed % 2 else [3, 10], user_count
    )
    scan_limits = rng.choice([50, 200, 9999], user_count)
    min_scores = rng.choice([-np.inf, -np.inf, 1.0], user_count)
    seen = [
        rng.choice(item_count + 9, rng.integers(item_count + 1)).tolist() for _ in users
    ]

    block = ItemBlock(
        pa.table({"item": keys, "features": to_lists(items), "bonus": bonus}),
        decimals=12,
    )
    columns = {
        "wanted": k_per_user,
        "features": to_lists(users),
        "seen": seen,
        "horizon": scan_limits,
        "floor": min_scores,
    }
    (actual,) = block.search(
        pa.record_batch({"reviewer_id": np.arange(user_count), **columns})
    )

    expected = []
    for user, scores in enumerate(users @ items.T + bonus):
        is_eligible = (np.arange(item_count) < scan_limits[user]) & ~np.isin(
            keys, seen[user]
        )
        is_eligible &= np.isfinite(scores) & (scores >= min_scores[user])
        top_k = sorted(zip(-scores[is_eligible], keys[is_eligible]))[: k_per_user[user]]
        expected += [
            (user, rank, key, -score)
            for rank, (score, key) in enumerate(top_k, start=1)
        ]
    assert (
        list(
            zip(
                *actual.select(["reviewer_id", "rank", "item", "score"])
                .to_pydict()
                .values()
            )
        )
        == expected
    )


@pytest.mark.parametrize("spread", [0.0, 0.05, 3.0])
def test_item_scores_never_exceed_block_upper_bound(spread):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=8) + spread * rng.normal(size=(200, 8))) * rng.choice(
        [0, 0.5, 1], (200, 1)
    )
    users = rng.normal(size=(300, 8)) * rng.choice([0, 1, 9], (300, 1))
    bonus = rng.normal(size=200)
    block = pack_block(
        pa.table(
            {
                "shelf": [0] * 200,
                "item": range(200),
                "features": to_lists(vectors),
                "bonus": bonus,
            }
        )
    )
    assert (ItemBlockIndex(block).ceilings(users) >= users @ vectors.T + bonus).all()
    assert (
        to_matrix(unpack_block(block).sort_by("item")["features"]).tolist()
        == vectors.tolist()
    )


def test_init_centers_selects_low_weight_outlier_and_caps_at_point_count():
    points = np.array([[0.0], [0.01], [0.3], [1.0]])
    weights = np.array([100.0, 100.0, 100.0, 1.0])
    assert init_centers(
        points, weights, 3, np.random.default_rng(1)
    ).ravel() == pytest.approx([0.005, 0.3, 1.0])
    assert init_centers(
        points, weights, 9, np.random.default_rng(1)
    ).ravel() == pytest.approx(points.ravel())


def test_zero_user_vector_yields_only_k_candidates(monkeypatch):
    candidate_counts = []
    original_find_candidates = ItemBlock._contenders

    def find_candidates_spy(*args):
        rows, columns = original_find_candidates(*args)
        candidate_counts.append(len(rows))
        return rows, columns

    monkeypatch.setattr(ItemBlock, "_contenders", find_candidates_spy)
    keys = np.random.default_rng(0).permutation(5000)
    block = ItemBlock(
        pa.table(
            {
                "item": keys,
                "features": to_lists(np.ones((5000, 1))),
                "bonus": np.zeros(5000),
            }
        ),
        12,
    )
    user = {
        "reviewer_id": "a",
        "wanted": 3,
        "features": [0.0],
        "seen": [1],
        "horizon": 5000,
        "floor": -np.inf,
    }
    (actual,) = block.search(pa.RecordBatch.from_pylist([user]))
    assert actual["item"].to_pylist() == [0, 2, 3] and sum(candidate_counts) == 3
