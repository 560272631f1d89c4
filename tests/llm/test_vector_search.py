"""Test exact and approximate vector search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm import queries, queries_sql, vector_blocks
from ratingloom.llm.impact_search import exact_top_k, quantize_embedding
from ratingloom.llm.kernels.cross_polytope import CrossPolytopeHash, hadamard
from ratingloom.llm.kernels.impact_index import ImpactIndex
from ratingloom.llm.nearest_neighbors import build_index
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_sql, read_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 1.0]),
    (1, [2.0]),
    (2, [0.0, 2.0]),
    (2, [0.0, 2.0]),
    (3, [0.0, 0.0]),
    (4, []),
    (5, [-1.0, 0.0, 7.0]),
]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "SHARD_VECTORS", 400)
    monkeypatch.setattr(vector_blocks, "BLOCK_QUERIES", 40)


def compute_exact_neighbors(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return neighbors


def compute_recall(
    actual: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    actual, expected = sorted(actual), compute_exact_neighbors(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-12)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_neighbors(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_NEIGHBORS,
    )


def test_exact_search_handles_duplicate_vectors_across_blocks(spark, small_blocks):
    vectors = np.random.default_rng(0).integers(-3, 4, (1200, 12))
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<int>"
    )
    actual = exact_top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7).collect()
    assert_same_rows(actual, compute_exact_neighbors(vectors, range(0, 1200, 10), 7))


def test_exact_search_handles_edge_case_and_invalid_vectors(spark):
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, EDGE_CASE_VECTORS + INVALID_VECTORS, SCHEMA)
    )
    vectors_df = vectors_df.withColumn(
        "embedding", quantize_embedding("embedding", 1.5)
    )
    actual = exact_top_k(
        vectors_df.filter("vec_id IN (0, 4, 20, 22)"), vectors_df, 20
    ).collect()
    expected = [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 3, 0), (0, 4, 4, 0), (0, 5, 5, -2)]
    assert_same_rows(
        actual,
        expected
        + [
            (4, rank, vec_id, 0) for rank, vec_id in enumerate([0, 1, 2, 3, 5], start=1)
        ],
    )


def test_exact_search_raises_on_int64_score_overflow(spark):
    vectors_df = create_small_dataframe(
        spark, [(0, [2**40]), (1, [2**40])], "vec_id long, embedding array<long>"
    )
    with pytest.raises(PythonException, match="64 bits"):
        exact_top_k(vectors_df, vectors_df, 1).collect()


@pytest.mark.parametrize("scale", [0, 1, 30, 10**8])
def test_impact_index_never_prunes_top_k_neighbors(scale):
    rng = np.random.default_rng(scale)
    vectors = np.rint(rng.normal(size=(900, 40)) * scale).astype(np.int64)
    vectors[1:300] = vectors[0] + rng.integers(-1, 2, (299, 40)) * (scale > 0)
    candidates = dict(ImpactIndex(vectors).possible_members(vectors[::4], 5))
    for query_id, scores in enumerate(vectors[::4] @ vectors.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(
            candidates[query_id]
        )


def test_search_terminates_early_when_few_components_dominate():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 3, (3000, 64)) + 100 * (rng.random((3000, 64)) < 0.06)
    index = ImpactIndex(vectors)
    candidate_count = sum(
        len(rows) for _, rows in index.possible_members(vectors[:50], 10)
    )
    assert (
        index.postings_read < 0.3 * 50 * vectors.size
        and candidate_count < 0.2 * 50 * len(vectors)
    )


def test_approximate_query_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    actual = queries.approximate_neighbors(spark, sample_dir).collect()
    assert compute_recall(actual, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_generalizes_beyond_audit_sample_with_varying_norms_and_duplicates(
    spark, small_blocks
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 100)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[1::3] = vectors[1]
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = (
        build_index(vectors_df)
        .search(vectors_df.filter("vec_id % 5 = 0"), 10, audit_queries=60)
        .collect()
    )
    assert compute_recall(actual, vectors, range(0, 1500, 5), 10) >= 0.9


def test_approximate_search_handles_edge_case_and_invalid_vectors(spark):
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, EDGE_CASE_VECTORS + INVALID_VECTORS, SCHEMA)
    )
    actual = (
        build_index(vectors_df)
        .search(vectors_df.filter("vec_id IN (0, 3, 4, 20, 22)"), 20)
        .collect()
    )
    assert_same_rows(actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 5, -1.0)])


def test_empty_inputs_return_no_neighbors(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    non_empty_df = create_small_dataframe(spark, EDGE_CASE_VECTORS, SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, empty_df),
        (empty_df, non_empty_df),
        (non_empty_df, empty_df),
    ):
        assert (
            exact_top_k(queries_df, vectors_df, 3).collect()
            == build_index(vectors_df).search(queries_df, 3).collect()
            == []
        )


def test_lsh_finds_near_neighbors_with_few_candidates():
    rng = np.random.default_rng(3)
    lsh = CrossPolytopeHash(64, tables=16, seed=0)
    vectors = rng.normal(size=(4000, 64))
    query_vectors = vectors[:100] + 0.5 * rng.normal(size=(100, 64))
    buckets = lsh.buckets(vectors)
    candidates = list(lsh.candidates(buckets, query_vectors, probes=6))

    is_found = [query_id in rows for query_id, rows in enumerate(candidates)]
    assert is_found == list(lsh.probes_to_reach(query_vectors, buckets[:100]) <= 6)
    assert np.mean(is_found) > 0.95 and np.mean(
        list(map(len, candidates))
    ) < 0.02 * len(vectors)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard(np.eye(16)) == pytest.approx(matrix)
