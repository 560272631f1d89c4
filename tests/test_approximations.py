"""Test that approximate queries match exact results within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand

from ratingloom.operators import sketches
from ratingloom.plans import text
from ratingloom.plans.shared_sql import HISTORY_CTE, VOCABULARY_CTES

PAIRWISE_COSINE_SQL = f"""
WITH {HISTORY_CTE}, {VOCABULARY_CTES},
weights AS (
    SELECT asin, term, count(*) * idf AS weight FROM uses JOIN vocabulary USING (term) GROUP BY asin, term, idf),
unit AS (
    SELECT asin, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY asin)) AS weight
    FROM weights WHERE weight > 0)
SELECT a.asin, b.asin, sum(a.weight * b.weight)
FROM unit a JOIN unit b USING (term) WHERE a.asin <> b.asin GROUP BY ALL"""


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_top_k_recall(rows, all_scores, k: int) -> float:
    """Validate the ranks and scores of ``(query_id, rank, item_id, score)`` rows and return recall@k."""
    exact_scores = defaultdict(dict)
    retrieved = defaultdict(list)
    for query_id, item_id, score in all_scores:
        exact_scores[query_id][item_id] = score
    for query_id, rank, item_id, score in sorted(rows):
        assert (
            rank == len(retrieved[query_id]) + 1 <= k
            and item_id not in retrieved[query_id]
        )
        assert score == pytest.approx(exact_scores[query_id][item_id])
        assert all(
            exact_scores[query_id][previous_id] >= score - 1e-9
            for previous_id in retrieved[query_id]
        )
        retrieved[query_id].append(item_id)

    top_scores = {
        query_id: sorted(scores.values())[-k:]
        for query_id, scores in exact_scores.items()
    }
    hits = sum(
        exact_scores[query_id][item_id] >= top_scores[query_id][0] - 1e-9
        for query_id in exact_scores
        for item_id in retrieved[query_id]
    )
    return hits / sum(map(len, top_scores.values())) if top_scores else 1.0


def test_saturated_sketches_are_accurate_and_unaffected_by_duplicates_and_partitioning(
    spark,
):
    reviews_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "string(id) AS reviewer_id",
        "string(id div 15) AS asin",
        "5D AS rating",
        "DATE '2020-01-01' AS review_date",
    )
    duplicated_df = reviews_df.union(reviews_df).repartition(7, rand(1))
    (original_counts,), (duplicated_counts,) = (
        sketches.approximate_summary(df)
        .select("approx_users", "approx_products")
        .distinct()
        .collect()
        for df in (reviews_df, duplicated_df)
    )
    assert original_counts == duplicated_counts
    assert tuple(original_counts) == pytest.approx((300_000, 20_000), rel=0.03)
