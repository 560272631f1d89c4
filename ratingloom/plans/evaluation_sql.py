"""DuckDB SQL reference queries for :mod:`ratingloom.plans.evaluation`."""

from ratingloom.plans.shared_sql import (
    CANDIDATE_CTES,
    EVENTS_CTE,
    HISTORY_CTE,
    predicted,
)

_TEST_CTES = f"{HISTORY_CTE}, test AS (FROM ({predicted('history')}) WHERE rating IS NOT NULL AND bucket >= 85)"

METRICS_BY_ACTIVITY = f"""
WITH {_TEST_CTES},
levelled AS (
    SELECT *, count(*) OVER (PARTITION BY reviewer_id) AS own_rows,
           CASE WHEN own_rows < 5 THEN 'low' WHEN own_rows < 20 THEN 'medium' ELSE 'high' END AS own_level
    FROM test)
SELECT coalesce(own_level, 'all') AS activity_level, count(*) AS test_rows, count(prediction) AS scored_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       coalesce(count(prediction) / nullif(count(*), 0), 0) AS coverage,
       avg((prediction >= 4 AND weighted_rating >= 4)::INTEGER) FILTER (prediction IS NOT NULL) AS joint_hit_rate
FROM levelled GROUP BY ROLLUP (own_level)"""

MODEL_VERSUS_BASELINES = f"""
WITH {_TEST_CTES},
training AS (FROM history WHERE rating IS NOT NULL AND bucket < 70),
guesses AS (
    SELECT weighted_rating, global_mean,
           unnest(['global_mean', 'user_mean', 'product_mean', 'stored_model']) AS predictor,
           unnest([global_mean, user_mean, product_mean, prediction]) AS guess
    FROM test
    LEFT JOIN (SELECT reviewer_id, avg(weighted_rating) AS user_mean FROM training GROUP BY ALL) USING (reviewer_id)
    LEFT JOIN (SELECT asin, avg(weighted_rating) AS product_mean FROM training GROUP BY ALL) USING (asin),
    (SELECT avg(weighted_rating) AS global_mean FROM training))
SELECT predictor, count(weighted_rating) AS test_rows,
       count(weighted_rating) FILTER (guess IS NULL AND predictor <> 'global_mean') AS fallback_rows,
       sqrt(avg(pow(coalesce(guess, global_mean) - weighted_rating, 2)) FILTER (global_mean IS NOT NULL)) AS rmse,
       avg(abs(coalesce(guess, global_mean) - weighted_rating)) FILTER (global_mean IS NOT NULL) AS mae
FROM (SELECT unnest(['global_mean', 'user_mean', 'product_mean', 'stored_model']) AS predictor)
LEFT JOIN guesses USING (predictor)
GROUP BY predictor"""

RANKING_METRICS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {CANDIDATE_CTES},
cutoffs AS (SELECT unnest([5, 10]) AS k),
relevant AS (
    SELECT reviewer_id, asin FROM feed_events
    SEMI JOIN user_factors USING (reviewer_id) SEMI JOIN history USING (reviewer_id)
    WHERE weighted_rating >= 4
    EXCEPT SELECT reviewer_id, asin FROM history),
per_user AS (
    SELECT k, reviewer_id, count(*) AS relevant, count(*) FILTER (rank <= k) AS hits
    FROM relevant LEFT JOIN ranked_candidates USING (reviewer_id, asin), cutoffs GROUP BY k, reviewer_id)
SELECT k, count(reviewer_id) AS user_count, avg(hits / k) AS precision_at_k, avg(hits / relevant) AS recall_at_k
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k"""

MODEL_COVERAGE_AUDIT = f"""
WITH {HISTORY_CTE},
reviewed AS (
    SELECT side, source_key, count(*) AS row_count
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([reviewer_id, asin]) AS source_key FROM history)
    GROUP BY ALL),
modelled AS (
    SELECT 'user' AS side, reviewer_id AS source_key, features FROM user_factors
    UNION ALL SELECT 'item', asin, features FROM item_factors)
SELECT side,
       count(*) FILTER (row_count IS NOT NULL AND features IS NOT NULL) AS keys_in_both,
       count(row_count) FILTER (features IS NULL) AS keys_only_in_reviews,
       count(features) FILTER (row_count IS NULL) AS keys_only_in_model,
       coalesce(sum(row_count) FILTER (features IS NULL), 0)::BIGINT AS uncovered_reviews,
       count(*) FILTER (list_max(features) = 0) AS zero_vectors
FROM (SELECT unnest(['user', 'item']) AS side)
LEFT JOIN (FROM reviewed FULL JOIN modelled USING (side, source_key)) USING (side)
GROUP BY side"""

STRATEGY_COMPARISON = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {CANDIDATE_CTES},
relevant AS (
    SELECT reviewer_id, asin FROM feed_events
    SEMI JOIN user_factors USING (reviewer_id) SEMI JOIN history USING (reviewer_id)
    WHERE weighted_rating >= 4
    EXCEPT SELECT reviewer_id, asin FROM history),
people AS (SELECT DISTINCT reviewer_id FROM relevant),
figures AS (
    SELECT asin, unnest(['most_reviewed', 'cold_start']) AS strategy, unnest([ratings, mean]) AS figure
    FROM (SELECT asin, count(rating) AS ratings, round(avg(weighted_rating), 9) AS mean FROM history GROUP BY asin)
    WHERE ratings > 5),
lists AS (
    SELECT 'model' AS strategy, reviewer_id, asin FROM ranked_candidates WHERE rank <= 10
    UNION ALL
    SELECT strategy, p.reviewer_id, f.asin FROM people p, figures f
    WHERE NOT EXISTS (FROM history h WHERE h.reviewer_id = p.reviewer_id AND h.asin = f.asin)
    QUALIFY row_number() OVER (PARTITION BY strategy, p.reviewer_id ORDER BY figure DESC, f.asin) <= 10),
hits AS (
    SELECT strategy, reviewer_id, bool_or(strategy = 'model') OVER (PARTITION BY reviewer_id) AS by_model
    FROM (SELECT DISTINCT strategy, reviewer_id FROM lists JOIN relevant USING (reviewer_id, asin))),
counts AS (
    SELECT strategy, (SELECT count(*) FROM people) AS user_count, count(reviewer_id) AS hit_users,
           count(*) FILTER (NOT by_model) AS wins,
           (SELECT count(*) FROM hits WHERE strategy = 'model') - count(*) FILTER (by_model) AS losses
    FROM (SELECT unnest(['model', 'most_reviewed', 'cold_start']) AS strategy) LEFT JOIN hits USING (strategy)
    GROUP BY strategy)
SELECT *, (wins - losses) / sqrt(nullif(wins + losses, 0)) AS z_score FROM counts"""
