"""Reference DuckDB SQL for :mod:`ratingloom.plans.recommendations`, computing exact results by brute force."""

from ratingloom.plans.shared_sql import (
    CANDIDATE_CTES,
    DOT_PRODUCT,
    HISTORY_CTE,
    REQUESTS_CTE,
    SHORTLIST_CTES,
    predicted,
)

SCORED_RATING_PAIRS = f"""
WITH {HISTORY_CTE}
SELECT review_id, user_id, item_id, weighted_rating, prediction
FROM ({predicted("history")}) WHERE prediction IS NOT NULL"""

ALL_USER_RECOMMENDATIONS = f"WITH {HISTORY_CTE}, {CANDIDATE_CTES} SELECT * FROM ranked_candidates WHERE rank <= 10"

REQUEST_RESPONSES = f"""
WITH {HISTORY_CTE}, {CANDIDATE_CTES}, {REQUESTS_CTE}
SELECT request_id, rank, reviewer_id, asin, score
FROM requests JOIN ranked_candidates USING (reviewer_id) WHERE rank <= wanted"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {HISTORY_CTE}, {CANDIDATE_CTES},
strangers AS (
    SELECT reviewer_id FROM review_feed
    EXCEPT SELECT reviewer_id FROM user_factors SEMI JOIN history USING (reviewer_id)),
well_rated AS (SELECT asin, avg(weighted_rating) AS score FROM history GROUP BY asin HAVING count(rating) > 5),
offers AS (
    SELECT *, 'model' AS origin FROM candidates SEMI JOIN review_feed USING (reviewer_id)
    UNION ALL
    SELECT reviewer_id, asin, score, 'fallback' FROM strangers s, well_rated w
    WHERE NOT EXISTS (FROM history h WHERE h.reviewer_id = s.reviewer_id AND h.asin = w.asin))
SELECT reviewer_id,
       (row_number() OVER (PARTITION BY reviewer_id ORDER BY round(score, 9) DESC, asin))::INTEGER AS rank,
       asin, score, origin
FROM offers QUALIFY rank <= 10"""

HYBRID_RECOMMENDATIONS = f"""
WITH {HISTORY_CTE}, {CANDIDATE_CTES},
bonuses AS (SELECT asin, 0.5 * avg(sentiment_score) + 0.1 * ln(1 + count(*)) AS bonus FROM history GROUP BY asin)
SELECT reviewer_id,
       (row_number() OVER (PARTITION BY reviewer_id ORDER BY round(score + bonus, 9) DESC, asin))::INTEGER AS rank,
       asin, score AS model_score, score + bonus AS blended_score
FROM candidates JOIN bonuses USING (asin) QUALIFY rank <= 10"""

SHORTLIST_RECOMMENDATIONS = (
    f"WITH {HISTORY_CTE}, {SHORTLIST_CTES} SELECT * FROM shortlists"
)

ACTIVE_USER_RECOMMENDATIONS = f"""
WITH {HISTORY_CTE},
active AS (SELECT reviewer_id FROM history GROUP BY reviewer_id ORDER BY count(rating) DESC, reviewer_id LIMIT 5)
SELECT reviewer_id,
       (row_number() OVER (PARTITION BY reviewer_id ORDER BY {DOT_PRODUCT} DESC, item_id))::INTEGER AS rank,
       item_id, CASE WHEN i.asin IN (SELECT asin FROM history) THEN i.asin ELSE 'unknown' END AS asin, {DOT_PRODUCT} AS score
FROM active JOIN user_factors u USING (reviewer_id), item_factors i QUALIFY rank <= 10"""

RECOMMENDATION_EXPOSURE = f"""
WITH {HISTORY_CTE}, {CANDIDATE_CTES}
SELECT asin, usable_reviews, count(rank) AS times_recommended, avg(rank) AS avg_rank
FROM (SELECT asin, count(*) AS usable_reviews FROM history GROUP BY asin)
LEFT JOIN (FROM ranked_candidates WHERE rank <= 10) USING (asin)
GROUP BY ALL"""

ALSO_REVIEWED_PRODUCTS = f"""
WITH {HISTORY_CTE},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size FROM (SELECT DISTINCT reviewer_id, asin FROM history)),
partners AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared_reviewers, count(*) / sqrt(a.size * b.size) AS similarity
    FROM audiences a JOIN audiences b USING (reviewer_id)
    WHERE a.asin <> b.asin GROUP BY a.asin, b.asin, a.size, b.size HAVING count(*) > 5)
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY round(similarity, 9) DESC, other_asin))::INTEGER AS rank,
       other_asin, shared_reviewers, similarity
FROM partners QUALIFY rank <= 10"""
