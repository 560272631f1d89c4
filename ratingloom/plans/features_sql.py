"""DuckDB SQL reference queries for :mod:`ratingloom.plans.features`."""

from ratingloom.plans.shared_sql import HISTORY_CTE

_FEATURE_CTES = f"""{HISTORY_CTE},
product_stats AS (
    SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating,
           coalesce(stddev_samp(rating), 0) AS rating_stddev
    FROM history GROUP BY asin),
user_stats AS (
    SELECT reviewer_id, count(rating) AS user_review_count, avg(rating) AS user_avg_rating,
           coalesce(stddev_samp(rating), 0) AS user_rating_stddev
    FROM history GROUP BY reviewer_id),
features AS (
    SELECT *,
           (rating - user_avg_rating) / coalesce(nullif(user_rating_stddev, 0), 1) AS user_zscore,
           coalesce(0.003 * review_length + 0.03 * user_review_count + 0.4 * (1 - recency / 365), 0.5)
               AS engagement_score
    FROM history JOIN product_stats USING (asin) JOIN user_stats USING (reviewer_id)),
dictionaries AS (
    SELECT side, source_key,
           row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, source_key) - 1 AS id,
           count(*) AS row_count
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([reviewer_id, asin]) AS source_key FROM history)
    GROUP BY side, source_key)"""

PRODUCT_RATING_STATS = f"WITH {_FEATURE_CTES} SELECT * FROM product_stats"

USER_RATING_STATS = f"WITH {_FEATURE_CTES} SELECT * FROM user_stats"

REVIEW_FEATURES = f"""
WITH {_FEATURE_CTES}
SELECT review_id, review_length, recency, review_count, avg_rating, rating_stddev,
       user_review_count, user_avg_rating, user_rating_stddev, user_zscore, engagement_score
FROM features"""

RATING_OUTLIERS = f"""
WITH {_FEATURE_CTES}
SELECT review_id, reviewer_id, asin, rating, user_avg_rating, user_zscore
FROM features WHERE round(abs(user_zscore), 6) >= 2"""

ID_DICTIONARIES = f"WITH {_FEATURE_CTES} SELECT * FROM dictionaries"

MODEL_TABLE = f"""
WITH {_FEATURE_CTES}
SELECT review_id, u.id AS user_id, i.id AS item_id, rating, weighted_rating, sentiment_score,
       engagement_score, user_zscore, review_count, user_review_count, reviewer_id, asin
FROM features
JOIN dictionaries u ON u.side = 'user' AND u.source_key = reviewer_id
JOIN dictionaries i ON i.side = 'item' AND i.source_key = asin"""

SPLIT_RATINGS = f"""
WITH {HISTORY_CTE}
SELECT review_id, reviewer_id, asin,
       CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split_name
FROM history"""

LATEST_RATING_MATRIX = f"""
WITH {HISTORY_CTE}
SELECT reviewer_id, asin, review_id, rating, weighted_rating,
       count(*) OVER (PARTITION BY reviewer_id, asin) AS times_rated
FROM history
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin ORDER BY unix_review_time DESC NULLS LAST, review_id DESC) = 1"""


def _prior_stats_sql(key: str, prefix: str) -> str:
    window = f"OVER (PARTITION BY {key} ORDER BY unix_review_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""count(rating) {window} AS {prefix}review_count, avg(rating) {window} AS {prefix}avg_rating,
       coalesce(stddev_samp(rating) {window}, 0) AS {prefix}rating_stddev"""


POINT_IN_TIME_FEATURES = f"""
WITH {HISTORY_CTE}
SELECT review_id, {_prior_stats_sql("asin", "prior_")}, {_prior_stats_sql("reviewer_id", "prior_user_")}
FROM history WHERE unix_review_time IS NOT NULL
UNION ALL SELECT review_id, 0, NULL, 0, 0, NULL, 0 FROM history WHERE unix_review_time IS NULL"""
