"""Reference DuckDB SQL for :mod:`ratingloom.plans.incremental`, using full recomputation."""

from ratingloom.plans.shared_sql import EVENTS_CTE, HISTORY_CTE

_ALL_ROWS_CTES = f"{HISTORY_CTE}, {EVENTS_CTE}, all_rows AS (FROM history UNION ALL BY NAME FROM feed_events)"

CURRENT_REVIEWS = """
SELECT reviewer_id, asin, origin, source_id, overall, review_text, summary, unix_review_time, verified
FROM (SELECT *, 'reviews' AS origin, review_id AS source_id FROM reviews
      UNION ALL BY NAME
      SELECT *, 'feed' AS origin, event_id AS source_id FROM review_feed)
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin
    ORDER BY unix_review_time DESC NULLS LAST, origin = 'feed' DESC, source_id DESC) = 1"""

REFRESHED_PRODUCT_STATS = f"""
WITH {_ALL_ROWS_CTES}
SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating,
       coalesce(stddev_samp(rating), 0) AS rating_stddev, count(rating) FILTER (event_id IS NOT NULL) AS added_ratings
FROM all_rows GROUP BY asin"""

HISTORY_BY_YEAR = f"""
WITH {_ALL_ROWS_CTES}
SELECT year(review_date)::INTEGER AS review_year, count(review_id) AS stored_rows, count(event_id) AS added_rows,
       avg(rating) AS avg_rating
FROM all_rows GROUP BY ALL"""

EXTENDED_ID_DICTIONARIES = f"""
WITH {_ALL_ROWS_CTES},
known AS (
    SELECT 'user' AS side, reviewer_id AS source_key, user_id AS id FROM user_factors
    UNION ALL SELECT 'item', asin, item_id FROM item_factors),
newcomers AS (
    SELECT side, source_key, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, source_key) AS place
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([reviewer_id, asin]) AS source_key FROM all_rows)
    ANTI JOIN known USING (side, source_key)
    GROUP BY side, source_key)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT side, source_key, place + coalesce((SELECT max(id) FROM known WHERE known.side = n.side), -1), true
FROM newcomers n"""
