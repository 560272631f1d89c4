"""Reference DuckDB SQL for :mod:`ratingloom.plans.segments`, computing exact results."""

from ratingloom.plans.shared_sql import HISTORY_CTE, RATING_WEIGHT, predicted

_SCALED_COLUMNS = ", ".join(
    f"coalesce(({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0), 0.5)"
    for column in ("avg_rating", "avg_sentiment", "avg_engagement", "review_count")
)

_MEMBER_CTES = f"""{HISTORY_CTE},
behavior AS (
    SELECT reviewer_id, avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment,
           avg(coalesce(0.003 * review_length + 0.03 * ratings + 0.4 * (1 - recency / 365), 0.5)) AS avg_engagement,
           count(rating) AS review_count
    FROM (SELECT *, count(rating) OVER (PARTITION BY reviewer_id) AS ratings FROM history)
    WHERE ratings > 0 GROUP BY reviewer_id),
vectors AS MATERIALIZED (SELECT *, [{_SCALED_COLUMNS}] AS scaled_features FROM behavior),
centers AS (
    SELECT segment_id, [center_rating, center_sentiment, center_engagement, center_count] AS center
    FROM segment_centers),
members AS (
    SELECT reviewer_id, segment_id, list_distance(scaled_features, center) AS distance
    FROM vectors, centers
    QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY distance, segment_id) = 1)"""

USER_BEHAVIOR_VECTORS = f"WITH {_MEMBER_CTES} SELECT * FROM vectors"

REFINED_SEGMENT_CENTERS = f"""
WITH RECURSIVE {_MEMBER_CTES},
steps (step, segment_id, center, user_count) AS (
    SELECT 0, segment_id, center, 0::BIGINT FROM centers
    UNION ALL
    SELECT step + 1, segment_id,
           CASE WHEN count(point) = 0 THEN center
                ELSE [avg(point[1]), avg(point[2]), avg(point[3]), avg(point[4])] END,
           count(point)
    FROM (SELECT step, segment_id, center,
                 CASE WHEN row_number() OVER (
                     PARTITION BY reviewer_id ORDER BY list_distance(scaled_features, center), segment_id) = 1
                 THEN scaled_features END AS point
          FROM steps LEFT JOIN vectors ON true WHERE step < 20)
    GROUP BY step, segment_id, center)
SELECT segment_id, center[1] AS center_rating, center[2] AS center_sentiment,
       center[3] AS center_engagement, center[4] AS center_count, user_count
FROM steps WHERE step = 20"""

STORED_SEGMENT_MEMBERS = f"WITH {_MEMBER_CTES} SELECT * FROM members"

SEGMENT_PROFILES = f"""
WITH {_MEMBER_CTES}
SELECT segment_id, count(DISTINCT reviewer_id) AS user_count, count(rating) AS num_ratings,
       avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment
FROM history JOIN members USING (reviewer_id) GROUP BY segment_id"""

SEGMENT_TOP_PRODUCTS = f"""
WITH {_MEMBER_CTES}
SELECT segment_id,
       (row_number() OVER (PARTITION BY segment_id ORDER BY avg(rating) DESC, count(rating) DESC, asin))::INTEGER
           AS rank,
       asin, count(rating) AS review_count, avg(rating) AS avg_rating
FROM history JOIN members USING (reviewer_id)
GROUP BY segment_id, asin HAVING count(rating) > 5 QUALIFY rank <= 10"""

METRICS_BY_SEGMENT = f"""
WITH {_MEMBER_CTES},
ratings AS (
    SELECT DISTINCT event_id, reviewer_id, asin, overall * {RATING_WEIGHT} AS weighted_rating
    FROM review_feed WHERE overall IS NOT NULL)
SELECT segment_id, count(*) AS event_count, count(prediction) / count(*) AS coverage, sqrt(avg(miss * miss)) AS rmse
FROM ({predicted("ratings")}) JOIN members USING (reviewer_id) GROUP BY segment_id"""
