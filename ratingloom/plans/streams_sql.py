"""Reference DuckDB SQL for :mod:`ratingloom.plans.streams`, computing the final tables in a single batch."""

from ratingloom.plans.shared_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    RECEIVED_DATE,
    REQUESTS_CTE,
    SHORTLIST_CTES,
    VOCABULARY_CTES,
    top_keywords_sql,
    lexicon_scores_sql,
    predicted,
)

DAILY_POPULARITY = f"""
WITH {EVENTS_CTE}
SELECT review_date, asin, count(rating) AS review_count, avg(rating) AS avg_rating
FROM feed_events WHERE {RECEIVED_DATE} <= review_date + 1 GROUP BY ALL"""

MONTHLY_TREND = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('month', review_date)::DATE AS month_start, count(rating) AS review_count, avg(rating) AS avg_rating
FROM feed_events GROUP BY ALL"""

USER_FEATURES = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}
SELECT reviewer_id, count(event_id) AS new_events, count(rating) AS user_review_count,
       avg(rating) AS user_avg_rating, coalesce(stddev_samp(rating), 0) AS user_rating_stddev,
       max(review_date) AS last_review_date
FROM (FROM history UNION ALL BY NAME FROM feed_events) GROUP BY reviewer_id HAVING new_events > 0"""

MODEL_ERROR = f"""
WITH {EVENTS_CTE}
SELECT {RECEIVED_DATE} AS received_date, count(*) AS event_count, count(prediction) AS scored_count,
       count(prediction) / count(*) AS coverage, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM ({predicted("feed_events")}) WHERE rating IS NOT NULL GROUP BY ALL"""

ENRICHED_EVENTS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {VOCABULARY_CTES}
SELECT event_id, asin, scores.sentiment_score, keywords
FROM feed_events
JOIN ({lexicon_scores_sql("feed_events", "event_id")}) scores USING (event_id)
JOIN ({top_keywords_sql("feed_events", "event_id", "term_count")}) USING (event_id)"""

SHORTLIST_RESPONSES = f"""
WITH {HISTORY_CTE}, {SHORTLIST_CTES}, {REQUESTS_CTE}
SELECT request_id, rank, reviewer_id, asin, score FROM requests JOIN shortlists USING (reviewer_id)"""
