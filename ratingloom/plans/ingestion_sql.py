"""Reference DuckDB SQL for :mod:`ratingloom.plans.ingestion`."""

from ratingloom.plans.shared_sql import (
    VALIDATED_LINES_CTES,
    HISTORY_CTE,
    clean_reviews_sql,
)

_CLEAN_COLUMNS = """
    reviewer_id, asin, rating, review_text, summary, unix_review_time, verified,
    review_date, recency, verified_weight, weighted_rating, review_length, sentiment_score"""

CLEANED_REVIEWS = f"WITH {HISTORY_CTE} SELECT review_id, {_CLEAN_COLUMNS} FROM history"

INGESTED_REVIEWS = f"WITH {VALIDATED_LINES_CTES} SELECT {_CLEAN_COLUMNS} FROM ({clean_reviews_sql('accepted_lines')})"

REJECTED_REVIEW_LINES = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, raw_line, verdict AS reason FROM checked_lines WHERE verdict NOT IN ('accepted', 'skipped')"""

REVIEW_FILE_REPORT = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines
FROM checked_lines GROUP BY file_name"""

REVIEW_QUALITY_AUDIT = """
WITH checks (check_name, failing_rows) AS (
    SELECT 'null_text', count(*) FROM reviews WHERE review_text IS NULL
    UNION ALL SELECT 'short_text', count(*) FROM reviews WHERE length(review_text) <= 5
    UNION ALL SELECT 'null_rating', count(*) FROM reviews WHERE overall IS NULL
    UNION ALL SELECT 'rating_out_of_range', count(*) FROM reviews WHERE overall < 1 OR overall > 5
    UNION ALL SELECT 'null_time', count(*) FROM reviews WHERE unix_review_time IS NULL
    UNION ALL SELECT 'future_time', count(*) FROM reviews WHERE unix_review_time >= epoch(DATE '2025-01-02')
    UNION ALL SELECT 'null_verified', count(*) FROM reviews WHERE verified IS NULL
    UNION ALL SELECT 'repeated_record',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (review_id) FROM reviews)) FROM reviews
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (reviewer_id, asin)) FROM reviews)
SELECT *, coalesce(failing_rows / nullif((SELECT count(*) FROM reviews), 0), 0) AS share FROM checks"""

CONVERT_REVIEW_FORMATS = (
    "SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, * FROM reviews"
)
