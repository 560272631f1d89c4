"""Reference DuckDB SQL for :mod:`ratingloom.plans.reports`, computing exact results."""

from ratingloom.plans.shared_sql import HISTORY_CTE, predicted

_PRODUCT_CTES = f"""{HISTORY_CTE},
products AS (
    SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating
    FROM history WHERE rating IS NOT NULL GROUP BY asin)"""

RATING_DISTRIBUTION = f"WITH {HISTORY_CTE} SELECT rating, count(*) AS review_count FROM history GROUP BY rating"

RATING_BY_VERIFIED = f"""
WITH {HISTORY_CTE}
SELECT verified, count(rating) AS review_count, avg(rating) AS avg_rating FROM history GROUP BY verified"""

MONTHLY_RATING_TREND = f"""
WITH {HISTORY_CTE}
SELECT year(review_date)::INTEGER AS review_year, month(review_date)::INTEGER AS review_month,
       date_trunc('month', review_date)::DATE AS month_start,
       count(rating) AS review_count, avg(rating) AS avg_rating
FROM history GROUP BY ALL"""

SEASONAL_PATTERN = f"""
WITH {HISTORY_CTE}
SELECT month(review_date)::INTEGER AS review_month, count(*) AS review_count, avg(rating) AS avg_rating,
       count(DISTINCT year(review_date)) AS year_count, count(*) / sum(count(*)) OVER () AS review_share
FROM history WHERE rating IS NOT NULL AND review_date IS NOT NULL GROUP BY review_month"""

REVIEW_LENGTH_HISTOGRAM = f"""
WITH {HISTORY_CTE},
span AS (
    SELECT (CASE WHEN min(review_length) = max(review_length) THEN 0.5 ELSE 0 END)::DOUBLE AS margin,
           min(review_length) - margin AS low, max(review_length) + margin AS high
    FROM history HAVING count(*) > 0),
filled AS (
    SELECT least(49, floor(50 * (review_length - low) / (high - low))) AS bin, count(*) AS review_count
    FROM history, span GROUP BY ALL)
SELECT bin::INTEGER AS bin, low + bin * (high - low) / 50 AS bin_start,
       low + (bin + 1) * (high - low) / 50 AS bin_end, coalesce(review_count, 0) AS review_count
FROM (SELECT unnest(range(50)) AS bin, low, high FROM span) LEFT JOIN filled USING (bin)"""

MOST_ACTIVE_USERS = f"""
WITH {HISTORY_CTE}
SELECT (row_number() OVER (ORDER BY count(rating) DESC, reviewer_id))::INTEGER AS rank,
       reviewer_id, count(rating) AS review_count
FROM history GROUP BY reviewer_id QUALIFY rank <= 5"""

COLD_START_TOP_PRODUCTS = f"""
WITH {HISTORY_CTE}
SELECT (row_number() OVER (ORDER BY round(avg(weighted_rating), 9) DESC, asin))::INTEGER AS rank,
       asin, avg(weighted_rating) AS avg_weighted_rating, count(rating) AS review_count
FROM history GROUP BY asin HAVING count(rating) > 5 QUALIFY rank <= 10"""

PRODUCT_RANKINGS = f"""
WITH {_PRODUCT_CTES}
SELECT 'most_reviewed' AS ranking, (row_number() OVER (ORDER BY review_count DESC, asin))::INTEGER AS rank, *
FROM products WHERE review_count > 5 QUALIFY rank <= 10
UNION ALL
SELECT 'top_rated', (row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, asin))::INTEGER AS rank, *
FROM products WHERE review_count > 10 QUALIFY rank <= 10"""

TOP_N_EXPORTS = f"""
WITH {_PRODUCT_CTES},
orderings (sort_column, direction, sign) AS (
    VALUES ('review_count', 'asc', 1), ('review_count', 'desc', -1),
           ('avg_rating', 'asc', 1), ('avg_rating', 'desc', -1))
SELECT sort_column, direction,
       (row_number() OVER (
           PARTITION BY sort_column, direction
           ORDER BY sign * if(sort_column = 'avg_rating', avg_rating, review_count), asin))::INTEGER AS rank,
       products.*
FROM orderings, products QUALIFY rank <= 10"""

SUMMARY_REPORT = f"""
WITH {HISTORY_CTE}, scored AS ({predicted("history")})
SELECT *
FROM (SELECT count(DISTINCT reviewer_id) AS total_users, count(DISTINCT asin) AS total_products,
             count(*) AS total_ratings, avg(rating) AS avg_rating
      FROM history),
     (SELECT sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
             coalesce(count(prediction) / nullif(count(*), 0), 0) AS coverage,
             avg((prediction >= 4 AND weighted_rating >= 4)::INTEGER) FILTER (prediction IS NOT NULL)
                 AS joint_hit_rate
      FROM scored WHERE rating IS NOT NULL AND bucket >= 85)"""

PRODUCT_RANKS = f"""
WITH {HISTORY_CTE},
totals AS (SELECT asin, count(rating) AS review_count, avg(rating) AS avg_rating FROM history GROUP BY asin)
SELECT *,
       if(review_count > 5, row_number() OVER (ORDER BY review_count DESC, asin), NULL) AS most_reviewed_rank,
       if(review_count > 10,
          row_number() OVER (ORDER BY review_count <= 10, avg_rating DESC, review_count DESC, asin),
          NULL) AS top_rated_rank
FROM totals"""
