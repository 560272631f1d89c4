"""DuckDB SQL fragments shared by the reference queries. Most are common table expressions."""

_POSITIVE_WORDS = "['great', 'good', 'excellent', 'amazing', 'love', 'perfect', 'best']"
_NEGATIVE_WORDS = (
    "['bad', 'poor', 'terrible', 'worst', 'hate', 'disappointing', 'awful']"
)

# DuckDB lowercases the dotted capital I (U+0130) to a plain i; the full Unicode mapping keeps a combining dot.
LOWERCASE_TEXT = "lower(replace(coalesce(review_text, ''), chr(304), 'i' || chr(775)))"
TOKENS = f"regexp_extract_all({LOWERCASE_TEXT}, '[a-z0-9_]+')"
RATING_WEIGHT = "(CASE WHEN verified THEN 1.2 ELSE 0.8 END)::DOUBLE"
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"
RECEIVED_DATE = "DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INTEGER"


def sentiment_score_sql(pos_count: str, neg_count: str) -> str:
    """Build an expression that computes the sentiment score from positive and negative match counts."""
    return f"coalesce(({pos_count} - {neg_count}) / nullif({pos_count} + {neg_count}, 0), 0)::DOUBLE"


def sentiment_category_sql(score: str) -> str:
    """Build an expression that maps a sentiment score to its category."""
    return f"CASE WHEN {score} > 0.3 THEN 'positive' WHEN {score} < -0.3 THEN 'negative' ELSE 'neutral' END"


def clean_reviews_sql(table: str) -> str:
    """Build a query that selects the valid rows of a raw reviews table and adds all derived columns."""
    match_counts = (
        f"len([cue FOR cue IN {words} IF contains({LOWERCASE_TEXT}, cue)])"
        for words in (_POSITIVE_WORDS, _NEGATIVE_WORDS)
    )
    return f"""
    SELECT *,
           overall AS rating,
           DATE '1970-01-01' + floor(unix_review_time / 86400)::INTEGER AS review_date,
           (DATE '2025-01-01' - review_date)::INTEGER AS recency,
           {RATING_WEIGHT} AS verified_weight,
           overall * verified_weight AS weighted_rating,
           length(review_text)::INTEGER AS review_length,
           {sentiment_score_sql(*match_counts)} AS sentiment_score,
           ('0x' || substr(md5('42|' || reviewer_id || '|' || asin), 1, 8))::BIGINT % 100 AS bucket
    FROM {table}
    WHERE length(review_text) > 5"""


def lexicon_scores_sql(table: str, key: str) -> str:
    """Build a query for each row's lexicon match counts, sentiment score and category."""
    return f"""
    SELECT {key},
           count(DISTINCT word) FILTER (polarity = 'positive')::INTEGER AS pos_count,
           count(DISTINCT word) FILTER (polarity = 'negative')::INTEGER AS neg_count,
           {sentiment_score_sql("pos_count", "neg_count")} AS sentiment_score,
           {sentiment_category_sql("sentiment_score")} AS sentiment_category
    FROM (SELECT {key}, unnest(list_append({TOKENS}, NULL)) AS word FROM {table})
    LEFT JOIN opinion_words USING (word)
    GROUP BY {key}"""


def top_keywords_sql(table: str, key: str, weight_expr: str) -> str:
    """Build a query for each row's top five ``vocabulary`` terms, ranked by ``weight_expr``."""
    return f"""
    SELECT {key}, coalesce(keywords, []) AS keywords
    FROM {table}
    LEFT JOIN (
        SELECT {key}, list(term ORDER BY {weight_expr} DESC, term_index)[:5] AS keywords
        FROM (
            SELECT {key}, term, count(*) AS term_count
            FROM (SELECT {key}, unnest({TOKENS}) AS term FROM {table})
            GROUP BY ALL)
        JOIN vocabulary USING (term)
        GROUP BY {key}) USING ({key})"""


def predicted(table: str) -> str:
    """Build a query that adds the stored model's ``prediction`` to each row (null for cold-start pairs)."""
    return f"""
    SELECT t.*, u.user_id, i.item_id, {DOT_PRODUCT} AS prediction, prediction - weighted_rating AS miss
    FROM {table} t
    LEFT JOIN user_factors u USING (reviewer_id)
    LEFT JOIN item_factors i USING (asin)"""


HISTORY_CTE = f"history AS ({clean_reviews_sql('reviews')})"
EVENTS_CTE = (
    f"feed_events AS ({clean_reviews_sql('(SELECT DISTINCT * FROM review_feed)')})"
)

VOCABULARY_CTES = f"""
uses AS (SELECT review_id, asin, unnest({TOKENS}) AS term FROM history),
vocabulary AS (
    SELECT term,
           (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
           count(*) AS occurrences,
           count(DISTINCT review_id) AS review_count,
           ln(((SELECT count(*) FROM history) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM uses
    WHERE term NOT IN (SELECT lower(word) FROM stop_words)
    GROUP BY term
    QUALIFY term_index < 10000)"""

CANDIDATE_CTES = f"""
candidates AS (
    SELECT u.reviewer_id, i.asin, {DOT_PRODUCT} AS score
    FROM (FROM user_factors SEMI JOIN history USING (reviewer_id)) u,
         (FROM item_factors SEMI JOIN history USING (asin)) i
    WHERE NOT EXISTS (FROM history h WHERE h.reviewer_id = u.reviewer_id AND h.asin = i.asin)),
ranked_candidates AS (
    SELECT reviewer_id,
           (row_number() OVER (PARTITION BY reviewer_id ORDER BY score DESC, asin))::INTEGER AS rank,
           asin, score
    FROM candidates)"""

SHORTLIST_CTES = f"""
pool AS (
    SELECT asin, row_number() OVER (ORDER BY count(*) DESC, asin) AS place
    FROM history GROUP BY asin QUALIFY place <= 1000),
shortlisted AS (
    SELECT u.reviewer_id, p.asin
    FROM (SELECT DISTINCT reviewer_id FROM history) u, pool p
    WHERE NOT EXISTS (FROM history h WHERE h.reviewer_id = u.reviewer_id AND h.asin = p.asin)
    QUALIFY row_number() OVER (PARTITION BY u.reviewer_id ORDER BY place) <= 100),
shortlists AS (
    SELECT reviewer_id,
           (row_number() OVER (PARTITION BY reviewer_id ORDER BY {DOT_PRODUCT} DESC, asin))::INTEGER AS rank,
           asin, {DOT_PRODUCT} AS score
    FROM shortlisted JOIN user_factors u USING (reviewer_id) JOIN item_factors i USING (asin)
    QUALIFY rank <= 5)"""

REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT request_id,
           CASE WHEN r.user_id IS NULL THEN r.reviewer_id ELSE u.reviewer_id END AS reviewer_id,
           coalesce(num_recs, 10) AS wanted
    FROM rec_requests r LEFT JOIN user_factors u ON r.user_id = u.user_id)"""

VALIDATED_LINES_CTES = """
checked_lines AS (
    SELECT *,
           CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'skipped'
                WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(record, '$.overall') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  OR json_type(record, '$.unixReviewTime') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(record, '$.verified') NOT IN ('NULL', 'BOOLEAN') THEN 'wrong_type'
                WHEN (record ->> 'reviewerID') IS NULL OR (record ->> 'asin') IS NULL THEN 'missing_key'
                WHEN coalesce(length(record ->> 'reviewText'), 0) <= 5 THEN 'short_text'
                ELSE 'accepted' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS record FROM review_lines)),
accepted_lines AS MATERIALIZED (
    SELECT record ->> 'reviewerID' AS reviewer_id,
           record ->> 'asin' AS asin,
           (record ->> 'overall')::DOUBLE AS overall,
           record ->> 'reviewText' AS review_text,
           record ->> 'summary' AS summary,
           (record ->> 'unixReviewTime')::BIGINT AS unix_review_time,
           (record ->> 'verified')::BOOLEAN AS verified
    FROM checked_lines WHERE verdict = 'accepted')"""
