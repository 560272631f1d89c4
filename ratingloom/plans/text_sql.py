"""DuckDB SQL queries that exactly reproduce the results of :mod:`ratingloom.plans.text`."""

from ratingloom.plans.shared_sql import (
    HISTORY_CTE,
    VOCABULARY_CTES,
    sentiment_category_sql,
    top_keywords_sql,
    lexicon_scores_sql,
)

_WORDS = r"regexp_extract_all(coalesce(review_text, ''), '[\p{L}\p{N}_]+')"
_SCORE_CTES = f"{HISTORY_CTE}, scores AS ({lexicon_scores_sql('history', 'review_id')})"

TEXT_STATISTICS = rf"""
SELECT review_id,
       length(review_text)::INTEGER AS text_length,
       (len(regexp_extract_all(review_text, '[ \x09-\x0D]+')) + 1)::INTEGER AS word_count,
       (len(regexp_extract_all(review_text, '[.!?]')) + 1)::INTEGER AS sentence_count,
       coalesce(list_avg([length(word) FOR word IN {_WORDS}]), 0) AS avg_word_length,
       coalesce((sentence_count - 1) / nullif(len(regexp_extract_all(review_text, '[^\pZ\x09-\x0D\x85]+')), 0), 0)
           AS punctuation_ratio
FROM reviews"""

READABILITY_GRADE = rf"""
SELECT review_id,
       len({_WORDS})::INTEGER AS words,
       len([piece FOR piece IN regexp_split_to_array(coalesce(review_text, ''), '[.!?]')
            IF regexp_matches(piece, '[\pL\pN_]')])::INTEGER AS sentences,
       coalesce(list_sum([greatest(1, len(regexp_extract_all(word, '[aeiouyAEIOUY]+'))) FOR word IN {_WORDS}]), 0)
           ::INTEGER AS syllables,
       CASE WHEN words > 0 THEN 0.39 * (words / sentences) + 11.8 * (syllables / words) - 15.59 END
           AS readability_grade
FROM reviews"""

LEXICON_SENTIMENT = lexicon_scores_sql("reviews", "review_id")

PRODUCT_SENTIMENT_SUMMARY = f"""
WITH {_SCORE_CTES}
SELECT asin,
       count(*) FILTER (sentiment_category = 'positive') AS positive_reviews,
       count(*) FILTER (sentiment_category = 'neutral') AS neutral_reviews,
       count(*) FILTER (sentiment_category = 'negative') AS negative_reviews,
       avg(scores.sentiment_score) AS avg_sentiment, avg(rating) AS avg_rating
FROM history JOIN scores USING (review_id) GROUP BY asin"""

SENTIMENT_METHOD_COMPARISON = f"""
WITH {_SCORE_CTES}
SELECT rating, {sentiment_category_sql("history.sentiment_score")} AS substring_category,
       sentiment_category AS lexicon_category, count(*) AS review_count
FROM history JOIN scores USING (review_id) GROUP BY ALL"""

REVIEW_VOCABULARY = f"WITH {HISTORY_CTE}, {VOCABULARY_CTES} SELECT * FROM vocabulary"

REVIEW_TFIDF_WEIGHTS = f"""
WITH {HISTORY_CTE}, {VOCABULARY_CTES}
SELECT review_id, term_index, term, count(*)::INTEGER AS term_count, count(*) * idf AS tfidf
FROM uses JOIN vocabulary USING (term) GROUP BY review_id, term_index, term, idf"""

REVIEW_KEYWORDS_TFIDF = f"""
WITH {HISTORY_CTE}, {VOCABULARY_CTES} {top_keywords_sql("history", "review_id", "round(term_count * idf, 9)")}"""

REVIEW_KEYWORDS_BY_COUNT = f"WITH {HISTORY_CTE}, {VOCABULARY_CTES} {top_keywords_sql('history', 'review_id', 'term_count')}"

PRODUCT_KEYWORDS = f"""
WITH {HISTORY_CTE}, {VOCABULARY_CTES}
SELECT asin,
       (row_number() OVER (PARTITION BY asin ORDER BY round(count(*) * idf, 6) DESC, term_index))::INTEGER AS rank,
       term, count(*) AS term_count, count(*) * idf AS weight
FROM uses JOIN vocabulary USING (term) GROUP BY asin, term_index, term, idf QUALIFY rank <= 5"""

ENRICHED_REVIEWS = f"""
WITH {_SCORE_CTES}, {VOCABULARY_CTES}
SELECT scores.*, keywords, text_length, word_count, sentence_count
FROM scores
JOIN ({top_keywords_sql("history", "review_id", "term_count")}) USING (review_id)
JOIN ({TEXT_STATISTICS}) USING (review_id)"""
