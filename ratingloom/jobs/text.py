"""End-to-end text analysis job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratingloom.cluster import run_concurrently
from ratingloom.functions.text import readability_metrics, text_metrics
from ratingloom.operators.lexicon import Lexicon, default_lexicon_table
from ratingloom.operators.terms import (
    KEYWORD_COUNT,
    VOCABULARY_SIZE,
    TermWeigher,
    add_tokens,
    english_stop_words,
    fit_vocabulary,
    keywords,
)
from ratingloom.sources.versions import publish_table


def enrich_text(
    reviews: DataFrame,
    location: str,
    opinion_words: DataFrame | None = None,
    stop_words: DataFrame | None = None,
    text_column: str = "review_text",
    vocabulary_size: int = VOCABULARY_SIZE,
    keyword_count: int = KEYWORD_COUNT,
) -> DataFrame:
    """Publish reviews enriched with lexicon sentiment, ``term_weights``, ``keywords`` and text statistics.

    The text is scanned twice, once to fit the vocabulary and once to compute features, and is never shuffled.
    ``opinion_words`` defaults to the 14 cue words and ``stop_words`` to English stop words.
    """
    spark = reviews.sparkSession
    opinion_words = (
        default_lexicon_table(spark) if opinion_words is None else opinion_words
    )
    stop_words = english_stop_words(spark) if stop_words is None else stop_words
    documents = add_tokens(reviews, text_column)
    lexicon, weigher = run_concurrently(
        spark,
        lambda: Lexicon(opinion_words),
        lambda: TermWeigher(fit_vocabulary(documents, stop_words, vocabulary_size)),
    )
    text = col(text_column)
    enriched = weigher.add_weights(lexicon.add_sentiment(documents)).withColumns(
        {
            "keywords": keywords("term_count", keyword_count),
            **text_metrics(text),
            "readability_grade": readability_metrics(text)["readability_grade"],
        }
    )
    return publish_table(enriched.drop("tokens"), location)
