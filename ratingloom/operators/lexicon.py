"""Lexicon-based sentiment scoring and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
)

from ratingloom.cluster import create_small_dataframe
from ratingloom.functions.sentiment import (
    NEGATIVE_CUES,
    POSITIVE_CUES,
    polarity_balance,
    sentiment_category,
    substring_sentiment,
)
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.terms import WordCounter

# A lexicon with more entries than this is joined instead of being broadcast to every executor.
MAX_BROADCAST_ENTRIES = 500_000

CATEGORIES = ("positive", "neutral", "negative")


class Lexicon:
    """Opinion words with a ``polarity``, matched without normalization. A word may have both polarities."""

    def __init__(self, opinion_words: DataFrame):
        self._table = opinion_words.select("word", "polarity")
        self._counter = None

        entries = self._table.limit(MAX_BROADCAST_ENTRIES + 1).toArrow()
        if entries.num_rows <= MAX_BROADCAST_ENTRIES:
            pairs = zip(entries["word"].to_pylist(), entries["polarity"].to_pylist())
            unigrams = [
                (word, polarity) for word, polarity in pairs if word and " " not in word
            ]
            positive = {word for word, polarity in unigrams if polarity == "positive"}
            negative = {word for word, polarity in unigrams if polarity == "negative"}
            # Order the vocabulary so that each polarity is a contiguous index range.
            vocabulary = [
                *sorted(positive - negative),
                *sorted(positive & negative),
                *sorted(negative - positive),
            ]
            self._counter = WordCounter(opinion_words.sparkSession, vocabulary)
            self._positive_end = len(positive)
            self._negative_start = len(vocabulary) - len(negative)

    def add_sentiment(self, documents: DataFrame, key: str = "review_id") -> DataFrame:
        """Add ``pos_count``, ``neg_count``, ``sentiment_score`` and ``sentiment_category``.

        The counts are of distinct ``tokens``, and negation is ignored. ``key`` identifies a document.
        """
        with_counts = (
            self._count_in_place(documents)
            if self._counter
            else self._count_by_join(documents, key)
        )
        scored = with_counts.withColumn(
            "sentiment_score", polarity_balance(col("pos_count"), col("neg_count"))
        )
        return scored.withColumn(
            "sentiment_category", sentiment_category(col("sentiment_score"))
        )

    def _count_in_place(self, documents: DataFrame) -> DataFrame:
        counts = {
            "pos_count": array_size(
                F.filter(
                    "word_counts.indices", lambda index: index < self._positive_end
                )
            ),
            "neg_count": array_size(
                F.filter(
                    "word_counts.indices", lambda index: index >= self._negative_start
                )
            ),
        }
        return (
            self._counter.add_counts(documents).withColumns(counts).drop("word_counts")
        )

    def _count_by_join(self, documents: DataFrame, key: str) -> DataFrame:
        words = documents.select(key, explode(array_distinct("tokens")).alias("word"))
        counts = (
            lookup_join(words, self._table.distinct(), "word", "inner")
            .groupBy(key)
            .agg(
                expr("int(count_if(polarity = 'positive')) AS pos_count"),
                expr("int(count_if(polarity = 'negative')) AS neg_count"),
            )
        )
        return documents.join(counts, key, "left").fillna(0, ["pos_count", "neg_count"])


def default_lexicon_table(spark: SparkSession) -> DataFrame:
    """Return the 14 built-in cue words as a :class:`Lexicon` table, for use when there is no custom lexicon."""
    entries = [
        *((word, "positive") for word in POSITIVE_CUES),
        *((word, "negative") for word in NEGATIVE_CUES),
    ]
    return create_small_dataframe(spark, entries, "word string, polarity string")


def product_sentiment(scored_reviews: DataFrame) -> DataFrame:
    """Return each product's review counts by sentiment category, mean sentiment score and mean rating."""
    category_counts = (
        count_if(col("sentiment_category") == name).alias(f"{name}_reviews")
        for name in CATEGORIES
    )
    return scored_reviews.groupBy("asin").agg(
        *category_counts,
        avg("sentiment_score").alias("avg_sentiment"),
        avg("rating").alias("avg_rating"),
    )


def compare_sentiment_methods(scored_reviews: DataFrame) -> DataFrame:
    """Count lexicon-scored reviews by rating, substring category and lexicon category."""
    with_both_scores = scored_reviews.withColumn(
        "substring_score", substring_sentiment(col("review_text"))
    )
    return with_both_scores.groupBy(
        "rating",
        sentiment_category(col("substring_score")).alias("substring_category"),
        col("sentiment_category").alias("lexicon_category"),
    ).agg(count("*").alias("review_count"))
