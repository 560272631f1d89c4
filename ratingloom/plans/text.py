"""Queries that analyze review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingloom.cluster import new_output_dir, repartition_if_needed
from ratingloom.functions.text import readability_metrics, text_metrics
from ratingloom.jobs.text import enrich_text
from ratingloom.operators import terms
from ratingloom.operators.cleaning import filter_valid_reviews
from ratingloom.operators.lexicon import (
    Lexicon,
    compare_sentiment_methods,
    product_sentiment,
)
from ratingloom.operators.similarity import similar_products
from ratingloom.operators.sketches import frequent_terms
from ratingloom.plans.inputs import load_documents, load_product_tfidf, load_vocabulary
from ratingloom.sources.tables import read_table

_SENTIMENT_COLUMNS = ("pos_count", "neg_count", "sentiment_score", "sentiment_category")


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word, sentence and punctuation metrics for all reviews, including short ones."""
    metrics = text_metrics(col("review_text"))
    return (
        _load_all_reviews(spark, data_dir)
        .withColumns(metrics)
        .select("review_id", *metrics)
    )


def readability_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's readability grade level and the underlying counts."""
    metrics = readability_metrics(col("review_text"))
    return (
        _load_all_reviews(spark, data_dir)
        .withColumns(metrics)
        .select("review_id", *metrics)
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive and negative word counts, score and category for all reviews, including short ones."""
    scored = _load_lexicon(spark, data_dir).add_sentiment(
        terms.add_tokens(_load_all_reviews(spark, data_dir))
    )
    return scored.select("review_id", *_SENTIMENT_COLUMNS)


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review sentiment and star ratings for each product."""
    return product_sentiment(
        _load_lexicon(spark, data_dir).add_sentiment(load_documents(spark, data_dir))
    )


def sentiment_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the substring and lexicon sentiment scores with each other and with the star ratings."""
    return compare_sentiment_methods(
        _load_lexicon(spark, data_dir).add_sentiment(load_documents(spark, data_dir))
    )


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms with their inverse document frequency."""
    return load_vocabulary(spark, data_dir, load_documents(spark, data_dir))


def review_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sparse TF-IDF vector as one row per term."""
    return terms.weight_rows(_load_review_tfidf(spark, data_dir), "review_id")


def review_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five terms by TF-IDF weight."""
    return _load_review_tfidf(spark, data_dir).select(
        "review_id", terms.keywords("tfidf").alias("keywords")
    )


def review_keywords_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five vocabulary terms by term frequency."""
    return _load_review_tfidf(spark, data_dir).select(
        "review_id", terms.keywords("term_count").alias("keywords")
    )


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five review terms by TF-IDF weight."""
    return terms.product_keywords(load_product_tfidf(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five approximate nearest neighbors by review text similarity."""
    return similar_products(load_product_tfidf(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.2% of all term occurrences, using bounded memory."""
    return frequent_terms(
        terms.content_terms(
            load_documents(spark, data_dir), read_table(spark, data_dir, "stop_words")
        )
    )


def enrich_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each valid review with all text features, and return sentiment, keywords and counts."""
    enriched = enrich_text(
        filter_valid_reviews(_load_all_reviews(spark, data_dir)),
        new_output_dir(spark, "enriched-reviews"),
        read_table(spark, data_dir, "opinion_words"),
        read_table(spark, data_dir, "stop_words"),
    )
    return enriched.select(
        "review_id",
        *_SENTIMENT_COLUMNS,
        "keywords",
        "text_length",
        "word_count",
        "sentence_count"
    )


def _load_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "reviews"))


def _load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "opinion_words"))


def _load_review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = load_documents(spark, data_dir)
    return terms.TermWeigher(load_vocabulary(spark, data_dir, documents)).add_weights(
        documents
    )
