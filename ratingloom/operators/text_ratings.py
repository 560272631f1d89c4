"""Rating prediction from review text alone."""

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratingloom.cluster import checkpoint
from ratingloom.operators.cleaning import filter_rated
from ratingloom.operators.lexicon import Lexicon, default_lexicon_table
from ratingloom.operators.terms import TermWeigher, english_stop_words, fit_vocabulary

# L2 regularization strength, expressed as a zero-mean prior with the weight of this many reviews.
PRIOR_REVIEW_COUNT = 3.0
MAX_ITERATIONS = 25


def predict_ratings_from_text(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``sentiment_score`` and a rating ``prediction`` to tokenized ``documents``.

    The vocabulary and a ridge regression on TF-IDF and sentiment features are fit on the rated rows of
    ``training``; if there are none, the prediction is null. No lexicon or stop word tables are required.
    """
    spark = training.sparkSession
    training = filter_rated(training)
    lexicon = Lexicon(default_lexicon_table(spark))
    vectorizer = TermWeigher(fit_vocabulary(training, english_stop_words(spark)))
    normalizer = Normalizer(inputCol="tfidf_vector", outputCol="direction")
    assembler = VectorAssembler(
        inputCols=["direction", "sentiment_score"], outputCol="features"
    )

    def with_features(df: DataFrame) -> DataFrame:
        return assembler.transform(
            normalizer.transform(vectorizer.add_vectors(lexicon.add_sentiment(df)))
        )

    examples = checkpoint(with_features(training).select("features", "rating"))
    example_count = examples.count()
    if not example_count:
        return lexicon.add_sentiment(documents).withColumn(
            "prediction", lit(None).cast("double")
        )
    estimator = LinearRegression(
        labelCol="rating",
        solver="l-bfgs",
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.setRegParam(PRIOR_REVIEW_COUNT / example_count).fit(examples)
    return model.transform(with_features(documents)).select(
        *documents.columns, "sentiment_score", "prediction"
    )
