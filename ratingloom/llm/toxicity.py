"""Toxicity classification with class-conditional Kneser-Ney language models.

Training counts every unigram and bigram in the toxic and non-toxic texts. A text is scored by
applying Platt scaling to its per-word log-likelihood ratio under the two models.
"""

import math
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint
from ratingloom.llm.documents import prefilter_by_ids, flatten_row, join_decisions
from ratingloom.llm.language_models import KneserNeyPair, fit_model_pair
from ratingloom.operators.joins import broadcast_if_small
from ratingloom.sources.scratch import ScratchTables

# Log-ratios are rounded to this many decimals for Platt scaling, which bounds the number of distinct values.
RATIO_DIGITS = 3
# A text with at least this many exact duplicates would bias all its words, even neutral ones, toward its label.
SPAM_MIN_COPIES = 5

_EXAMPLE_KEY = ["document", "variant"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Smoothing parameters for the language models. No setting prunes unigrams or bigrams.

    ``prior_odds`` are the prior odds that an n-gram has its own toxicity rate.
    """

    discount: float = 0.75
    prior_odds: float = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the Platt scaling coefficients for their log-likelihood ratio."""

    language_models: KneserNeyPair
    slope: float
    intercept: float

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``score``: the probability that the whole ``text`` is toxic, or 0 if it is null or has no words."""
        return flatten_row(_score_documents(docs, self), {"score": col("score")})


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``text`` of every document whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids, null labels and texts without words are skipped; long texts are not truncated. A document
    with conflicting labels is treated as toxic. Every duplicate counts, except that a text with at least
    ``SPAM_MIN_COPIES`` copies counts once if the other texts already predict its label. Other columns are
    ignored. If either class is missing, as with empty input, all texts with words get the same score:
    near 1 if there are only toxic examples, otherwise near 0.
    """
    with closing(ScratchTables(docs.sparkSession)) as scratch:
        examples = scratch.store(_labeled_texts(docs, labels))
        is_spam = col("copies") >= SPAM_MIN_COPIES
        model, ratios = _fit_model(examples, is_spam, settings)

        spam_examples = (
            examples.filter(is_spam)
            .select(*_EXAMPLE_KEY, "is_toxic")
            .join(ratios, _EXAMPLE_KEY)
        )
        misclassified = spam_examples.filter(
            (_toxicity_score(model) >= 0.5) != col("is_toxic")
        )
        misclassified_keys = checkpoint(
            misclassified.select(*_EXAMPLE_KEY, lit(True).alias("unexplained"))
        )
        if misclassified_keys.isEmpty():
            return model
        model.language_models.tables.close()
        flagged = examples.join(
            broadcast_if_small(misclassified_keys), _EXAMPLE_KEY, "left"
        )
        return _fit_model(flagged, is_spam & isnull("unexplained"), settings)[0]


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged. Null and empty texts are kept."""
    return flatten_row(
        _score_documents(docs, model).filter(col("score") < threshold), {}
    )


def _labeled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic")
    )
    texts = prefilter_by_ids(docs, valid_labels).filter(
        col("text").rlike(r"[\p{L}\p{N}]")
    )
    labeled = texts.join(doc_labels.hint("shuffle_hash"), "doc_id")
    deduplicated = labeled.groupBy("text", "is_toxic").agg(count("*").alias("copies"))
    return deduplicated.withColumns(
        {"document": xxhash64("text"), "variant": col("is_toxic").cast("int")}
    )


def _fit_model(
    examples: DataFrame, count_once: Column, settings: ToxicitySettings
) -> tuple[ToxicityModel, DataFrame]:
    """Return the fitted model and the examples' leave-one-out log-ratios used to calibrate it."""
    toxic_rate = examples.agg((count_if("is_toxic") + 0.5) / (count("*") + 1)).first()[
        0
    ]
    weighted = examples.withColumn(
        "weight", when(count_once, 1).otherwise(col("copies"))
    )
    language_models = fit_model_pair(
        weighted, toxic_rate, settings.discount, settings.prior_odds
    )

    ratios = checkpoint(
        language_models.log_ratios(examples, ["less_ordinary", "less_toxic"])
    )
    class_counts = (count_if(col("variant") == index) for index in range(2))
    histogram = (
        ratios.groupBy(F.round("ratio", RATIO_DIGITS))
        .agg(*class_counts)
        .toArrow()
        .drop_null()
    )
    rounded_ratios, *counts = (
        np.asarray(column, dtype=np.float64) for column in histogram.columns
    )
    return (
        ToxicityModel(
            language_models, *_fit_platt_scaling(rounded_ratios, np.array(counts))
        ),
        ratios,
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document as a ``row`` struct with its ``score``."""
    key = xxhash64("doc_id", "text").alias("document")
    ratios = model.language_models.log_ratios(
        docs.select(key, lit(0).alias("variant"), "text")
    )
    return join_decisions(
        docs,
        key,
        checkpoint(ratios.select("document", _toxicity_score(model).alias("score"))),
        "inner",
    )


def _toxicity_score(model: ToxicityModel) -> Column:
    return coalesce(
        1 / (1 + exp(-(model.slope * col("ratio") + model.intercept))), lit(0.0)
    )


def _fit_platt_scaling(ratios: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's smoothed targets ensure convergence on separable classes."""
    n_non_toxic, n_toxic = counts.sum(axis=1)
    if not n_non_toxic or not n_toxic:
        return 0.0, math.copysign(20.0, n_toxic - 0.5)
    totals = counts.sum(axis=0)
    targets = counts[1] * (n_toxic + 1) / (n_toxic + 2) + counts[0] / (n_non_toxic + 2)
    design = np.stack([ratios, np.ones(len(ratios))], axis=1)

    def loss(weights: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design @ weights) - targets @ design @ weights

    weights = np.array([0.0, math.log(n_toxic / n_non_toxic)])
    for _ in range(100):
        scores = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (totals * scores * (1 - scores)) @ design + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (totals * scores - targets))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])
