"""Statistics stored as partial aggregates that can be merged exactly across batches or groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, try_divide, when

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its per-row input expression.
PartialAggregate = tuple[Callable[[Column | str], Column], Column]

# A weighted rating at or above this threshold means that the user liked the product.
LIKE_THRESHOLD = 4.0


@dataclass(frozen=True)
class MergeableAggregates:
    """Partial aggregates (``parts``) and their derived metrics (``figures``), both keyed by column name."""

    parts: Mapping[str, PartialAggregate]
    figures: Mapping[str, Column]

    def of(self, df: DataFrame, *keys: str) -> DataFrame:
        """Compute the partial aggregates and derived metrics, grouped by ``keys``."""
        aggregates = [
            reducer(value).alias(name) for name, (reducer, value) in self.parts.items()
        ]
        return df.groupBy(*keys).agg(*aggregates).withColumns(dict(self.figures))

    def merged(self, partials: DataFrame, *keys: str) -> DataFrame:
        """Merge partial aggregates as if their source rows had been aggregated together."""
        aggregates = [
            reducer(name).alias(name) for name, (reducer, _) in self.parts.items()
        ]
        return partials.groupBy(*keys).agg(*aggregates).withColumns(dict(self.figures))

    def preceding(self, partials: DataFrame, *keys: str, order: str) -> DataFrame:
        """Return cumulative partial aggregates per ``keys``, ordered by ``order`` and excluding the current row."""
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates = (
            reducer(name).over(window).alias(name)
            for name, (reducer, _) in self.parts.items()
        )
        return partials.select(*keys, order, *aggregates)

    def plus(self, **parts: PartialAggregate) -> MergeableAggregates:
        """Return a copy with additional partial aggregates."""
        return MergeableAggregates({**self.parts, **parts}, self.figures)


def rating_aggregates() -> MergeableAggregates:
    """Return aggregates for the ``review_count``, ``avg_rating`` and ``rating_stddev`` of a ``rating`` column."""
    rating = col("rating")
    count = col("review_count")
    total = col("rating_sum")
    variance = (col("rating_square_sum") - total * total / count) / (count - 1)
    # Rounding error can give identical ratings a nonzero variance; compare min and max to detect that case.
    has_variance = col("lowest_rating") < col("highest_rating")
    return MergeableAggregates(
        parts={
            "review_count": (F.sum, rating.isNotNull().cast("long")),
            "rating_sum": (F.sum, rating),
            "rating_square_sum": (F.sum, rating * rating),
            "lowest_rating": (F.min, rating),
            "highest_rating": (F.max, rating),
        },
        figures={
            "avg_rating": try_divide(total, count),
            "rating_stddev": when(
                has_variance, sqrt(greatest(variance, lit(0.0)))
            ).otherwise(0.0),
        },
    )


def error_aggregates(like_threshold: float = LIKE_THRESHOLD) -> MergeableAggregates:
    """Return aggregates that evaluate a nullable ``prediction`` column against ``weighted_rating``.

    ``coverage`` is the fraction of rows with a prediction. ``rmse``, ``mae`` and ``joint_hit_rate``
    (the fraction where both prediction and label are at least ``like_threshold``) use only those rows.
    """
    prediction = col("prediction")
    label = col("weighted_rating")
    error = prediction - label
    return MergeableAggregates(
        parts={
            "test_rows": (F.sum, lit(1)),
            "scored_rows": (F.sum, prediction.isNotNull().cast("long")),
            "squared_error": (F.sum, error * error),
            "absolute_error": (F.sum, F.abs(error)),
            "joint_hits": (
                F.sum,
                ((prediction >= like_threshold) & (label >= like_threshold)).cast(
                    "long"
                ),
            ),
        },
        figures={
            "rmse": sqrt(try_divide("squared_error", "scored_rows")),
            "mae": try_divide("absolute_error", "scored_rows"),
            "coverage": coalesce(try_divide("scored_rows", "test_rows"), lit(0.0)),
            "joint_hit_rate": try_divide("joint_hits", "scored_rows"),
        },
    )
