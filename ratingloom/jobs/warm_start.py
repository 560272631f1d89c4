"""Warm-start ALS training from saved item factors instead of random initialization."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from ratingloom.cluster import checkpoint
from ratingloom.operators.dictionaries import ITEM, USER
from ratingloom.operators.least_squares import (
    SOLUTION_FIELDS,
    blocked_ratings,
    rated_items,
    ratings_of_known_items,
)
from ratingloom.operators.model import FactorModel
from ratingloom.operators.ranking import add_row_number
from ratingloom.sources.models import save_model
from ratingloom.sources.versions import Version, VersionedFolder


def continue_training(
    reviews: DataFrame,
    items: DataFrame,
    checkpoint_location: str,
    model_location: str,
    iterations: int = 10,
    reg_param: float = 0.1,
) -> DataFrame:
    """Run ALS with exact user and item updates, starting from the factor table ``items``.

    Item factors are saved under ``checkpoint_location`` after every iteration. A rerun with the same ratings,
    initial factors and regularization resumes from the last checkpoint; any other run starts over.
    The final model is saved at ``model_location``.

    Returns the training ``rmse`` and regularized ``loss`` by ``round_number``. If no rating matches a
    stored item, the result is empty and no model is saved.
    """
    spark = reviews.sparkSession
    checkpoint_store = VersionedFolder(spark, checkpoint_location)
    ratings = checkpoint(ratings_of_known_items(reviews, items))
    initial_factors = checkpoint(rated_items(items, ratings).select("asin", "features"))
    run_fingerprint = _fingerprint([ratings, initial_factors], reg_param)

    def list_checkpoints() -> list[Version]:
        return [
            version
            for version in checkpoint_store.history
            if version.label == run_fingerprint
        ]

    def read_checkpoints(versions: list[Version]) -> DataFrame:
        schema = f"asin string, {SOLUTION_FIELDS}, round_number int"
        return spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def load_item_factors(iteration: int) -> DataFrame:
        return (
            read_checkpoints([list_checkpoints()[iteration - 1]])
            if iteration
            else initial_factors
        )

    if iterations > 0 and not ratings.isEmpty():
        with blocked_ratings(ratings, [reg_param], allow_guests=True) as blocks:
            for num_completed in range(len(list_checkpoints()), iterations):
                updated_factors = blocks.improve(load_item_factors(num_completed), 1)
                with checkpoint_store.publish(run_fingerprint) as version_dir:
                    updated_factors.withColumn(
                        "round_number", lit(num_completed + 1)
                    ).write.parquet(version_dir)
            user_factors = blocks.solve(
                USER, blocks.send(ITEM, load_item_factors(iterations - 1))
            )
            save_model(
                _as_model(user_factors, load_item_factors(iterations), items),
                model_location,
            )

    return (
        read_checkpoints(list_checkpoints()[:iterations])
        .groupBy("round_number")
        .agg(
            expr("sqrt(sum(squared_error) / sum(ratings_used)) AS rmse"),
            expr("sum(squared_error + own_penalty + partner_penalty) AS loss"),
        )
    )


def _fingerprint(tables: list[DataFrame], reg_param: float) -> str:
    """Return a hash of the inputs that is independent of row order."""
    checksums = [
        df.agg(F.sum(xxhash64(*sorted(df.columns)).cast("decimal(38)"))).first()[0]
        for df in tables
    ]
    return hashlib.sha256(repr((checksums, float(reg_param))).encode()).hexdigest()[:16]


def _as_model(
    users: DataFrame, items: DataFrame, stored_items: DataFrame
) -> FactorModel:
    """Build a model that keeps the stored item ids and assigns user ids by descending rating count."""
    features = col("features").cast("array<float>")
    user_factors = checkpoint(users.select("reviewer_id", "ratings_used", features))
    indexed_users = add_row_number(
        user_factors, [desc("ratings_used"), "reviewer_id"], "user_id"
    )
    return FactorModel(
        indexed_users.select("user_id", "reviewer_id", "features"),
        items.join(stored_items.select("item_id", "asin"), "asin").select(
            "item_id", "asin", features
        ),
    )
