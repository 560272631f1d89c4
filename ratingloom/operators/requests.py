"""Resolve the users in recommendation requests and build the responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from ratingloom.cluster import checkpoint
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.model import FactorModel
from ratingloom.operators.recommend import DEFAULT_TOP_K, Recommender
from ratingloom.operators.search import ExactSearch

RESPONSE_COLUMNS = ("request_id", "rank", "reviewer_id", "asin", "score")


def build_user_key_lookup(users: DataFrame) -> DataFrame:
    """Build the lookup table from ``user_id`` to source key used by :func:`resolve_users`."""
    return users.select("user_id", col("reviewer_id").alias("_key"))


def resolve_users(requests: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """Set ``reviewer_id`` to the source key of each request's user.

    A ``user_id`` takes precedence, and resolves to null if it is not in ``user_lookup``. Identifier types
    are never inferred from their format, so a key like ``150E5`` is not mistaken for a number.
    """
    with_keys = lookup_join(requests, user_lookup, "user_id")
    resolved_key = when(isnull("user_id"), col("reviewer_id")).otherwise(col("_key"))
    return with_keys.withColumn("reviewer_id", resolved_key).drop("_key")


def serve_requests(
    model: FactorModel,
    reviews: DataFrame,
    requests: DataFrame,
    default_num_recs: int = DEFAULT_TOP_K,
) -> tuple[DataFrame, DataFrame]:
    """Return the top unseen products for each distinct request, and the rejected requests.

    Each rejected request has a ``reason``: ``no_user``, ``unknown_user`` or ``nothing_wanted``.
    Recommendations are computed once per user and list length, however often they are requested.
    """
    deduplicated = requests.select(
        "request_id", "user_id", "reviewer_id", "num_recs"
    ).distinct()
    resolved = resolve_users(deduplicated, build_user_key_lookup(model.users))
    normalized = checkpoint(
        resolved.withColumn("wanted", coalesce("num_recs", lit(default_num_recs)))
    )
    recommender = Recommender(
        model, reviews, checkpoint(normalized.select("reviewer_id").distinct())
    )
    known_users = checkpoint(recommender.users)

    users = known_users.join(
        normalized.select("reviewer_id", "wanted").distinct(), "reviewer_id"
    )
    recs = checkpoint(
        ExactSearch(recommender.items).best_items(users, recommender.seen)
    )
    responses = lookup_join(
        normalized, recs, ["reviewer_id", "wanted"], "inner"
    ).select(*RESPONSE_COLUMNS)

    reason = (
        when(isnull("user_id") & isnull("reviewer_id"), "no_user")
        .when(isnull("is_known"), "unknown_user")
        .when(col("wanted") < 1, "nothing_wanted")
    )
    flagged = lookup_join(
        normalized,
        known_users.select("reviewer_id", lit(True).alias("is_known")),
        "reviewer_id",
    )
    rejected = flagged.select(
        "request_id", "user_id", "reviewer_id", reason.alias("reason")
    ).dropna(subset="reason")
    return responses, rejected
