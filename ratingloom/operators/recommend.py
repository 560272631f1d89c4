"""Batch top-k product recommendations for any number of users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    log1p,
    sort_array,
    struct,
)

from ratingloom.cluster import checkpoint
from ratingloom.operators.dictionaries import PAIR
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.model import FactorModel
from ratingloom.operators.reports import (
    MEAN_DECIMALS,
    cold_start_products,
    most_active_users,
)
from ratingloom.operators.search import SCORE_DECIMALS, ExactSearch, approximate_top_k

RECOMMENDATION_COLUMNS = ("reviewer_id", "rank", "asin", "score")
DEFAULT_TOP_K = 10


@dataclass(frozen=True)
class HybridWeights:
    """Weights for adding a product's mean review sentiment and log review count to the model score."""

    sentiment: float = 0.5
    popularity: float = 0.1


DEFAULT_HYBRID_WEIGHTS = HybridWeights()


class Recommender:
    """A factor model plus the reviews that define known users, candidate products and already-seen pairs.

    Attributes:
        seen: the distinct reviewed user-product pairs.
        products: every reviewed ``asin`` with its number of ``usable_reviews``.
        users: the factors of eligible users, i.e. those with at least one review.
        items: the factors of candidate products, i.e. those with at least one review.

    With an ``audience`` (a stored or checkpointed table of distinct ``reviewer_id``) only these
    users are served, and only their reviews are shuffled.
    """

    def __init__(
        self, model: FactorModel, reviews: DataFrame, audience: DataFrame | None = None
    ):
        pairs = reviews.select(*PAIR, lit(1).alias("usable_reviews"))
        review_count = F.sum("usable_reviews").alias("usable_reviews")
        if audience is None:
            pairs = checkpoint(pairs.groupBy(*PAIR).agg(review_count))
            self.seen = pairs.select(*PAIR)
        else:
            self.seen = checkpoint(
                lookup_join(pairs, audience, "reviewer_id", "inner")
                .select(*PAIR)
                .distinct()
            )
        self.products = pairs.groupBy("asin").agg(review_count)
        self.users = model.users.join(
            self.seen.select("reviewer_id").distinct(), "reviewer_id"
        )
        self.items = model.items.join(self.products, "asin")

    def search(
        self, users: DataFrame, items: DataFrame, k: int, decimals: int = SCORE_DECIMALS
    ) -> DataFrame:
        """Return the top ``k`` unseen products in ``items`` for each user in ``users``."""
        searcher = ExactSearch(items, decimals=decimals, audience=self.seen)
        return searcher.best_items(users.withColumn("wanted", lit(k)), self.seen)

    def best_unseen(
        self, k: int = DEFAULT_TOP_K, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``k`` products that each user has not reviewed, breaking ties by ``asin``."""
        return self.search(
            self.users if users is None else users, self.items, k
        ).select(*RECOMMENDATION_COLUMNS)

    def nearly_best_unseen(
        self, k: int = DEFAULT_TOP_K, target_recall: float = 0.97
    ) -> DataFrame:
        """Return full top-``k`` lists from a per-user catalog subset. Retrieval is approximate; scores are exact."""
        return approximate_top_k(
            self.users, self.items, self.seen, k, target_recall
        ).select(*RECOMMENDATION_COLUMNS)

    def exposure(self, recs: DataFrame) -> DataFrame:
        """Return how often each reviewed product is recommended, and its mean rank."""
        stats = recs.groupBy("asin").agg(
            count("*").alias("times_recommended"), avg("rank").alias("avg_rank")
        )
        return self.products.join(stats, "asin", "left").fillna(
            {"times_recommended": 0}
        )


def recommend_hybrid(
    model: FactorModel,
    reviews: DataFrame,
    k: int = DEFAULT_TOP_K,
    weights: HybridWeights = DEFAULT_HYBRID_WEIGHTS,
) -> DataFrame:
    """Rank unseen products by model score plus weighted sentiment and popularity terms."""
    reviews = checkpoint(reviews.select(*PAIR, "sentiment_score"))
    recommender = Recommender(model, reviews)
    bonus = weights.sentiment * avg("sentiment_score") + weights.popularity * log1p(
        count("*")
    )
    items = model.items.join(reviews.groupBy("asin").agg(bonus.alias("bonus")), "asin")
    recs = recommender.search(recommender.users, items, k, MEAN_DECIMALS)
    return recs.select(
        "reviewer_id",
        "rank",
        "asin",
        "model_score",
        col("score").alias("blended_score"),
    )


def recommend_with_fallback(
    model: FactorModel, reviews: DataFrame, users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return recommendations for every ``reviewer_id`` in ``users``, labeled with their ``origin``.

    Cold-start users fall back to the unseen products with the highest mean weighted rating.
    """
    audience = checkpoint(users.select("reviewer_id").distinct())
    reviews = checkpoint(reviews.select(*PAIR, "weighted_rating"))
    recommender = Recommender(model, reviews, audience)
    model_recs = recommender.search(
        recommender.users, recommender.items, k, MEAN_DECIMALS
    )

    # Reuse the search for cold-start users: the user vector is [1] and the item vector is [mean weighted rating].
    cold_users = audience.join(
        recommender.users, "reviewer_id", "left_anti"
    ).withColumn("features", lit([1.0]))
    fallback_items = cold_start_products(reviews).withColumn(
        "features", array("avg_weighted_rating")
    )
    fallback_recs = recommender.search(cold_users, fallback_items, k, MEAN_DECIMALS)

    return model_recs.select(
        *RECOMMENDATION_COLUMNS, lit("model").alias("origin")
    ).unionByName(
        fallback_recs.select(*RECOMMENDATION_COLUMNS, lit("fallback").alias("origin"))
    )


def recommend_for_most_active(
    model: FactorModel, reviews: DataFrame, user_count: int = 5, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Spot-check a model by returning its raw top ``k`` for the most active users, including reviewed products.

    Ties are broken by lowest ``item_id``. A product with no reviews gets the ``asin`` ``unknown``.
    """
    active_users = most_active_users(reviews, user_count).select("reviewer_id")
    users = model.users.join(broadcast(active_users), "reviewer_id").withColumn(
        "wanted", lit(k)
    )
    recs = ExactSearch(model.items, "item_id").best_items(users)
    reviewed_items = model.items.join(reviews.select("asin").distinct(), "asin").select(
        "item_id", "asin"
    )
    with_asin = recs.join(reviewed_items, "item_id", "left").fillna({"asin": "unknown"})
    return with_asin.select("reviewer_id", "rank", "item_id", "asin", "score")


def nest_recommendations(recs: DataFrame) -> DataFrame:
    """Return one row per user, with the recommendations as an array of ``(rank, asin, score)`` in rank order."""
    entries = sort_array(collect_list(struct("rank", "asin", "score")))
    return recs.groupBy("reviewer_id").agg(entries.alias("recommendations"))
