"""Low-latency recommendations from a shortlist of popular products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from ratingloom.cluster import checkpoint
from ratingloom.operators.model import FactorModel
from ratingloom.operators.ranking import top_n
from ratingloom.operators.search import BroadcastShard


class ShortlistRecommender:
    """Scores a fixed number of products per user, regardless of catalog size.

    The candidate pool holds the ``pool_size`` most reviewed products. A user's shortlist is the first
    ``shortlist_size`` of them that the user has not reviewed; a shortlisted product missing from the
    model is dropped and not replaced. The pool and user profiles are built once, so a streaming query
    can call :meth:`lists` for every micro-batch.

    Attributes:
        profiles: one row per user who has both a review and a factor vector.
    """

    def __init__(
        self,
        model: FactorModel,
        reviews: DataFrame,
        pool_size: int = 1000,
        shortlist_size: int = 100,
    ):
        popular = top_n(
            reviews.groupBy("asin").count(), pool_size, [desc("count"), "asin"]
        )
        pool = checkpoint(popular.select("asin", (col("rank") - 1).alias("place")))
        self._shelf = BroadcastShard(
            pool.sparkSession, self._pool_items(model, pool).toArrow().sort_by("place")
        )

        seen = (
            reviews.select("reviewer_id", "asin")
            .join(broadcast(pool), "asin", "left")
            .groupBy("reviewer_id")
            .agg(
                collect_set(when(isnotnull("place"), col("asin"))).alias("seen"),
                sort_array(collect_set("place")).alias("seen_places"),
            )
        )
        # Extend the cutoff in the pool by one for each already reviewed product that falls before it.
        cutoff = aggregate(
            "seen_places",
            lit(shortlist_size),
            lambda end, pos: end + (pos < end).cast("int"),
        )
        self.profiles = (
            model.users.join(seen, "reviewer_id")
            .withColumn("horizon", cutoff)
            .drop("seen_places")
        )

    def lists(self, profiles: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` shortlisted products for rows of :attr:`profiles`, breaking ties by ``asin``."""
        results = self._shelf.search(profiles.withColumn("wanted", lit(k)))
        return results.select("reviewer_id", "rank", col("item").alias("asin"), "score")

    @staticmethod
    def _pool_items(model: FactorModel, pool: DataFrame) -> DataFrame:
        """Join vectors to the pool. Products without one keep their position, but a -inf bonus excludes them."""
        vectors = model.items.join(broadcast(pool), "asin", "left_semi")
        dimension_row = model.items.select(array_size("features")).first()
        placeholder = array_repeat(
            lit(0).cast("float"), dimension_row[0] if dimension_row else 0
        )
        return pool.join(
            broadcast(vectors), "asin", "left" if dimension_row else "inner"
        ).select(
            "place",
            col("asin").alias("item"),
            coalesce("features", placeholder).alias("features"),
            when(isnull("features"), float("-inf")).otherwise(0.0).alias("bonus"),
        )
