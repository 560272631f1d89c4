"""Item-to-item similarity based on shared reviewers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    isnull,
    least,
    pmod,
    size,
    sqrt,
    struct,
)

from ratingloom.cluster import checkpoint, checkpoint_and_clean_shuffles, core_count
from ratingloom.operators.dictionaries import PAIR
from ratingloom.operators.joins import lookup_join, lookup_join_all
from ratingloom.operators.ranking import top_n, top_n_per_group

SIMILARITY_DECIMALS = 9
# Approximate products per hash bucket (page). Bucketing spreads an active reviewer's pairs across tasks.
PRODUCTS_PER_PAGE = 500
# Target pairs per task. Spark would size tasks by the input buckets, which are far smaller than the exploded pairs.
PAIRS_PER_TASK = 1_000_000


def find_co_reviewed_products(
    reviews: DataFrame, n: int = 10, support: int = 5
) -> DataFrame:
    """Return each product's top ``n`` neighbors by the cosine similarity of their reviewer sets.

    A pair must share more than ``support`` reviewers, so at least one is outside the ``support`` most active.
    Those top reviewers, who would pair nearly every product with every other, can therefore be excluded
    from candidate generation. They are added back only to the counts of the resulting candidate pairs.
    """
    interactions = checkpoint(reviews.select(*PAIR).distinct())
    activity = checkpoint(interactions.groupBy("reviewer_id").count())
    top_reviewers = checkpoint(
        top_n(activity, support, [desc("count"), "reviewer_id"]).drop("count")
    )
    flagged = interactions.join(broadcast(top_reviewers), "reviewer_id", "left")
    product_stats = flagged.groupBy("asin").agg(
        count("*").alias("size"), collect_set("rank").alias("busiest")
    )
    products = checkpoint(product_stats.filter(col("size") > support))

    excluded_counts = products.select("asin", "size", size("busiest").alias("spare"))
    eligible_interactions = lookup_join(
        flagged.filter(isnull("rank")), excluded_counts, "asin", "inner", "size"
    )
    eligible_reviewers = activity.join(
        broadcast(top_reviewers), "reviewer_id", "left_anti"
    )
    other_products = products.toDF(*(f"other_{name}" for name in products.columns))
    counts = checkpoint_and_clean_shuffles(
        _count_shared_reviewers(eligible_interactions, eligible_reviewers, support)
    )
    candidates = lookup_join_all(
        counts, [(products, "asin"), (other_products, "other_asin")]
    )

    overlap = col("count") + size(array_intersect("busiest", "other_busiest"))
    similarity = overlap / sqrt(col("size").cast("double") * col("other_size"))
    scored = candidates.withColumns(
        {"shared_reviewers": overlap, "similarity": similarity}
    ).filter(overlap > support)
    ranked = top_n_per_group(
        scored,
        ["asin"],
        n,
        [F.round("similarity", SIMILARITY_DECIMALS).desc(), "other_asin"],
    )
    return ranked.select("asin", "rank", "other_asin", "shared_reviewers", "similarity")


def _count_shared_reviewers(
    interactions: DataFrame, activity: DataFrame, support: int
) -> DataFrame:
    """Count the given reviewers for each (``asin``, ``other_asin``) pair whose total overlap could exceed ``support``.

    ``spare`` is a product's number of excluded reviewers. Each pair is counted once and emitted in both directions.
    """
    pair_count = (
        activity.agg(F.sum(col("count") / 2 * (col("count") - 1))).first()[0] or 0
    )
    n_partitions = max(
        core_count(interactions.sparkSession), math.ceil(pair_count / PAIRS_PER_TASK)
    )
    bucket_counts = activity.filter("count > 1").withColumn(
        "pages", ceil(col("count") / PRODUCTS_PER_PAGE)
    )
    bucketed = lookup_join(
        interactions, bucket_counts, "reviewer_id", "inner", "count"
    ).withColumn("page", pmod(F.hash("asin"), "pages"))
    buckets = bucketed.groupBy("reviewer_id", "page").agg(
        collect_list(struct("asin", "spare")).alias("products")
    )
    bucket_pairs = buckets.join(
        buckets.toDF("reviewer_id", "other_page", "others"), "reviewer_id"
    )
    exploded = bucket_pairs.repartition(
        n_partitions, "reviewer_id", "page", "other_page"
    ).select(inline("products"), "others")
    product_pairs = exploded.select(
        "asin", "spare", inline("others").alias("other_asin", "other_spare")
    )
    counts = (
        product_pairs.filter("asin < other_asin")
        .groupBy("asin", "other_asin")
        .agg(
            count("*").alias("count"),
            F.min(least("spare", "other_spare")).alias("spare"),
        )
        .filter(col("count") + col("spare") > support)
    )
    return counts.selectExpr(
        "stack(2, asin, other_asin, other_asin, asin) AS (asin, other_asin)", "count"
    )
