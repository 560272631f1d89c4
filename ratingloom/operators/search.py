"""Top-k search by dot product, without materializing the user-item cross join.

Exact search broadcasts the items most likely to score highly as one shard and searches it map-side,
which is sufficient for a small catalog. For a larger catalog, this pass sets a score threshold per user
and finalizes the users whose threshold no other item can reach. The other items are sharded by direction
and norm. The remaining users probe the shards that could still reach their threshold, which is updated
after each round.

Approximate search probes only a few small, top-ranked shards per user.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint, run_concurrently, create_small_dataframe
from ratingloom.functions.vectors import norm
from ratingloom.kernels.arrays import to_matrix
from ratingloom.kernels.shelf_guide import ItemBlockIndex
from ratingloom.kernels.top_k import ItemBlock, score_upper_bounds
from ratingloom.operators.catalog import Catalog, search_result_schema
from ratingloom.operators.joins import broadcast_if_small
from ratingloom.operators.ranking import (
    add_row_number,
    add_running_total,
    top_n_per_group,
)

log = logging.getLogger(__name__)

SHELF_ITEMS = 50_000
# Shuffling many users costs more than broadcasting the items, so exact search broadcasts
# one shard's worth of items per this many users, up to a limit.
USERS_PER_BROADCAST_SHELF = 250_000
MAX_BROADCAST_SHARDS = 8
# Smaller shards have tighter bounds, so exact search targets this fraction of the maximum shard size.
SHARD_FILL_FACTOR = 1 / 8
# Cumulative number of top-ranked shards probed per user after each round except the last.
PROBE_ROUNDS = (1, 8)
# Number of vector norm buckets used to bound the scores of items outside the broadcast shard.
NORM_BUCKETS = 256
# Up to this k, Spark applies the per-group limit before the shuffle. Larger k uses distributed ranking.
MAX_SMALL_K = 999
# Approximate search measures recall against the exact results for this many users, sampled by hash.
AUDITED_USERS = 500
# Approximate search inlines seen items in the user's row if there are at most this many.
MAX_CARRIED_ITEMS = 200
# Scores are compared at this precision so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 12

_NO_THRESHOLD = float("-inf")
_LIST_KEY = ["reviewer_id", "wanted"]


class ExactSearch:
    """Exact top-k item index, built once and reused across searches.

    ``items`` has ``item_key``, ``features`` and optionally a ``bonus``. ``audience`` is a stored or checkpointed
    table whose distinct ``reviewer_id`` count sizes the broadcast shard; it does not affect results.
    """

    def __init__(
        self,
        items: DataFrame,
        item_key: str = "asin",
        decimals: int = SCORE_DECIMALS,
        audience: DataFrame | None = None,
    ):
        self._item_key = item_key
        self._decimals = decimals
        items = _select_item_columns(items, item_key).withColumn(
            "norm", norm("features")
        )
        head = items.limit(SHELF_ITEMS + 1).toArrow()
        self._catalog = None
        # Assume user and item vectors have similar norms. This affects performance only.
        user_norm = pc.mean(head["norm"]).as_py() or 1.0
        if len(head) > SHELF_ITEMS:
            ranked = add_row_number(
                items,
                [(col("norm") * user_norm + col("bonus")).desc(), "item"],
                "place",
            )
            is_head = col("place") < _broadcast_item_limit(audience)
            head = ranked.filter(is_head).toArrow()
            tail = checkpoint(ranked.filter(~is_head))
            count, max_norm = tail.agg(F.count("*"), F.max("norm")).first()
            if count:
                buckets = tail.groupBy(
                    ceil(col("norm") / (max_norm or 1) * NORM_BUCKETS)
                )
                self._limits = buckets.agg(
                    F.max("norm").alias("norm"), F.max("bonus").alias("bonus")
                ).toArrow()
                self._catalog = Catalog(
                    tail,
                    count,
                    math.ceil(count / SHELF_ITEMS / SHARD_FILL_FACTOR),
                    SHELF_ITEMS,
                )
        order = np.argsort(
            -(np.asarray(head["norm"]) * user_norm + np.asarray(head["bonus"])),
            kind="stable",
        )
        self._first_shelf = BroadcastShard(
            items.sparkSession, head.take(order), decimals
        )
        self._horizon = len(head)

    def best_items(self, users: DataFrame, seen: DataFrame | None = None) -> DataFrame:
        """Return each user's top items by ``score``, breaking ties by ascending item key.

        ``users`` has one row per ``reviewer_id`` and result size ``wanted``, with ``features``. The pairs
        of ``reviewer_id`` and item key in ``seen`` are excluded.

        The result has ``reviewer_id``, ``wanted``, ``rank``, the item key, ``model_score`` (the dot
        product) and ``score`` (the dot product plus the bonus).
        """
        users = users.select(*_LIST_KEY, "features").filter("wanted > 0")
        broadcast_keys = self._first_shelf.keys
        if seen is None:
            seen = broadcast_keys.withColumn("reviewer_id", lit("")).limit(0)
        else:
            seen = seen.select("reviewer_id", col(self._item_key).alias("item"))

        # The shard size bounds both this broadcast and the seen list of even the most active user.
        seen_in_shard = seen.join(broadcast(broadcast_keys), "item", "left_semi")
        seen_lists = seen_in_shard.groupBy("reviewer_id").agg(
            collect_set("item").alias("seen")
        )
        queries = users.join(seen_lists, "reviewer_id", "left").withColumn(
            "horizon", lit(self._horizon)
        )
        results = self._first_shelf.search(queries)
        if self._catalog:
            results = self._completed(users, checkpoint(results), seen)
        return results.withColumnRenamed("item", self._item_key)

    def _completed(
        self, users: DataFrame, results: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Merge non-broadcast items into ``results``, shuffling only the top-k lists that could still change."""
        norms = np.asarray(self._limits["norm"])
        bonus = np.asarray(self._limits["bonus"])

        @arrow_udf("double")
        def upper_bound(features: pa.Array) -> pa.Array:
            return pa.array(
                score_upper_bounds(
                    np.linalg.norm(to_matrix(features), axis=1), norms, bonus
                )
            )

        may_change = upper_bound("features") >= col("floor") - 2 * 10.0**-self._decimals
        pending = checkpoint(
            _add_score_thresholds(users, results).filter(may_change).drop("floor")
        )
        if pending.isEmpty():
            return results
        keys = broadcast_if_small(pending.select(struct(*_LIST_KEY).alias("list")))
        keyed = results.withColumn("list", struct(*_LIST_KEY))
        partial, final = (
            keyed.join(keys, "list", how).drop("list")
            for how in ("left_semi", "left_anti")
        )
        seen = seen.join(
            broadcast_if_small(pending.select("reviewer_id")),
            "reviewer_id",
            "left_semi",
        )
        return final.unionByName(
            _search_in_waves(self._catalog, pending, partial, seen, self._decimals)
        )


def approximate_top_k(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int, target_recall: float
) -> DataFrame:
    """Return top-``k`` items like :class:`ExactSearch`, but score only part of the catalog for each user.

    A catalog of n items is split into about sqrt(n) shards. Each user probes them in priority order
    until the items scanned cover the search budget plus the user's seen count, so every top-k list
    is full. The budget is calibrated to reach ``target_recall`` on a sample of users.
    """
    items = checkpoint(_select_item_columns(items))
    item_count = items.count()
    if not item_count:
        return create_small_dataframe(
            users.sparkSession, [], search_result_schema("string")
        ).withColumnRenamed("item", "asin")

    users = checkpoint(users.select("reviewer_id", lit(k).alias("wanted"), "features"))
    seen = seen.select("reviewer_id", col("asin").alias("item"))
    sample_users = checkpoint(
        users.orderBy(xxhash64("reviewer_id")).limit(AUDITED_USERS)
    )
    sample_seen = seen.join(broadcast(sample_users), "reviewer_id", "left_semi")
    catalog, ground_truth = run_concurrently(
        users.sparkSession,
        lambda: Catalog(items, item_count, math.isqrt(item_count), SHELF_ITEMS),
        lambda: checkpoint(
            ExactSearch(items, "item").best_items(sample_users, sample_seen)
        ),
    )
    budget = max(
        k,
        _estimate_search_budget(
            catalog, ground_truth.join(sample_users, _LIST_KEY), target_recall
        ),
    )
    log.info("Each user is scored on about %d of %d products.", budget, item_count)

    def within_budget(index: ItemBlockIndex, batch: pa.RecordBatch) -> np.ndarray:
        return (
            index.items_ahead(to_matrix(batch["features"]))
            < budget + np.asarray(batch["count"])[:, None]
        )

    users_with_seen = checkpoint(_add_seen_items(users, seen))
    probes = (
        catalog.visits(users_with_seen, within_budget)
        .drop("count")
        .withColumn("floor", lit(_NO_THRESHOLD))
    )
    candidates = catalog.search(probes, catalog.seen_lists(seen), SCORE_DECIMALS)
    return top_n_per_group(
        candidates, ["reviewer_id"], k, _score_sort_order(SCORE_DECIMALS)
    ).withColumnRenamed("item", "asin")


class BroadcastShard:
    """A bounded table of ``item``, ``features`` and ``bonus`` in search order, broadcast to every executor.

    Attributes:
        keys: the ``item`` column as a DataFrame.
    """

    def __init__(
        self, spark: SparkSession, items: pa.Table, decimals: int = SCORE_DECIMALS
    ):
        self._items = spark.sparkContext.broadcast(items)
        self._is_empty = items.num_rows == 0
        self._decimals = decimals
        self.keys = spark.createDataFrame(items.select(["item"]))

    def search(self, users: DataFrame) -> DataFrame:
        """Return each user's top items without a shuffle. ``users`` must also have ``seen`` and ``horizon``."""
        items, decimals = self._items, self._decimals
        schema = search_result_schema(self.keys.schema["item"].dataType.simpleString())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = ItemBlock(items.value, decimals)
            for batch in batches:
                yield from block.search(batch)

        if self._is_empty:
            return create_small_dataframe(users.sparkSession, [], schema)
        queries = users.select(
            *_LIST_KEY, "features", "seen", "horizon", lit(_NO_THRESHOLD).alias("floor")
        )
        return queries.mapInArrow(search_partition, schema)


def _broadcast_item_limit(audience: DataFrame | None) -> int:
    user_count = (
        0
        if audience is None
        else audience.agg(approx_count_distinct("reviewer_id")).first()[0]
    )
    return SHELF_ITEMS * min(
        max(1, user_count // USERS_PER_BROADCAST_SHELF), MAX_BROADCAST_SHARDS
    )


def _select_item_columns(items: DataFrame, item_key: str = "asin") -> DataFrame:
    bonus = col("bonus") if "bonus" in items.columns else lit(0.0)
    return items.select(col(item_key).alias("item"), "features", bonus.alias("bonus"))


def _score_sort_order(decimals: int) -> list:
    return [rint(col("score") * 10.0**decimals).desc(), "item"]


def _add_seen_items(users: DataFrame, seen: DataFrame) -> DataFrame:
    """Add each user's seen item ``count`` and ``seen`` array, which is null above ``MAX_CARRIED_ITEMS``."""
    heavy_users = checkpoint(
        seen.groupBy("reviewer_id").count().filter(col("count") > MAX_CARRIED_ITEMS)
    )
    grouped_seen = seen.join(
        broadcast_if_small(heavy_users), "reviewer_id", "left_anti"
    ).groupBy("reviewer_id")
    light_users = grouped_seen.agg(
        F.count("*").alias("count"), collect_list("item").alias("seen")
    )
    joined = users.join(
        light_users.unionByName(heavy_users, allowMissingColumns=True),
        "reviewer_id",
        "left",
    )
    return joined.withColumn(
        "seen", when(isnull("count"), array()).otherwise(col("seen"))
    ).fillna({"count": 0})


def _add_score_thresholds(users: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``floor``: the user's k-th best score, or -inf if there are fewer than k results."""
    thresholds = results.filter("rank = wanted").select(
        *_LIST_KEY, col("score").alias("floor")
    )
    return users.join(thresholds, _LIST_KEY, "left").fillna({"floor": _NO_THRESHOLD})


def _search_in_waves(
    catalog: Catalog,
    users: DataFrame,
    results: DataFrame,
    seen: DataFrame,
    decimals: int,
) -> DataFrame:
    seen_lists = checkpoint(catalog.seen_lists(seen))
    max_k = users.agg(F.max("wanted")).first()[0] or 1

    shard_count = len(catalog.descriptions)
    starts = [start for start in (0, *PROBE_ROUNDS) if start < shard_count]
    for rank_range in map(slice, starts, [*starts[1:], shard_count]):
        results = checkpoint(results)
        queries = checkpoint(_add_score_thresholds(users, results))
        candidates = catalog.search(
            _select_shards_to_probe(catalog, queries, rank_range, decimals),
            seen_lists,
            decimals,
        )
        results = _rerank(results.unionByName(candidates), max_k, decimals).filter(
            "rank <= wanted"
        )
    return results


def _rerank(candidates: DataFrame, max_k: int, decimals: int) -> DataFrame:
    """Recompute ``rank`` within each top-k list. No single task sorts a whole list, even a catalog-sized one."""
    order = _score_sort_order(decimals)
    if max_k <= MAX_SMALL_K:
        return top_n_per_group(candidates, _LIST_KEY, max_k, order)
    candidates = checkpoint(candidates)
    is_small_k = col("wanted") <= MAX_SMALL_K
    small_lists = top_n_per_group(
        candidates.filter(is_small_k), _LIST_KEY, MAX_SMALL_K, order
    )
    large_lists = add_running_total(
        candidates.filter(~is_small_k).withColumn("one", lit(1)),
        "one",
        order,
        "place",
        restart_by=_LIST_KEY,
    )
    return small_lists.unionByName(
        large_lists.withColumn("rank", col("place").cast("int")).drop("one", "place")
    )


def _select_shards_to_probe(
    catalog: Catalog, users: DataFrame, rank_range: slice, decimals: int
) -> DataFrame:
    """Rank each user's shards by score upper bound and select those in ``rank_range`` that could reach ``floor``."""

    def build_probe_mask(index: ItemBlockIndex, batch: pa.RecordBatch) -> np.ndarray:
        upper_bounds = index.ceilings(to_matrix(batch["features"]))
        in_range = np.zeros(upper_bounds.shape, bool)
        np.put_along_axis(
            in_range,
            np.argsort(-upper_bounds, axis=1, kind="stable")[:, rank_range],
            True,
            axis=1,
        )
        return in_range & (
            upper_bounds >= np.asarray(batch["floor"])[:, None] - 2 * 10.0**-decimals
        )

    return catalog.visits(users, build_probe_mask)


def _estimate_search_budget(
    catalog: Catalog, ground_truth: DataFrame, target_recall: float
) -> int:
    """Estimate the items to scan per user to reach ``target_recall`` on ``ground_truth``, which must be small."""
    matches = (
        catalog.places.join(broadcast(ground_truth), "item")
        .select("features", "shelf")
        .toArrow()
    )
    index = ItemBlockIndex(catalog.descriptions)
    scan_depths = [np.zeros(1)]
    for batch in filter(len, matches.to_batches(max_chunksize=256)):
        columns = np.searchsorted(index.shelves, batch["shelf"])
        scan_depths.append(
            index.items_ahead(to_matrix(batch["features"]))[
                np.arange(len(batch)), columns
            ]
        )
    return (
        int(np.quantile(np.concatenate(scan_depths), target_recall, method="higher"))
        + 1
    )
