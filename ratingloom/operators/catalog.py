"""An item vector index that clusters similar items into blocks, so each user probes only the relevant blocks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from ratingloom.cluster import checkpoint
from ratingloom.kernels.arrays import to_matrix
from ratingloom.kernels.clusters import nearest_centers_fast, refine_centers
from ratingloom.kernels.shelf_guide import (
    SUMMARY_FIELDS,
    ItemBlockIndex,
    pack_block,
    unpack_block,
)
from ratingloom.kernels.top_k import ItemBlock, prune_candidates
from ratingloom.operators.joins import lookup_join

USERS_PER_TASK = 10_000
# Limits the cluster centers and block summaries that each task holds in memory.
MAX_CELLS = 8_192
# Centers are fitted on a hash-based sample of this many items per cell. All items are then assigned to cells.
SAMPLE_PER_CELL = 32
KMEANS_ITERATIONS = 8
# Approximate number of (user, block) pairs a task evaluates at a time.
PAIRS_PER_STEP = 2**20

# Takes the block index and a batch of users; returns a boolean (users x blocks) mask of the blocks to probe.
ShardSelector = Callable[[ItemBlockIndex, pa.RecordBatch], np.ndarray]


class Catalog:
    """Items (``item``, ``features``, ``bonus``) clustered into about ``n_cells`` cells. Requires at least one item.

    Each cell forms one block, or is split into several if it exceeds ``block_size`` items, as when many vectors
    are identical. A block is stored and shuffled as a single row, with its id in the ``shelf`` column.

    Attributes:
        places: mapping from each ``item`` to its block id (``shelf``).
        descriptions: block summaries used to build an :class:`ItemBlockIndex`.
    """

    def __init__(
        self, items: DataFrame, item_count: int, n_cells: int, block_size: int
    ):
        self._shelf_items = block_size
        centers = _fit_centers(items, item_count, min(n_cells, MAX_CELLS))

        @arrow_udf("long")
        def assign_cell(features: pa.Array) -> pa.Array:
            return pa.array(nearest_centers_fast(to_matrix(features), centers))

        clustered = checkpoint(
            items.select(
                "item", "features", "bonus", assign_cell("features").alias("cell")
            )
        )
        cell_sizes = (
            clustered.groupBy("cell")
            .count()
            .withColumn("parts", ceil(col("count") / block_size))
        )
        block_id = col("cell") + len(centers) * pmod(xxhash64("item"), "parts")
        assigned = lookup_join(
            clustered, checkpoint(cell_sizes), "cell", row_count="count"
        ).withColumn("shelf", block_id)

        self.item_type = items.schema["item"].dataType.simpleString()
        data_fields = f"items array<{self.item_type}>, vectors array<double>, bonuses array<double>"
        self._shelves = checkpoint(
            assigned.groupBy("shelf").applyInArrow(
                pack_block, f"shelf bigint, {SUMMARY_FIELDS}, {data_fields}"
            )
        )
        self.places = self._shelves.select(explode("items").alias("item"), "shelf")
        self.descriptions = (
            self._shelves.drop("items", "vectors", "bonuses").toArrow().sort_by("shelf")
        )

    def visits(self, users: DataFrame, selector: ShardSelector) -> DataFrame:
        """Build probes by replicating each user's row for every block (``shelf``) that ``selector`` picks."""
        summaries = self.descriptions

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = ItemBlockIndex(summaries)
            step = math.ceil(PAIRS_PER_STEP / len(summaries))
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                user_idx, block_idx = np.nonzero(selector(index, chunk))
                yield chunk.take(user_idx).append_column(
                    "shelf", pa.array(index.shelves[block_idx])
                )

        return users.mapInArrow(
            generate_probes, f"{users.schema.toDDL()}, shelf bigint"
        )

    def seen_lists(self, seen: DataFrame) -> DataFrame:
        """Collect the ``seen`` items per ``reviewer_id`` and ``shelf``. List length is bounded by the block size."""
        seen_with_blocks = lookup_join(seen, self.places, "item", "inner")
        return seen_with_blocks.groupBy("reviewer_id", "shelf").agg(
            collect_set("item").alias("seen")
        )

    def search(
        self, probes: DataFrame, seen_lists: DataFrame, decimals: int
    ) -> DataFrame:
        """Return a superset of each user's top ``wanted`` unseen items that score at least their ``floor``.

        The users probing a block are salted into buckets of bounded size, and the block is replicated to each.
        Users whose full history is in a ``seen`` column search broadcast copies of the hottest blocks, which
        avoids a shuffle. ``probes`` is read more than once.
        """
        probe_counts = (
            probes.groupBy("shelf")
            .count()
            .withColumn("parties", ceil(col("count") / USERS_PER_TASK))
        )
        probe_counts = checkpoint(probe_counts)
        if "seen" not in probes.columns:
            return self._search_in_parties(probes, probe_counts, seen_lists, decimals)

        hot_block_ids = self._busiest_shelves(probe_counts)
        use_broadcast = col("shelf").isin(hot_block_ids) & isnotnull("seen")
        shuffle_results = self._search_in_parties(
            probes.filter(~use_broadcast).drop("seen"),
            probe_counts,
            seen_lists,
            decimals,
        )
        return shuffle_results.union(
            self._search_in_place(probes.filter(use_broadcast), hot_block_ids, decimals)
        )

    def _busiest_shelves(self, probe_counts: DataFrame) -> list[int]:
        """Return the ids of the most-probed blocks whose combined item count fits within one block's size limit."""
        sizes = self.descriptions.select(["shelf", "size"])
        blocks = (
            probe_counts.toArrow()
            .join(sizes, "shelf")
            .sort_by([("count", "descending"), ("shelf", "ascending")])
        )
        return (
            blocks["shelf"]
            .filter(np.cumsum(blocks["size"]) <= self._shelf_items)
            .to_pylist()
        )

    def _search_in_place(
        self, probes: DataFrame, block_ids: list[int], decimals: int
    ) -> DataFrame:
        selected = self._shelves.filter(col("shelf").isin(block_ids)).select(
            "shelf", "items", "vectors", "bonuses"
        )
        blocks_bc = probes.sparkSession.sparkContext.broadcast(selected.toArrow())

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = enumerate(blocks_bc.value["shelf"].to_pylist())
            blocks = {
                block_id: ItemBlock(
                    unpack_block(blocks_bc.value.slice(row, 1)), decimals
                )
                for row, block_id in rows
            }
            for batch in filter(len, batches):
                candidates = []
                for block_id in pc.unique(batch["shelf"]).to_pylist():
                    candidates += blocks[block_id].search(
                        batch.filter(pc.equal(batch["shelf"], block_id))
                    )
                yield prune_candidates(pa.concat_batches(candidates), decimals)

        return probes.withColumn("horizon", lit(2**31 - 1)).mapInArrow(
            search_partition, search_result_schema(self.item_type)
        )

    def _search_in_parties(
        self,
        probes: DataFrame,
        probe_counts: DataFrame,
        seen_lists: DataFrame,
        decimals: int,
    ) -> DataFrame:
        salted_probes = lookup_join(
            probes, probe_counts, "shelf", row_count="count"
        ).withColumns(
            {
                "party": pmod(xxhash64("reviewer_id"), "parties"),
                "horizon": lit(2**31 - 1),
            }
        )
        salted_probes = salted_probes.join(seen_lists, ["reviewer_id", "shelf"], "left")
        replicas = self._shelves.join(probe_counts, "shelf").select(
            "shelf",
            expr("explode(sequence(0, parties - 1)) AS party"),
            "items",
            "vectors",
            "bonuses",
        )

        def search_bucket(bucket: pa.Table, replica: pa.Table) -> pa.Table:
            if not bucket.num_rows:
                return pa.table({})
            block = ItemBlock(unpack_block(replica), decimals)
            return pa.Table.from_batches(
                [
                    result
                    for batch in bucket.to_batches()
                    for result in block.search(batch)
                ]
            )

        # toDF assigns new attribute ids to avoid ambiguous columns, since both sides of the cogroup share lineage.
        cogrouped = salted_probes.groupBy("shelf", "party").cogroup(
            replicas.toDF(*replicas.columns).groupBy("shelf", "party")
        )
        return cogrouped.applyInArrow(
            search_bucket, search_result_schema(self.item_type)
        )


def search_result_schema(item_type: str) -> str:
    """Return the DDL schema for search results."""
    return f"reviewer_id string, wanted int, rank int, item {item_type}, model_score double, score double"


def _fit_centers(items: DataFrame, item_count: int, n_cells: int) -> np.ndarray:
    item_hash = xxhash64("item")
    sample_size = SAMPLE_PER_CELL * n_cells
    sampled_items = (
        items.filter(pmod(item_hash, lit(item_count)) < 2 * sample_size)
        .orderBy(item_hash)
        .limit(sample_size)
    )
    sample = to_matrix(sampled_items.select("features").toArrow()["features"])
    return refine_centers(
        sample, np.ones(len(sample)), sample[:n_cells], KMEANS_ITERATIONS
    )
