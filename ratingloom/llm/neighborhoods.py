"""Compute exact Jaccard links within neighborhoods of near-duplicate candidates, without a row per pair.

A small neighborhood is processed as one tile. In a large one, each member is first compared with the most
central member, the pivot. Jaccard distance obeys the triangle inequality, so members fall into three zones:

- ``core`` members are close enough to the pivot to be connected without pairwise comparison;
- ``rim`` members may have links to the core, and are compared with it;
- ``outside`` members are too far from the pivot to have links to the core.

The process repeats on the non-core members with a new pivot, removing one cluster of near duplicates per
iteration. The members left at the end are compared pairwise. Comparisons run in tiles of two blocks. Each
pair belongs to at most one tile, so links can be counted per tile and summed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint, shuffle_partition_count
from ratingloom.llm.documents import document_key, prefilter_by_ids
from ratingloom.llm.kernels.chosen_paths import merge_components
from ratingloom.llm.kernels.ragged import run_offsets, text_slices, rebatch_by_group
from ratingloom.llm.kernels.shingles import (
    ShingleSets,
    jaccard_matrix,
    jaccard_pairs,
    shingle_sets,
)
from ratingloom.operators.joins import lookup_join

# Lower bound on the block size when blocks are shrunk to produce enough tiles to keep the cluster busy.
MIN_BLOCK_SIZE = 64
TILE_KEY = ["neighborhood", "low_block", "high_block"]
ZONES = ("rim", "outside", "core")
# Members are bucketed into this many rings by similarity to the pivot. The core is an additional ring.
NUM_RINGS = 128
CORE_RING = -1
# Pick another pivot while more than this many blocks remain, until a core covers less than MIN_CORE_FRACTION.
PIVOT_BLOCK_THRESHOLD = 2
MIN_CORE_FRACTION = 1 / 8
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ExactCheck:
    """Exact Jaccard verification, with the link criteria and approximate per-block limits on sets and text bytes."""

    threshold: float
    shingle_words: int
    block_sets: int
    block_bytes: int

    def run(self, docs: DataFrame, members: DataFrame, count_links: bool) -> DataFrame:
        """Return ``set_id``, ``digest``, ``linked_to`` and ``links`` for the members that have matches.

        The ``linked_to`` edges form the same connected components as the full link graph. With
        ``count_links``, a set's ``links`` sum to the number of linked documents that have a different set.
        """
        texts = checkpoint(self._with_texts(docs, checkpoint(members)))
        small = texts.filter(isnull("pivot")).withColumns(
            {"block": lit(0), "partner": lit(0)}
        )
        pivot_rounds = self._peel(texts.filter(isnotnull("pivot")), count_links)
        large = reduce(DataFrame.unionByName, pivot_rounds).withColumn(
            "neighborhood", xxhash64("pivot")
        )

        partner_blocks = explode(sequence("first_partner", "last_partner"))
        replicated = large.filter("first_partner <= last_partner").withColumn(
            "partner", partner_blocks
        )
        core_links = large.filter("zone = 'core'").selectExpr(
            "set_id", "digest", "core_first", "core_copies - copies"
        )
        return self._check_tiles(
            small.unionByName(replicated, allowMissingColumns=True)
        ).union(core_links)

    def _with_texts(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Join each member to its text and, for large neighborhoods, the ``pivot`` digest."""
        stats = members.groupBy("neighborhood").agg(
            _most_central_digest().alias("pivot"),
            F.count("*").alias("size"),
            F.sum("bytes").alias("bytes"),
        )
        is_large = (col("size") > min(2 * MIN_BLOCK_SIZE, self.block_sets)) | (
            col("bytes") > self.block_bytes
        )
        pivots = checkpoint(
            stats.filter(is_large).selectExpr(
                "neighborhood", "pivot", "size", "size AS rows"
            )
        )
        texts = prefilter_by_ids(docs, members.select("document.doc_id")).select(
            document_key("text"), "text"
        )
        with_pivots = lookup_join(members, pivots, "neighborhood", row_count="rows")
        return with_pivots.join(texts.dropDuplicates(["document"]), "document")

    def _peel(self, texts: DataFrame, count_links: bool) -> Iterator[DataFrame]:
        """For each successive pivot, yield the members not in an earlier core, with their block assignments."""
        # The most central member may lie between clusters, so the first pivot has no minimum core fraction.
        min_core_fraction, has_next_round = 0.0, True
        while has_next_round:
            scored = self._with_ring(texts, count_links)
            rings = checkpoint(self._zoned_rings(scored, min_core_fraction))
            num_pairs, has_next_round = rings.agg(
                F.sum(_pairs_to_compare()), bool_or("peels_again")
            ).first()
            target_block_size = math.sqrt(
                (num_pairs or 0) / shuffle_partition_count(texts.sparkSession) / 2
            )
            zoned = lookup_join(
                scored, rings, ["neighborhood", "ring"], row_count="sets"
            )
            yield self._dealt_into_blocks(
                zoned, min(max(target_block_size, MIN_BLOCK_SIZE), self.block_sets)
            )

            remaining = zoned.filter("peels_again AND zone != 'core'")
            texts = remaining.withColumns(
                {"pivot": col("next_pivot"), "size": _non_core_set_count()}
            ).select(texts.columns)
            min_core_fraction = MIN_CORE_FRACTION

    def _with_ring(self, texts: DataFrame, count_links: bool) -> DataFrame:
        """Add each member's ``similarity`` to the pivot and its ``ring`` (similarity bucket).

        Members of the core ring are guaranteed to be linked to each other or, without ``count_links``,
        to the pivot.
        """
        shingle_words = self.shingle_words
        core_threshold = (
            (1 + self.threshold) / 2 + ROUNDING_TOLERANCE
            if count_links
            else self.threshold
        )

        @arrow_udf("double")
        def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(jaccard_pairs(left, right, shingle_words), pa.float64())

        pivots = texts.filter(col("digest") == col("pivot")).selectExpr(
            "neighborhood", "size", "text AS pivot_text"
        )
        paired = lookup_join(
            texts, checkpoint(pivots), "neighborhood", row_count="size"
        )
        scored = checkpoint(
            paired.withColumn("similarity", jaccard("text", "pivot_text")).drop(
                "pivot_text"
            )
        )
        ring = when(col("similarity") >= core_threshold, CORE_RING).otherwise(
            floor(col("similarity") * NUM_RINGS)
        )
        return scored.withColumn("ring", ring)

    def _zoned_rings(self, scored: DataFrame, min_core_fraction: float) -> DataFrame:
        """Return each ring's ``zone``, its neighborhood's zone totals, and whether to pivot again (``peels_again``)."""
        rings = scored.groupBy("neighborhood", "ring").agg(
            F.count("*").alias("sets"),
            F.sum("bytes").alias("bytes"),
            F.sum("copies").alias("copies"),
            F.min("set_id").alias("first"),
            F.max("similarity").alias("nearest"),
            F.min("similarity").alias("farthest"),
            _most_central_digest().alias("center"),
        )
        window = Window.partitionBy("neighborhood")
        is_core = col("ring") == CORE_RING

        def get_core_value(name: str) -> Column:
            return F.max(when(is_core, col(name))).over(window)

        def sum_over_zone(zone: str, metric: str) -> Column:
            return (
                F.sum(when(col("zone") == zone, col(metric)).otherwise(0))
                .over(window)
                .alias(f"{zone}_{metric}")
            )

        may_link_to_core = (
            get_core_value("farthest") - col("nearest")
            <= 1 - self.threshold + ROUNDING_TOLERANCE
        )
        zoned = rings.withColumn(
            "zone",
            when(is_core, "core").when(may_link_to_core, "rim").otherwise("outside"),
        )
        # Near duplicates are about equally far from the pivot, so the largest ring most likely contains a cluster.
        largest_ring = F.max(when(~is_core, struct("sets", "center"))).over(window)
        ring_stats = zoned.select(
            "neighborhood",
            "ring",
            "sets",
            "zone",
            *(
                sum_over_zone(zone, metric)
                for zone in ZONES
                for metric in ("sets", "bytes")
            ),
            get_core_value("first").alias("core_first"),
            get_core_value("copies").alias("core_copies"),
            largest_ring["center"].alias("next_pivot"),
        )
        has_large_core = col("core_sets") >= min_core_fraction * (
            col("core_sets") + _non_core_set_count()
        )
        has_large_remainder = (
            _non_core_set_count() > PIVOT_BLOCK_THRESHOLD * self.block_sets
        )
        return ring_stats.withColumn(
            "peels_again", has_large_core & has_large_remainder
        )

    def _dealt_into_blocks(self, zoned: DataFrame, block_sets: float) -> DataFrame:
        """Hash each member to a ``block``, numbered zone by zone, and add the range of blocks to compare it with."""
        rim_blocks, outside_blocks, core_blocks = (
            ceil(
                greatest(
                    col(f"{zone}_sets") / block_sets,
                    col(f"{zone}_bytes") / self.block_bytes,
                )
            )
            for zone in ZONES
        )
        digest_hash = xxhash64("digest")
        non_core_blocks = rim_blocks + outside_blocks
        skipped_blocks = when(col("peels_again"), non_core_blocks).otherwise(0)
        return zoned.withColumns(
            {
                "block": _by_zone(
                    pmod(digest_hash, rim_blocks),
                    rim_blocks + pmod(digest_hash, outside_blocks),
                    non_core_blocks + pmod(digest_hash, core_blocks),
                ),
                "first_partner": _by_zone(skipped_blocks, skipped_blocks, lit(0)),
                "last_partner": _by_zone(
                    non_core_blocks + core_blocks, non_core_blocks, rim_blocks
                )
                - 1,
            }
        )

    def _check_tiles(self, members: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        threshold = self.threshold

        def find_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_group(
                (
                    batch[chunk]
                    for batch in batches
                    for chunk in text_slices(batch["text"])
                ),
                TILE_KEY,
            ):
                link_counts, roots = _links_in_tiles(
                    tiles, shingle_sets(tiles["text"], shingle_words), threshold
                )
                edges = tiles.select(["set_id", "digest"]).append_column(
                    "linked_to", tiles["set_id"].take(roots)
                )
                yield edges.append_column("links", pa.array(link_counts)).filter(
                    link_counts > 0
                )

        members = members.selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        tiled = members.select(
            *TILE_KEY, "block", "set_id", "digest", "copies", "text"
        ).repartition(*TILE_KEY)
        ordered = tiled.sortWithinPartitions(*TILE_KEY, "block", "set_id")
        return ordered.mapInArrow(
            find_links, "set_id long, digest binary, linked_to long, links long"
        )


def _most_central_digest() -> Column:
    return max_by("digest", struct("centrality", "digest"))


def _by_zone(rim: Column, outside: Column, core: Column) -> Column:
    return (
        when(col("zone") == "rim", rim)
        .when(col("zone") == "outside", outside)
        .otherwise(core)
    )


def _non_core_set_count() -> Column:
    return col("rim_sets") + col("outside_sets")


def _pairs_to_compare() -> Column:
    """Estimate the number of comparisons a ring contributes for the current pivot."""
    non_core_pairs_per_set = when(col("peels_again"), 0).otherwise(
        _non_core_set_count() / 2
    )
    return col("sets") * _by_zone(
        non_core_pairs_per_set + col("core_sets"), non_core_pairs_per_set, lit(0)
    )


def _links_in_tiles(
    tiles: pa.RecordBatch, sets: ShingleSets, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's linked document count and the first row of its connected component, within its tile."""
    copies, block, low_block, high_block = (
        np.asarray(tiles[name])
        for name in ("copies", "block", "low_block", "high_block")
    )
    link_counts = np.zeros(len(tiles), dtype=np.int64)
    roots = np.arange(len(tiles))
    for start, stop in pairwise(
        run_offsets(np.asarray(tiles["neighborhood"]), low_block, high_block)
    ):
        tile_sets = sets.part(start, stop)
        weights = copies[start:stop]
        count = stop - start
        if low_block[start] == high_block[start]:
            left, right = np.nonzero(
                np.triu(jaccard_matrix(tile_sets, tile_sets) >= threshold, 1)
            )
        else:
            split = np.count_nonzero(block[start:stop] == low_block[start])
            left, right = np.nonzero(
                jaccard_matrix(tile_sets.part(0, split), tile_sets.part(split, count))
                >= threshold
            )
            right = right + split
        link_counts[start:stop] = np.bincount(
            left, weights[right], count
        ) + np.bincount(right, weights[left], count)
        roots[start:stop] = start + merge_components(np.arange(count), left, right)
    return link_counts, roots
