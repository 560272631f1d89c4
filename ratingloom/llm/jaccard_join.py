"""Jaccard similarity self-join of documents on their word n-grams, using the Chosen Path algorithm.

1. Documents with identical shingle sets are deduplicated, regardless of the number of copies.
2. The sets are split recursively on sampled shared tokens, in as many runs as the target recall needs.
3. Small buckets are compared by brute force on their signatures. A large bucket that stops shrinking
   consists of near-duplicates and is kept whole. Both yield only a spanning forest, never all pairs.
4. The resulting neighborhoods are verified exactly; see :mod:`ratingloom.llm.neighborhoods`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint
from ratingloom.kernels.arrays import flatten_values, to_lists
from ratingloom.llm.components import connected_components
from ratingloom.llm.documents import flatten_row
from ratingloom.llm.kernels.chosen_paths import connect_buckets, extend_paths, recall
from ratingloom.llm.kernels.ragged import text_slices, rebatch_by_group
from ratingloom.llm.kernels.shingles import shingle_sets
from ratingloom.llm.neighborhoods import ExactCheck
from ratingloom.operators.joins import lookup_join

# Splitting needs no shuffle, so bucket sizes are only aggregated every few levels.
LEVELS_PER_ROUND = 3
MAX_RUNS = 1_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and tuning parameters for the join.

    ``target_recall`` holds in the worst case: a pair exactly at the threshold whose buckets are split
    to ``max_depth``. A bucket that is still large at that depth is verified whole. Buckets of up to
    ``small_bucket`` sets are not split further. A tile of the exact check holds two blocks, each
    limited to about ``block_sets`` sets and ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99
    max_depth: int = 12
    small_bucket: int = 250
    block_sets: int = 1_000
    block_bytes: int = 2**22

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be 1 at most.")

    @property
    def rounds(self) -> int:
        """Number of bucket aggregation rounds needed to reach ``max_depth``."""
        return math.ceil(self.max_depth / LEVELS_PER_ROUND)

    @property
    def runs(self) -> int:
        """Number of independent runs needed for the target recall. All runs share the same passes over the data."""
        for runs in range(1, MAX_RUNS):
            if (
                recall(self.threshold, self.rounds * LEVELS_PER_ROUND, runs)
                >= self.target_recall
            ):
                return runs
        raise ValueError(f"A recall of {self.target_recall} is out of reach.")


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each row.

    Two documents are linked if the Jaccard similarity of their shingles (n-grams of lowercased, whitespace-separated
    words) is at least the threshold. ``n_links`` counts a document's neighbors, of which ``n_copies``
    have an identical set. ``class_id`` is the smallest ``doc_id`` in the connected component.

    A text with too few words for a shingle is treated as one shingle, so all null, empty and blank texts form
    one class. Long texts are not truncated. Duplicate rows count as copies, and different texts that share
    a ``doc_id`` may end up in one class. Rows with a null ``doc_id`` are excluded. Other columns are
    ignored, and an empty input gives an empty result.
    """
    texts = _select_texts_with_ids(docs)
    sketches = checkpoint(_compute_sketches(texts, settings))
    sets = checkpoint(_deduplicate_sets(sketches))
    verified = _run_similarity_join(texts, sets, settings, count_links=True)

    classes = connected_components(verified.select("set_id", "linked_to")).toDF(
        "set_id", "class_id"
    )
    link_counts = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    set_stats = sets.join(classes, "set_id", "left").join(link_counts, "digest", "left")
    set_stats = set_stats.select(
        "digest",
        "copies",
        coalesce("class_id", "set_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        (col("copies") - 1).alias("n_copies"),
    )
    return lookup_join(
        sketches.select("doc_id", "digest"),
        checkpoint(set_stats),
        "digest",
        "inner",
        "copies",
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each class of :func:`similarity_classes`, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null ``doc_id`` are all kept.
    Links are not counted, which saves most comparisons in large groups of near-duplicates.
    """
    texts = _select_texts_with_ids(docs)
    sets = checkpoint(_deduplicate_sets(_compute_sketches(texts, settings)))
    duplicates = connected_components(
        _run_similarity_join(texts, sets, settings, count_links=False).select(
            "set_id", "linked_to"
        )
    )
    canonical_ids = sets.join(
        duplicates, col("set_id") == col("node"), "left_anti"
    ).selectExpr("set_id AS doc_id")

    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    ranked = rows.withColumn(
        "place", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return flatten_row(ranked.filter(col("place") == 1), {}).union(
        docs.filter(col("doc_id").isNull())
    )


def _select_texts_with_ids(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def _run_similarity_join(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Generate candidates with Chosen Path, verify them exactly and return the checkpointed result."""
    roots = {
        "paths": sequence(lit(1), lit(settings.runs)),
        "sizes": array_repeat(lit(0), settings.runs),
    }
    members = _next_round(
        sets.withColumns(roots), settings, may_split=settings.rounds > 1
    )
    # By now most sets are only in singleton buckets and can be left out of later shuffles.
    centrality = members.groupBy("set_id").agg(F.sum("size").alias("centrality"))
    candidates = checkpoint(sets.join(centrality, "set_id"))

    components = connected_components(_candidate_edges(candidates, members, settings))
    neighborhoods = components.union(components.select("root", "root").distinct()).toDF(
        "set_id", "neighborhood"
    )
    verifier = ExactCheck(
        settings.threshold,
        settings.shingle_words,
        settings.block_sets,
        settings.block_bytes,
    )
    return checkpoint(
        verifier.run(
            texts,
            candidates.drop("signature").join(neighborhoods, "set_id"),
            count_links,
        )
    )


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            sets = shingle_sets(rows["text"], settings.shingle_words)
            digests = pa.array([digest.tobytes() for digest in sets.digests()])
            signatures = to_lists(sets.signatures().view(np.int64))
            yield rows.drop_columns("text").append_column(
                "digest", digests
            ).append_column("signature", signatures)

    rows = docs.withColumns(
        {"content_hash": xxhash64("text"), "bytes": octet_length("text")}
    )
    return rows.mapInArrow(
        sketch_batches,
        "doc_id long, content_hash long, bytes int, digest binary, signature array<long>",
    )


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_values(batch["signature"]).view(np.uint16).reshape(len(batch), -1)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, using its smallest ``doc_id`` as ``set_id``."""
    first_doc = F.min(struct("doc_id", "content_hash", "bytes", "signature")).alias(
        "first"
    )
    deduplicated = sketches.groupBy("digest").agg(first_doc, count("*").alias("copies"))
    document = struct("first.doc_id", "first.content_hash").alias("document")
    return deduplicated.select(
        "digest",
        "copies",
        document,
        col("first.doc_id").alias("set_id"),
        "first.bytes",
        "first.signature",
    )


def _candidate_edges(
    sets: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Build edges that connect similar sets at the target recall, starting from the first round's buckets."""
    signatures = sets.select("set_id", "signature")
    rounds = [members]
    while (to_split := rounds[-1].filter(col("fate") == "split")).count():
        buckets = to_split.groupBy("set_id").agg(
            collect_list(struct("path", "size")).alias("buckets")
        )
        paths = buckets.join(signatures, "set_id").selectExpr(
            "*", "buckets.path AS paths", "buckets.size AS sizes"
        )
        rounds.append(
            _next_round(paths, settings, may_split=len(rounds) + 1 < settings.rounds)
        )

    leaves = reduce(DataFrame.union, rounds)
    star_edges = leaves.filter(col("fate") == "whole").select("set_id", "first_id")
    return _compare_small_buckets(
        leaves.filter(col("fate") == "small"), signatures, settings
    ).union(star_edges)


def _split_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Extend each set's ``paths``, propagating their bucket ``sizes`` (0 at the roots) as ``parent_size``."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices = np.asarray(batch["paths"].value_parent_indices())
            parents, paths = extend_paths(
                flatten_values(batch["paths"]),
                row_indices,
                _signatures(batch),
                settings.threshold,
                LEVELS_PER_ROUND,
            )
            parent_sizes = flatten_values(batch["sizes"]).astype(np.int64)[parents]
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"].take(row_indices[parents]),
                    "path": paths,
                    "parent_size": parent_sizes,
                }
            )

    rows = sets.select("set_id", "signature", "paths", "sizes")
    return rows.mapInArrow(split_batches, "set_id long, path long, parent_size long")


def _next_round(sets: DataFrame, settings: JoinSettings, may_split: bool) -> DataFrame:
    """Split buckets and checkpoint the members of non-singleton ones, with bucket ``size`` and action (``fate``)."""
    paths = _split_buckets(sets, settings)
    buckets = paths.groupBy("path").agg(
        count("*").alias("size"),
        F.max("parent_size").alias("parent_size"),
        F.min("set_id").alias("first_id"),
        bit_xor(xxhash64("set_id")).alias("bucket"),
    )
    size_ratio = try_divide("size", "parent_size")
    action = (
        when(col("size") <= settings.small_bucket, "small")
        .when(size_ratio >= settings.threshold**LEVELS_PER_ROUND, "whole")
        .otherwise("split" if may_split else "whole")
    )
    non_singletons = checkpoint(
        buckets.filter(col("size") > 1).withColumn("fate", action).drop("parent_size")
    )
    with_counts = non_singletons.withColumn("rows", col("size"))
    return checkpoint(
        lookup_join(
            paths.select("set_id", "path"),
            with_counts,
            "path",
            "inner",
            row_count="rows",
        )
    )


def _compare_small_buckets(
    members: DataFrame, signatures: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Link similar signatures per bucket. Buckets are keyed by members, so duplicates across runs are compared once."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["bucket"]):
            roots = connect_buckets(
                np.asarray(rows["bucket"]), _signatures(rows), settings.threshold
            )
            edges = pa.record_batch(
                {"set_id": rows["set_id"], "first_id": rows["set_id"].take(roots)}
            )
            yield edges.filter(roots != np.arange(len(roots)))

    rows = (
        members.select("set_id", "bucket")
        .repartition("set_id")
        .distinct()
        .join(signatures, "set_id")
    )
    sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket", "set_id")
    return sorted_rows.mapInArrow(compare_batches, "set_id long, first_id long")
