"""Shared vector search helpers: score query blocks against vector shards and merge the top-k results."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ratingloom.cluster import checkpoint, core_count
from ratingloom.kernels.arrays import flatten_values, parent_row_indices
from ratingloom.llm.kernels.ragged import concat_ranges
from ratingloom.operators.ranking import top_n_per_group

# Approximate number of vectors and queries per task, regardless of table size.
SHARD_VECTORS = 32_768
BLOCK_QUERIES = 16_384
# Smaller shards would not justify the task overhead.
MIN_SHARD_VECTORS = 2_048

# Takes a shard, its vectors and the query vectors; yields each query index with the shard rows to score.
CandidateSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray | slice]]
]


def clean_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with a null id, null vector, or null or non-finite component.

    Deduplicates by id, keeping the lexicographically smallest vector. The result is checkpointed.
    """
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite
    )
    return checkpoint(
        valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def search_in_blocks(
    queries: DataFrame, vectors: DataFrame, selector: CandidateSelector, k: int
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates from ``selector``.

    The score is the exact inner product, with ties broken by ascending id. A query's own id is excluded.
    Both inputs are read twice, so checkpoint them first.
    """
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    vector_count = vectors.count()
    parallelism = min(
        core_count(vectors.sparkSession), vector_count // MIN_SHARD_VECTORS
    )
    n_shards = max(1, parallelism, math.ceil(vector_count / SHARD_VECTORS))
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, selector, k)

    # Hash-partition by id so that identical vectors do not cause skew. Each (block, shard) pair is one task.
    block, shard = (
        pmod(xxhash64("vec_id"), lit(count)).cast("int")
        for count in (n_blocks, n_shards)
    )
    query_groups = _group_by_cell(
        queries,
        sequence(block * n_shards, (block + 1) * n_shards - 1),
        n_blocks * n_shards,
    )
    vector_groups = _group_by_cell(
        vectors,
        sequence(shard, lit(n_blocks * n_shards - 1), lit(n_shards)),
        n_blocks * n_shards,
    )
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_n_per_group(candidates, ["query_id"], k, [desc("score"), "vec_id"])
    return top_k.select("query_id", "rank", "vec_id", "score")


def select_all_rows(
    shard: pa.Table, vectors: np.ndarray, queries: np.ndarray
) -> Iterable[tuple[int, slice]]:
    """Select every shard row for every query (brute-force search)."""
    return ((query_idx, slice(None)) for query_idx in range(len(queries)))


def to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``width``."""
    values = flatten_values(embeddings)
    rows = parent_row_indices(embeddings)
    columns = concat_ranges(0, np.bincount(rows, minlength=len(embeddings)))
    matrix = np.zeros(
        (len(embeddings), max(width, columns.max(initial=0) + 1)), dtype=values.dtype
    )
    matrix[rows, columns] = values
    return matrix[:, :width]


def _group_by_cell(df: DataFrame, cells: Column, cell_count: int) -> GroupedData:
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides of the cogroup share lineage.
    replicated = df.withColumn("cell", explode(cells)).toDF(*df.columns, "cell")
    return replicated.repartitionById(cell_count, "cell").groupBy("cell")


def _search_cell(
    block: pa.Table, shard: pa.Table, selector: CandidateSelector, k: int
) -> pa.Table:
    width = np.bincount(parent_row_indices(shard["embedding"])).max(initial=1)
    queries = to_padded_matrix(block["embedding"], width)
    vectors = to_padded_matrix(shard["embedding"], width)
    query_ids = np.asarray(block["vec_id"])
    ids = np.asarray(shard["vec_id"])

    results = [(query_ids[:0], ids[:0], vectors[:0, 0])]
    for query_idx, rows in (
        selector(shard, vectors, queries) if len(queries) and len(vectors) else ()
    ):
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[rows], queries[query_idx])
        is_not_self = ids[rows] != query_ids[query_idx]
        top_ids, top_scores = _best(ids[rows][is_not_self], scores[is_not_self], k)
        results.append(
            (np.full(len(top_ids), query_ids[query_idx]), top_ids, top_scores)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
