"""Approximate maximum inner product search using cross-polytope locality-sensitive hashing (LSH)."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exists, size, xxhash64

from ratingloom.cluster import checkpoint
from ratingloom.kernels.arrays import flatten_values, to_lists
from ratingloom.llm.kernels.cross_polytope import CrossPolytopeHash
from ratingloom.llm.vector_blocks import (
    select_all_rows,
    to_padded_matrix,
    search_in_blocks,
    clean_vectors,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighborIndex:
    """An LSH index. ``rows`` holds every valid vector with its bucket in each hash table."""

    rows: DataFrame
    hashing: CrossPolytopeHash

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        audit_queries: int = 200,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Up to ``audit_queries`` queries, sampled by hash, are first answered by brute force to calibrate
        how many buckets per table must be probed to reach the target recall. All candidates in the
        probed buckets are then ranked by their exact score.

        Ties go to the smaller ``vec_id``, and a query never matches its own id. If the index holds
        at most ``k`` other vectors, all are returned. Queries are cleaned the same way as the input to
        :func:`build_index`; if none remain, the result is empty.
        """
        valid_queries = _usable(queries)
        audit_sample = valid_queries.orderBy(xxhash64("vec_id"), "vec_id").limit(
            audit_queries
        )
        probes = self._probes_for(checkpoint(audit_sample), k, target_recall)
        hashing = self.hashing

        def select_candidates(
            shard: pa.Table, shard_vectors: np.ndarray, query_vectors: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            buckets = flatten_values(shard["buckets"]).reshape(len(shard), -1)
            for query_index, candidates in enumerate(
                hashing.candidates(buckets, query_vectors, probes)
            ):
                # Fall back to scanning the whole shard if the probed buckets hold too few candidates.
                yield query_index, (
                    candidates if len(candidates) > k else np.arange(len(shard_vectors))
                )

        return search_in_blocks(valid_queries, self.rows, select_candidates, k)

    def _probes_for(self, audit_sample: DataFrame, k: int, target_recall: float) -> int:
        """Return the minimum number of probes that reaches the target recall at ``k`` on the sampled queries."""
        ground_truth = search_in_blocks(
            audit_sample, self.rows.drop("buckets"), select_all_rows, k
        )
        neighbors = self.rows.select("vec_id", "buckets").join(
            broadcast(ground_truth), "vec_id"
        )
        pairs = neighbors.join(
            broadcast(audit_sample.toDF("query_id", "embedding")), "query_id"
        ).toArrow()
        if not len(pairs):
            return 1
        queries = to_padded_matrix(pairs["embedding"], self.hashing.dimension)
        required_probes = self.hashing.probes_to_reach(
            queries, flatten_values(pairs["buckets"]).reshape(len(pairs), -1)
        )
        probes = int(np.quantile(required_probes, target_recall, method="higher"))
        log.info(
            "%d probes per table give a recall of %.3f against brute force.",
            probes,
            np.mean(required_probes <= probes),
        )
        return probes


def build_index(vectors: DataFrame, tables: int = 32, seed: int = 0) -> NeighborIndex:
    """Hash the ``embedding`` of every ``vec_id`` into ``tables`` hash tables. No training is required.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, shorter vectors are zero-padded, and other
    columns are ignored. Empty input produces an index that returns no results.
    """
    valid_vectors = _usable(vectors)
    hashing = CrossPolytopeHash(
        valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1, tables, seed
    )

    @arrow_udf("array<short>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        return to_lists(
            hashing.buckets(to_padded_matrix(embeddings, hashing.dimension))
        )

    return NeighborIndex(
        checkpoint(valid_vectors.withColumn("buckets", assign_buckets("embedding"))),
        hashing,
    )


def _usable(vectors: DataFrame) -> DataFrame:
    double_vectors = vectors.select("vec_id", col("embedding").cast("array<double>"))
    return clean_vectors(
        double_vectors.filter(exists("embedding", lambda value: value != 0))
    )
