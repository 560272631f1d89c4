"""Exact top-k search by integer inner product, using one impact-ordered index per shard."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when

from ratingloom.llm.kernels.impact_index import ImpactIndex
from ratingloom.llm.vector_blocks import search_in_blocks, clean_vectors


def quantize_embedding(embedding: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is null, non-finite or overflows 64 bits."""

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize)


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``. A query stops reading postings only once
    score bounds establish which rows can still be in its top-k, and those are then rescored exactly.

    Ties are broken by ascending ``vec_id``, and a query never matches its own id. Rows with a null id,
    vector or component are dropped, and rows are deduplicated by id. Shorter and empty vectors are
    zero-padded. Other columns are ignored, and an empty input gives an empty result. If the norms are
    so large that a score might overflow 64 bits, an error is raised instead of wrapping around.
    """

    def find_candidates(
        shard: pa.Table, corpus: np.ndarray, query_matrix: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if (
            np.linalg.norm(corpus, axis=1).max()
            * np.linalg.norm(query_matrix, axis=1).max()
            >= 2.0**62
        ):
            raise OverflowError("Inner products of these vectors do not fit 64 bits.")
        # Fetch k + 1, since the query's own row may be among the top matches.
        return ImpactIndex(corpus).possible_members(query_matrix, k + 1)

    def prepare_vectors(df: DataFrame) -> DataFrame:
        return clean_vectors(df.select("vec_id", col("embedding").cast("array<long>")))

    return search_in_blocks(
        prepare_vectors(queries), prepare_vectors(vectors), find_candidates, k
    )
