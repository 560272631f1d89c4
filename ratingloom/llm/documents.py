"""Helpers for document DataFrames that minimize shuffling of the text column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ratingloom.cluster import core_count
from ratingloom.operators.joins import is_broadcastable

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Maximum number of 64-bit slots in the Bloom filter that `prefilter_by_ids` broadcasts.
BLOOM_FILTER_SLOTS = 2**19


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def document_key(*content_columns: str) -> Column:
    """Build the ``document`` join key, which works even if ids are null or shared by different contents."""
    return struct("doc_id", xxhash64(*content_columns).alias("content_hash")).alias(
        "document"
    )


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` only if the scan has too few partitions to keep the cluster busy."""
    return (
        docs.repartition("doc_id")
        if docs.rdd.getNumPartitions() * 2 <= core_count(docs.sparkSession)
        else docs
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join each document, nested in the struct ``row``, to its row in a checkpointed table of decisions.

    Nesting avoids name collisions between the caller's columns and the operator's. The documents are
    never sorted, and are not shuffled if the measured size of the decisions allows a broadcast.
    """
    build_side = (
        broadcast(decisions)
        if is_broadcastable(decisions)
        else decisions.hint("shuffle_hash")
    )
    return docs.select(join_key, struct("*").alias("row")).join(
        build_side, "document", how
    )


def flatten_row(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct into columns. ``outputs`` replace columns of the same name or are appended."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def prefilter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of all documents whose id is in ``doc_ids``, plus a few false positives.

    Uses a fixed-size Bloom filter. Apply it before a join to keep unmatched documents out of the shuffle.
    """
    slot = pmod(xxhash64(col("doc_id").cast("long")), lit(BLOOM_FILTER_SLOTS)).alias(
        "slot"
    )
    bitmask = expr(
        "shiftleft(1L, hash(bigint(doc_id), 1)) | shiftleft(1L, hash(bigint(doc_id), 2))"
    )
    bloom_filter = doc_ids.groupBy(slot).agg(bit_or(bitmask).alias("bits"))
    probed = docs.select("doc_id", "text", slot).join(broadcast(bloom_filter), "slot")
    return probed.filter(col("bits").bitwiseAND(bitmask) == bitmask).select(
        "doc_id", "text"
    )
