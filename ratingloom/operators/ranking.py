"""Ranks, row numbers and running totals that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from ratingloom.cluster import checkpoint

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int | None, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows (all if ``None``) with a 1-based ``rank``. At most ``n`` are ranked in one task."""
    other_cols = [name for name in df.columns if name != "rank"]
    if n is None:
        return add_row_number(df, order_by, "_number").select(
            (col("_number") + 1).alias("rank"), *other_cols
        )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), *other_cols)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark limits every partition to ``n`` rows per group before the shuffle, so large groups are safe
    for ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def add_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, a 0-based row number in the given order, computed across all executors.

    Each range partition is numbered independently and then offset by the number of preceding rows.
    Numbering restarts for each value of ``restart_by``, which must have low cardinality.
    """
    sort_keys = [*restart_by, *order_by]
    # Range boundaries are sampled, so checkpoint to keep them stable before computing offsets.
    partitioned = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    range_stats = partitioned.groupBy(*restart_by, "_range").agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*restart_by).orderBy("_range")
    )
    offsets = range_stats.select(
        *restart_by, "_range", (cumulative_count - 1 - col("_last")).alias("_shift")
    )
    with_offsets = partitioned.join(broadcast(offsets), [*restart_by, "_range"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: SortOrder,
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value_col``. ``order_by`` must have no ties.

    The table is range-partitioned, so even one huge group is spread over all tasks. Each partition is summed
    independently and offset by the preceding subtotals. The ``restart_by`` columns must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable before computing offsets.
    partitioned = checkpoint(
        df.repartitionByRange(*restart_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*restart_by, "_range"]
    preceding = (
        Window.partitionBy(*restart_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        F.sum(value_col).alias("_subtotal")
    )
    # Only a partition's first group can start in an earlier partition, so each has at most one offset.
    offsets = subtotals.select(
        *range_keys, F.sum("_subtotal").over(preceding).alias("_shift")
    ).dropna(subset="_shift")

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value_col).over(running_window) + coalesce("_shift", lit(0))
    return partitioned.join(broadcast(offsets), range_keys, "left").select(
        *df.columns, total.alias(output_col)
    )
