"""Id dictionaries that map user and product keys to numeric ids.

Both dictionaries share one table with the columns ``side``, ``source_key`` and ``id``, so they
can be built with a single scan and a single sort.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
)

from ratingloom.operators.joins import lookup_join_all
from ratingloom.operators.ranking import add_row_number


@dataclass(frozen=True)
class Side:
    """One side of the rating matrix (user or item): its name, key column and id column."""

    name: str
    key: str
    id: str

    def of(self, df: DataFrame) -> DataFrame:
        """Filter a combined user/item table to this side and apply the side's key and id column names."""
        side_rows = df.filter(col("side") == self.name).drop("side")
        return side_rows.withColumnsRenamed({"source_key": self.key, "id": self.id})

    def labelled(self, df: DataFrame) -> DataFrame:
        """Convert this side's table to the combined user/item schema. Inverse of :meth:`of`."""
        renamed = df.withColumnsRenamed({self.key: "source_key", self.id: "id"})
        return renamed.select(lit(self.name).alias("side"), "*")


USER = Side("user", "reviewer_id", "user_id")
ITEM = Side("item", "asin", "item_id")
SIDES = (USER, ITEM)
SIDE_KEY = ["side", "source_key"]
PAIR = [USER.key, ITEM.key]


def by_side(reviews: DataFrame, *columns: str) -> DataFrame:
    """Explode each review into two rows, one keyed by user and one by product."""
    keys = [
        struct(lit(side.name).alias("side"), col(side.key).alias("source_key"))
        for side in SIDES
    ]
    return reviews.select(inline(array(*keys)), *columns)


def count_keys(reviews: DataFrame) -> DataFrame:
    """Compute ``row_count`` for every user and product key."""
    return by_side(reviews).groupBy(*SIDE_KEY).agg(count("*").alias("row_count"))


def assign_ids(counts: DataFrame) -> DataFrame:
    """Add a zero-based ``id`` per side, ordered by descending ``row_count`` and then by key."""
    return add_row_number(
        counts, [desc("row_count"), "source_key"], "id", restart_by=["side"]
    )


def build_dictionaries(reviews: DataFrame) -> DataFrame:
    """Build the user and item dictionaries from reviews, including each key's ``row_count``."""
    return assign_ids(count_keys(reviews)).select(*SIDE_KEY, "id", "row_count")


def extend_dictionaries(existing: DataFrame, reviews: DataFrame) -> DataFrame:
    """Preserve ``existing`` ids and assign higher ids to new keys in ``reviews``, flagged with ``is_new``."""
    existing = existing.select(*SIDE_KEY, "id")
    next_ids = existing.groupBy("side").agg((F.max("id") + 1).alias("first_free"))
    new_keys = assign_ids(count_keys(reviews).join(existing, SIDE_KEY, "left_anti"))
    new_entries = new_keys.join(broadcast(next_ids), "side", "left").select(
        *SIDE_KEY, (col("id") + coalesce("first_free", lit(0))).alias("id")
    )
    return existing.withColumn("is_new", lit(False)).unionByName(
        new_entries.withColumn("is_new", lit(True))
    )


def add_ids(reviews: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``item_id``, dropping reviews with a key missing from the dictionaries."""
    lookups = [
        (side.of(dictionaries).select(side.key, side.id), side.key) for side in SIDES
    ]
    return lookup_join_all(reviews, lookups, "inner")
