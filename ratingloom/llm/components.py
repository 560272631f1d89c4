"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from ratingloom.cluster import checkpoint
from ratingloom.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Roots themselves have no row. Edges point to their smaller endpoint, and repeated path compression and
    merging turn each component into a star, in a number of iterations roughly logarithmic in its diameter.
    """
    id_columns = edges.columns
    links = edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    while True:
        links = checkpoint(links.filter(col("node") != col("root")).distinct())
        unconverged = checkpoint(_find_unconverged_nodes(links))
        if not unconverged.count():
            return links
        links = _merge_roots(_compress_paths(links, unconverged))


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes with an outgoing edge and a degree above 1, which cannot occur in a star."""
    endpoints = links.unionByName(
        links.select(col("root").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("onward"), count("*").alias("degree")
    )
    return nodes.filter(col("onward").isNotNull() & (col("degree") > 1))


def _compress_paths(links: DataFrame, unconverged: DataFrame) -> DataFrame:
    with_next_hop = lookup_join(
        links, unconverged.withColumnRenamed("node", "root"), "root", row_count="degree"
    )
    return with_next_hop.select("node", coalesce("onward", "root").alias("root"))


def _merge_roots(links: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the smallest of those roots."""
    with_min_root = links.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    return with_min_root.select(
        explode(array("node", "root")).alias("node"), col("lowest").alias("root")
    )
