"""Double-precision vector operations on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))
