"""Lossless saving and loading of tables in any Spark file format."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV: quotes are escaped by doubling and whitespace is preserved. Null is written as an
# empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_table(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite"
) -> None:
    """Write ``df`` to ``path``. ``mode`` is ``overwrite``, ``append``, ``ignore`` or ``error``."""
    df.write.save(
        path,
        format=file_format,
        mode=mode,
        **(_CSV_OPTIONS if file_format == "csv" else {})
    )


def load_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table written by :func:`save_table`.

    Pass ``schema`` for CSV and JSON: schema inference requires an extra pass and parses keys like
    ``007`` as numbers.
    """
    options = {}
    if file_format == "csv":
        # The reader also parses any text equal to ``nullValue`` as null, so use a sentinel that never occurs.
        options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.load(path, format=file_format, schema=schema, **options)
