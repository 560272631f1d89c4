"""Temporary tables for intermediate results that minimize disk usage and free it promptly."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import new_output_dir
from ratingloom.sources.filesystem import get_fs_and_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Compressed Parquet tables in a new, dedicated directory accessible to all executors.

    Shuffle files are deleted as soon as a table is written instead of waiting for garbage collection.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_output_dir(spark, "scratch")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._dropping_shuffles():
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def store_in_buckets(
        self, dfs: Iterable[DataFrame], bucket_col: str, num_buckets: int
    ) -> DataFrame:
        """Write one or more DataFrames sequentially to a bucketed table and return it.

        Grouping or joining on ``bucket_col`` does not shuffle the table.
        """
        table_name = f"scratch_{uuid.uuid4().hex}"
        options = {"path": f"{self._folder}/{table_name}", "compression": "zstd"}
        # Spark stores bucketing metadata only in the catalog, but the entry can be dropped once the table is resolved.
        try:
            for df in dfs:
                with self._dropping_shuffles():
                    df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
                        table_name, "parquet", "append", **options
                    )
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def close(self) -> None:
        """Delete all tables written by this instance. They cannot be read afterwards."""
        fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    @contextmanager
    def _dropping_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
