"""Append-only Parquet table with atomic batch commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingloom.sources.versions import Version, VersionedFolder

FOLDERS_PER_MERGE = 32

_BATCH = "batch"
_MERGED = "merged"


class AppendOnlyTable:
    """A table that commits each batch as a separate version.

    Unlike with Spark's append mode, a partially written batch is never visible, and its orphaned files
    cannot be committed with the next batch. Streaming micro-batches are compacted in tiers, so
    readers open only a logarithmic number of directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema)
        # Versions need partition-style names to be scanned together, so nest them to hide them from direct reads.
        self._root = f"{root}/batches"
        self._folder = VersionedFolder(spark, self._root, prefix="version=")

    @property
    def is_new(self) -> bool:
        """Whether no batch has been committed yet."""
        return self._folder.latest is None

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless ``batch_id`` is already committed. Missing columns are read as null.

        Only batches with an id, such as streaming micro-batches, trigger compaction.
        """
        if batch_id is None:
            self._publish(df, _BATCH)
        elif not self._folder.has_label(f"{_BATCH}{batch_id}"):
            self._publish(df, f"{_BATCH}{batch_id}")
            self._merge_full_tiers()

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(
            [version for tier in self._tiers().values() for version in tier]
        )

    def _merge_full_tiers(self) -> None:
        level = 0
        while len(tier := self._tiers().get(level, [])) >= FOLDERS_PER_MERGE:
            level += 1
            self._publish(self._scan(tier).hint("rebalance"), f"{_MERGED}{level}")

    def _tiers(self) -> dict[int, list[Version]]:
        """Group the active versions by compaction level. A compacted version supersedes the entire tier below it."""
        tiers: dict[int, list[Version]] = {}
        for version in self._folder.history:
            level = (
                int(version.label.removeprefix(_MERGED))
                if version.label.startswith(_MERGED)
                else 0
            )
            tiers.setdefault(level, []).append(version)
            tiers.pop(level - 1, None)
        return tiers

    def _publish(self, df: DataFrame, label: str) -> None:
        df = df.select(*(name for name in self._schema.names if name in df.columns))
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        with self._folder.publish(label) as path:
            df.write.parquet(path, partitionBy=self._partition_by)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if versions:
            reader = reader.option("basePath", self._root)
        return reader.parquet(*(version.path for version in versions)).select(
            *self._schema.names
        )
