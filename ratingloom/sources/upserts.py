"""Merge-on-read upserts on plain Parquet, with cost that scales with batch size rather than table size.

Base rows are hash-bucketed by key, and a batch reads only the buckets containing its keys. It writes
only the changed rows, as a delta version that is merged with the base at read time. Deltas are
periodically compacted into the base, rewriting only the affected buckets.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from ratingloom.cluster import checkpoint, new_output_dir, shuffle_partition_count
from ratingloom.operators.joins import broadcast_if_small, is_broadcastable
from ratingloom.operators.totals import MergeableAggregates
from ratingloom.sources.filesystem import exists, list_directory, read_text, write_text
from ratingloom.sources.versions import Version, VersionedFolder

CHANGES_PER_MERGE = 32

_BASE = "settled"
_DELTA = "change"


class UpsertTable:
    """A persistent table with one row per key. Key comparisons are null-safe."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._folder = VersionedFolder(spark, root)
        if not self._folder.history:
            raise FileNotFoundError(f"There is no table at {root}.")
        definition = json.loads(
            read_text(spark, f"{self._folder.history[0].path}/table.json")
        )
        self.keys: list[str] = definition["keys"]
        self.schema = StructType.fromJson(definition["schema"])
        bucket_cols = (
            col(name).cast(self.schema[name].dataType)
            for name in definition["bucket_by"]
        )
        self._bucket = pmod(xxhash64(*bucket_cols), lit(definition["buckets"])).alias(
            "bucket"
        )

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ) -> UpsertTable:
        """Open the table at ``root``, creating an empty one if it does not exist.

        ``bucket_by`` is a subset of ``keys`` and defaults to all of them. Prefer columns with low cardinality
        within a batch, such as a date. ``buckets`` defaults to the number of shuffle partitions.
        """
        folder = VersionedFolder(spark, root)
        if not folder.history:
            bucket_spec = {
                "bucket_by": list(bucket_by or keys),
                "buckets": buckets or shuffle_partition_count(spark),
            }
            definition = {
                "keys": list(keys),
                "schema": schema.jsonValue(),
                **bucket_spec,
            }
            with folder.publish("definition") as path:
                write_text(spark, f"{path}/table.json", json.dumps(definition))
        return cls(spark, root)

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written to the table yet."""
        return len(self._folder.history) == 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether an upsert with this ``batch_id`` has been committed."""
        return self._folder.has_label(f"{_DELTA}{batch_id}")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._with_changes(self._bucket_folders().values())

    def rows_for(self, batch_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the current rows whose key occurs in ``batch_df``.

        Small key sets are broadcast to avoid shuffling the buckets. ``on`` may specify a subset of the
        key columns to join on, as long as it includes the bucketing columns.
        """
        if self.is_new:
            return self._scan([])
        keys_df = checkpoint(batch_df.select(*(on or self.keys)).distinct())
        bucket_paths = self._bucket_folders()
        matching_paths = (
            [
                bucket_paths[name]
                for name in self._buckets_of(keys_df)
                if name in bucket_paths
            ]
            if bucket_paths
            else []
        )
        stored_df = self._scan_with_file(
            [*matching_paths, *self._change_folders()]
        ).alias("stored")
        return self._newest(
            stored_df.join(
                broadcast_if_small(keys_df).alias("given"),
                self._same_key(on),
                "left_semi",
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``."""
        self._settle(df, untouched={})

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        event_ids: DataFrame | None = None,
    ) -> None:
        """Atomically insert the rows of ``df``, replacing existing rows with the same key.

        ``batch_id`` and ``event_ids`` are committed together with the rows so that jobs with
        non-idempotent updates can detect a replay; see :meth:`has_batch` and
        :meth:`applied_event_ids`.
        """
        with self._folder.publish(
            _DELTA if batch_id is None else f"{_DELTA}{batch_id}"
        ) as path:
            df.select(*self.schema.names).write.parquet(f"{path}/rows")
            if event_ids is not None:
                event_ids.write.parquet(f"{path}/events")
        if len(self._changes()) >= CHANGES_PER_MERGE:
            bucket_paths = self._bucket_folders()
            affected_buckets = self._buckets_of(self._scan(self._change_folders()))
            merged_df = self._with_changes(
                [
                    bucket_paths.pop(name)
                    for name in affected_buckets
                    if name in bucket_paths
                ]
            )
            self._settle(merged_df, untouched=bucket_paths)

    def accumulate(
        self,
        totals: MergeableAggregates,
        df: DataFrame,
        batch_id: int | None = None,
        event_ids: DataFrame | None = None,
    ) -> None:
        """Aggregate ``df`` by key and merge it into the stored totals, unless ``batch_id`` is already committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        partial_aggs = self.rows_for(df).unionByName(totals.of(df, *self.keys))
        self.upsert(totals.merged(partial_aggs, *self.keys), batch_id, event_ids)

    def applied_event_ids(self) -> DataFrame:
        """Return the ``event_id`` values recorded by all committed upserts."""
        base_versions = [
            version for version in self._folder.history if version.label == _BASE
        ]
        return self._scan_events(
            self._event_folders([*base_versions, *self._changes()])
        )

    def _settle(self, df: DataFrame, untouched: dict[str, str]) -> None:
        """Publish a base version that rewrites the buckets in ``df`` and carries over the pending deltas' event ids."""
        event_paths = self._event_folders(self._changes())
        with self._folder.publish(_BASE) as path:
            bucketed_df = df.select(*self.schema.names, self._bucket).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(f"{path}/rows", partitionBy="bucket")
            if event_paths:
                self._scan_events(event_paths).orderBy("event_id").write.parquet(
                    f"{path}/events"
                )
            written_buckets = (
                name
                for name in list_directory(self._spark, f"{path}/rows")
                if name.startswith("bucket=")
            )
            bucket_paths = untouched | {
                name: f"{path}/rows/{name}" for name in written_buckets
            }
            manifest = {
                name: bucket_path.removeprefix(self._root)
                for name, bucket_path in bucket_paths.items()
            }
            write_text(self._spark, f"{path}/buckets.json", json.dumps(manifest))

    def _changes(self) -> list[Version]:
        """Return the delta versions that have not been compacted yet."""
        return self._folder.history[self._last_settled().number + 1 :]

    def _last_settled(self) -> Version:
        """Return the latest base version, or the table definition version if there is none."""
        return next(
            version
            for version in reversed(self._folder.history)
            if not version.label.startswith(_DELTA)
        )

    def _bucket_folders(self) -> dict[str, str]:
        version = self._last_settled()
        manifest = (
            json.loads(read_text(self._spark, f"{version.path}/buckets.json"))
            if version.label == _BASE
            else {}
        )
        return {
            name: self._root + relative_path for name, relative_path in manifest.items()
        }

    def _change_folders(self) -> list[str]:
        return [f"{version.path}/rows" for version in self._changes()]

    def _event_folders(self, versions: Iterable[Version]) -> list[str]:
        return [
            path
            for version in versions
            if exists(self._spark, path := f"{version.path}/events")
        ]

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [
            f"bucket={row.bucket}"
            for row in df.select(self._bucket).distinct().collect()
        ]

    def _with_changes(self, bucket_paths: Iterable[str]) -> DataFrame:
        base_df = self._scan(bucket_paths)
        delta_paths = self._change_folders()
        if not delta_paths:
            return base_df
        unchanged_df = base_df.alias("stored").join(
            self._scan(delta_paths).alias("given"), self._same_key(), "left_anti"
        )
        return unchanged_df.unionByName(self._newest(self._scan_with_file(delta_paths)))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(*paths)

    def _scan_events(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema("event_id bigint").parquet(*paths)

    def _scan_with_file(self, paths: Iterable[str]) -> DataFrame:
        return self._scan(paths).withColumn("_file", col("_metadata.file_path"))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_file"))
        return (
            df.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age", "_file")
        )

    def _same_key(self, on: Sequence[str] = ()) -> list[Column]:
        return [
            col(f"stored.{key}").eqNullSafe(col(f"given.{key}"))
            for key in on or self.keys
        ]


class StaticLookupTable:
    """A stored or checkpointed table with one row per ``key``, used for repeated lookups across batches.

    Its size is checked once. If it is too large to broadcast, it is bucketed on first use.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows, self._key = df, key

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in ``batch_df``, ready for a lookup join."""
        return (
            self._rows
            if is_broadcastable(self._rows)
            else checkpoint(self._bucketed.rows_for(batch_df))
        )

    @cached_property
    def _bucketed(self) -> UpsertTable:
        spark = self._rows.sparkSession
        table = UpsertTable.open_or_create(
            spark, new_output_dir(spark, "static"), self._rows.schema, [self._key]
        )
        table.replace(self._rows)
        return table
