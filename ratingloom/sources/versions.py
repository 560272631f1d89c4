"""Atomic writes using versioned output directories.

Overwriting a directory in place deletes the old data before the new data is complete, and cannot keep
multiple tables consistent. Instead, each write goes to a new subdirectory and is committed by creating
an empty marker file. If a job fails before committing, the previous version remains current.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratingloom.sources.filesystem import list_directory, write_text


@dataclass(frozen=True)
class Version:
    """A committed version directory. Paths sort in version order."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A versioned directory that supports a single writer at a time.

    An instance sees the versions that existed when it was created and those it publishes itself.
    Older versions are retained, so concurrent readers are unaffected. Unless ``prefix`` ends in ``=``,
    Spark does not discover versions as partitions, so a direct read of the root cannot combine them.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "version-"):
        self._spark, self._prefix = spark, prefix
        self._root = str(root).rstrip("/")
        self._markers = f"{self._root}/_published"
        self.history = [
            self._version(name) for name in list_directory(spark, self._markers)
        ]

    @property
    def latest(self) -> Version | None:
        """The current version, or ``None`` if nothing has been published."""
        return self.history[-1] if self.history else None

    def has_label(self, label: str) -> bool:
        """Return whether a version was published with this label."""
        return any(version.label == label for version in self.history)

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new output path and commit it as the current version if the block exits without error."""
        number = self.latest.number + 1 if self.latest else 0
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}-{label}"
        version = self._version(name)
        yield version.path
        write_text(self._spark, f"{self._markers}/{name}", "")
        self.history.append(version)

    def _version(self, name: str) -> Version:
        number, _, label = name.split("-", 2)
        return Version(int(number), label, f"{self._root}/{self._prefix}{name}")


def resolve_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the current version, or ``location`` itself if it has no published versions."""
    latest = VersionedFolder(spark, location).latest
    return latest.path if latest else location


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not already exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Atomically replace the table at ``location`` and return a DataFrame backed by the new version."""
    with VersionedFolder(df.sparkSession, location).publish() as version_dir:
        return write_table(df, version_dir)


def read_published_table(
    spark: SparkSession, location: str, name: str = ""
) -> DataFrame:
    """Read the current table at ``location``. Use ``name`` to select one of several tables published together."""
    return spark.read.parquet(f"{resolve_current_path(spark, location)}/{name}")
