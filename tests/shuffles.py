"""Test helpers for measuring shuffle size on disk."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession


def track_shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the total bytes of shuffle files written after this call and still on disk."""
    baseline = _sizes(spark)
    return lambda: sum(
        size for path, size in _sizes(spark).items() if path not in baseline
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total bytes of shuffle files it writes, including those it cleans up."""
    baseline = _sizes(spark)
    recorded_sizes = {}
    original_cleanup = RDD.cleanShuffleDependencies

    def record_and_clean_up(rdd: RDD, blocking: bool = False) -> None:
        recorded_sizes.update(_sizes(spark))
        original_cleanup(rdd, blocking)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RDD, "cleanShuffleDependencies", record_and_clean_up)
        action()
    return sum(
        size
        for path, size in (recorded_sizes | _sizes(spark)).items()
        if path not in baseline
    )


def _sizes(spark: SparkSession) -> dict[Path, int]:
    file_sizes = {}
    for path in Path(spark.conf.get("spark.local.dir")).glob(
        "blockmgr-*/*/shuffle_*.data"
    ):
        with suppress(FileNotFoundError):
            file_sizes[path] = path.stat().st_size
    return file_sizes
