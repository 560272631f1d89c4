"""Shared streaming helpers for output paths, checkpoint locations and query startup."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratingloom.cluster import cached, core_count, is_local

# Events can be redelivered at any time, so deduplication state is never evicted and would outgrow
# the executor heaps. RocksDB keeps the state on disk and checkpoints only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def output_table_path(location: str) -> str:
    """Return the path of a streaming job's main output table."""
    return f"{location}/table"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint under ``location``.

    If ``trigger_interval`` is set (such as ``"1 minute"``), the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    configured_writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    with _apply_stream_defaults(spark):
        return configured_writer.option(
            "checkpointLocation", f"{location}/progress"
        ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query like :func:`start`, calling ``process_batch`` with each micro-batch and its id.

    After a restart, the last batch may be replayed with the same id, so ``process_batch`` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation so the streaming state is committed even if the handler skips the batch.
            batch_df.count()
            process_batch(batch_df, batch_id)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_cached_batch),
        location,
        trigger_interval,
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a starting query copies the session configuration."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition gets its own state store, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(core_count(spark))
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
