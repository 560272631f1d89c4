"""Shuffle several small records per word of a corpus without using several times the corpus size on disk.

Records are packed into rows with a destination ``shard`` and one binary column per field, holding the values
of many records. A large shuffle is split into a few passes, only one of which is on disk at a time.
"""

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ratingloom.cluster import core_count
from ratingloom.llm.kernels.ragged import run_offsets
from ratingloom.llm.kernels.words import mix64

# Each task processes the records for at most roughly this many bytes of text.
SHARD_BYTES = 2**23
# Each pass rescans the texts, so the number of passes is capped and WAVE_BYTES of text needs only one.
MAX_WAVES = 4
WAVE_BYTES = 2**24
# Fan-in for the tree aggregation of partial sums: the approximate maximum number of peers per shard at each level.
SHARDS_PER_MERGE = 64


def shard_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a shard count that bounds the shard size and, unless the input is tiny, uses all cores."""
    cores = min(core_count(spark), 8 * text_bytes // SHARD_BYTES + 1)
    return cores * max(1, math.ceil(text_bytes / SHARD_BYTES / cores))


def pass_count(text_bytes: int, bytes_per_pass: int) -> int:
    """Return the number of shuffle passes for ``text_bytes`` of text."""
    return min(MAX_WAVES, max(1, round(text_bytes / max(bytes_per_pass, WAVE_BYTES))))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard."""
    return ((keys.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)


def merge_spans(num_shards: int) -> list[int]:
    """Return how many adjacent shards are merged after each tree aggregation level. The last span covers all."""
    spans = [SHARDS_PER_MERGE]
    while spans[-1] < num_shards:
        spans.append(spans[-1] * SHARDS_PER_MERGE)
    return spans


def assign_merge_shards(
    ids: np.ndarray, source_shard: int, span: int, num_shards: int
) -> np.ndarray:
    """Map each 64-bit id to the shard that aggregates its partial sums within the span of ``source_shard``."""
    first_shard = source_shard // span * span
    return first_shard + assign_shards(
        mix64(ids.view(np.uint64)), min(span, num_shards - first_shard)
    )


def packed_schema(field_names: Iterable[str]) -> str:
    """Return the DDL schema for packed rows with the given fields."""
    return ", ".join(["shard int", *(f"`{name}` binary" for name in field_names)])


def pack_by_shard(
    shard_ids: np.ndarray, fields: Mapping[str, np.ndarray], dtypes: Mapping[str, type]
) -> pa.RecordBatch:
    """Pack records into one row per shard, preserving order. Columns in ``dtypes`` but not ``fields`` are null."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    bounds = run_offsets(shard_ids[order])
    columns = {"shard": shard_ids[order[bounds[:-1]]].astype(np.int32)}
    columns |= dict.fromkeys(dtypes, pa.nulls(len(bounds) - 1, pa.binary()))
    for name, values in fields.items():
        ordered = values.astype(dtypes[name], copy=False)[order]
        offsets = pa.array(bounds * ordered.itemsize, pa.int32()).buffers()[1]
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ordered)]
        )
    return pa.record_batch(columns)


def unpack_records(
    packed_rows: pa.Table | pa.RecordBatch, dtypes: Mapping[str, type]
) -> dict[str, np.ndarray]:
    """Unpack each field in ``dtypes`` into one array, concatenated across all rows."""
    return {
        name: np.frombuffer(b"".join(packed_rows[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }
