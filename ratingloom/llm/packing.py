"""Pack tokenized documents into training sequences with balanced compute cost.

With attention confined to each document, a piece of n tokens costs a linear plus a quadratic term, so
equally full sequences can take very different times to train on. Documents are therefore processed in
descending order of cost, and each is assigned to the lowest-cost sequence with enough free space.
"""

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from ratingloom.llm.kernels.ragged import lengths_to_offsets, text_slices
from ratingloom.llm.kernels.token_ids import TokenEncoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_cost double"
)
SEQUENCES_PER_PARTITION = 2**32


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    ``separator_id`` is appended to every document. ``attention_cost`` is the cost of one pair of tokens
    relative to that of one token; the default suits a transformer with hidden size 768. A gap shorter than
    ``shortest_cut`` is left as padding rather than filled with a fragment. Documents are balanced
    in pools of about ``pool_tokens`` tokens, which bounds memory use per task.
    """

    capacity: int = 1024
    separator_id: int = 0
    attention_cost: float = 1 / (6 * 768)
    shortest_cut: int = 8
    pool_tokens: int = 2**21

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the cost of training on a piece of the given length."""
        return length + self.attention_cost * length * length


class Placement(NamedTuple):
    """The assignment of one document piece to a position in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack every ``text``, returning one row per piece. Each token is in exactly one piece.

    A piece holds ``length`` ids from position ``start`` of its document's ``doc_tokens``, as
    little-endian 32-bit ``token_ids``, and is placed at ``offset`` in the sequence ``sequence_id``.
    Partitions are packed independently, so there is no shuffle and a failed task affects no other.
    Sequence ids are unique but not consecutive. The tokenizer file is read on the driver and sent to the tasks.

    A null or empty text produces only the separator, and a long text is split across sequences as needed.
    Every row is a separate document, even if it is a duplicate or its ``doc_id`` is null. Documents of equal
    length are placed in input order. Other columns are ignored; empty input produces no pieces.
    """
    encoder = TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for partition_id, doc_ids, token_ids in _iter_token_pools(
            batches, encoder, settings
        ):
            placements = sorted(
                assign_by_cost([len(tokens) for tokens in token_ids], settings)
            )
            yield _build_piece_batch(
                doc_ids,
                token_ids,
                placements,
                partition_id * SEQUENCES_PER_PARTITION + num_sequences,
                settings,
            )
            num_sequences += 1 + max(placement.sequence for placement in placements)

    rows = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("partition")
    )
    return rows.mapInArrow(pack_partition, PIECE_SCHEMA)


def assign_by_cost(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[Placement]:
    """Greedily assign documents, highest cost first, to the lowest-cost sequence with enough free space.

    Starts with the minimum number of sequences that could hold all tokens. A document that fits nowhere
    is split: it fills the largest gap, and the remainder is requeued.
    """
    capacity = settings.capacity
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    num_sequences = math.ceil(sum(lengths) / capacity)
    # Lengths are non-increasing, so a sequence that fits one document also fits any later one.
    ineligible_heap = [(-capacity, 0.0, sequence) for sequence in range(num_sequences)]
    eligible_heap: list[tuple[float, int, int]] = []
    while pending:
        negative_length, document, start = heapq.heappop(pending)
        length = -negative_length
        if not eligible_heap and -ineligible_heap[0][0] < min(
            length, settings.shortest_cut, capacity
        ):
            heapq.heappush(ineligible_heap, (-capacity, 0.0, num_sequences))
            num_sequences += 1
        while ineligible_heap and (
            -ineligible_heap[0][0] >= length or not eligible_heap
        ):
            negative_free_space, cost, sequence = heapq.heappop(ineligible_heap)
            heapq.heappush(eligible_heap, (cost, sequence, -negative_free_space))

        cost, sequence, free_space = heapq.heappop(eligible_heap)
        piece_length = min(length, free_space)
        yield Placement(document, start, piece_length, sequence, capacity - free_space)
        heapq.heappush(
            ineligible_heap,
            (piece_length - free_space, cost + settings.cost(piece_length), sequence),
        )
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, document, start + piece_length)
            )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, settings: PackingSettings
) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Yield the partition id, document ids and token ids of each pool."""
    separator = np.array([settings.separator_id], dtype=np.uint32)
    doc_ids, token_ids, num_tokens = [], [], 0
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        partition_id = rows["partition"][0].as_py()
        for doc_id, tokens in zip(
            rows["doc_id"].to_pylist(), encoder.encode(rows["text"])
        ):
            doc_ids.append(doc_id)
            token_ids.append(np.concatenate([tokens, separator]))
            num_tokens += len(tokens) + 1
            if num_tokens >= settings.pool_tokens:
                yield partition_id, doc_ids, token_ids
                doc_ids, token_ids, num_tokens = [], [], 0
    if token_ids:
        yield partition_id, doc_ids, token_ids


def _build_piece_batch(
    doc_ids: list[int | None],
    token_ids: list[np.ndarray],
    placements: list[Placement],
    first_sequence_id: int,
    settings: PackingSettings,
) -> pa.RecordBatch:
    """Build one pool's rows, ordered by sequence and offset. ``placements`` must be sorted by document and start."""
    document, start, length, sequence, offset = np.array(placements, dtype=np.int64).T
    buffers = [
        (4 * lengths_to_offsets(length)).astype(np.int32),
        np.concatenate(token_ids).astype("<u4", copy=False),
    ]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(document),
        "start": start,
        "length": length,
        "token_ids": pa.Array.from_buffers(
            pa.binary(), len(length), [None, *map(pa.py_buffer, buffers)]
        ),
        "doc_tokens": np.array([len(tokens) for tokens in token_ids])[document],
        "sequence_id": first_sequence_id + sequence,
        "offset": offset,
        "sequence_cost": np.bincount(sequence, settings.cost(length))[sequence],
    }
    return pa.record_batch(columns).take(np.lexsort((offset, sequence)))
