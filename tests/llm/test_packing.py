"""Tests for sequence packing: exact token round trips, and assignment against a simple reference model."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm import queries
from ratingloom.llm.kernels.token_ids import SAFE_LENGTH, TokenEncoder
from ratingloom.llm.packing import (
    PackingSettings,
    assign_by_cost,
    pack_documents,
    tokenizer_file,
)
from tests.llm.corpus import (
    make_documents,
    get_query_plan,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokenizer_file(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> TokenEncoder:
    return TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and non-empty."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_query_packs_every_token_once_with_little_padding(spark, small_dir, ids_of):
    ids_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    chunks = queries.packed_sequences(spark, small_dir).collect()

    packed_counts = Counter()
    for chunk in sorted(chunks):
        token_ids = np.array(ids_by_doc[chunk.doc_id], dtype="<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_rows_across_pools_and_partitions(spark, tokenizer_path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "said twice"),
        (3, "said twice"),
        (4, "long ü text\n" * 20_000),
    ]
    rows += [(doc_id, "equally long") for doc_id in range(5, 60)]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(3)
    config = PackingSettings(capacity=16, separator_id=50256, pool_tokens=40)
    chunks = pack_documents(docs_df, tokenizer_path, config).coalesce(1).collect()

    actual = Counter(
        (chunk.doc_id, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 50256])
    )
    assert max(sequence_lengths(chunks)) == 16


def test_empty_table_and_no_shuffle(spark, tokenizer_path, capsys):
    assert pack_documents(make_documents(spark, []), tokenizer_path).collect() == []
    assert "Exchange" not in get_query_plan(
        pack_documents(make_documents(spark, ["text"]), tokenizer_path), capsys
    )


@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32), st.integers(1, 9))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(
    lengths, capacity, min_split_length
):
    config = PackingSettings(
        capacity=capacity, attention_cost=0.25, shortest_cut=min_split_length
    )
    remaining = list(lengths)
    used = Counter()
    costs = defaultdict(float)
    costs.update(dict.fromkeys(range(math.ceil(sum(lengths) / capacity)), 0.0))
    for document, start, length, sequence, offset in assign_by_cost(lengths, config):
        assert (
            remaining[document] == max(remaining) == lengths[document] - start
            and offset == used[sequence]
        )
        candidate_costs = [
            cost
            for candidate, cost in costs.items()
            if capacity - used[candidate] >= remaining[document]
        ]
        if candidate_costs:
            assert (length, costs[sequence]) == (
                remaining[document],
                min(candidate_costs),
            )
        else:
            assert (
                length
                == min(remaining[document], capacity - offset)
                >= min(remaining[document], min_split_length, capacity)
            )
        remaining[document] -= length
        used[sequence] += length
        costs[sequence] += config.cost(length)
    assert not any(remaining) and all(size <= capacity for size in used.values())


def test_balances_costs_better_than_sequential_packing():
    config = PackingSettings(attention_cost=0.01)
    rng = random.Random(0)
    lengths = [min(1 + int(rng.expovariate(1 / 100)), 600) for _ in range(2000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for placement in assign_by_cost(lengths, config):
        balanced_costs[placement.sequence] += config.cost(placement.length)
    for length, end in zip(lengths, np.cumsum(lengths)):
        sequential_costs[end // config.capacity] += config.cost(length)
    assert max(balanced_costs.values()) < 0.7 * max(sequential_costs.values())


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    "\u0085",
    "\x1c",
    "'s",
    "'LL",
    "word",
    "12",
    "é",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, text):
    (actual,) = encoder.encode(pa.array([text]))
    assert actual.tolist() == ids_of(text)


@pytest.mark.parametrize("length", [SAFE_LENGTH - 1, SAFE_LENGTH + 1])
def test_encodes_long_whitespace_run(encoder, ids_of, length):
    (actual,) = encoder.encode(pa.array([" " * length + "x"]))
    assert actual.tolist() == ids_of(" " * length + "x")


def test_encoder_respects_custom_tokenizer_normalizer(tokenizer_path):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_path).read_bytes())
        | {"normalizer": {"type": "Lowercase"}}
    )
    mixed_case_ids, lowercase_ids = TokenEncoder(tokenizer_json).encode(
        pa.array(["HELLO World", "hello world"])
    )
    assert mixed_case_ids.tolist() == lowercase_ids.tolist()
