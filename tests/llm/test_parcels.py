"""Tests for tree aggregation of partial sums across shards."""

import numpy as np
import pytest

from ratingloom.llm.parcels import SHARDS_PER_MERGE, merge_spans, assign_merge_shards


@pytest.mark.parametrize("shards", [1, 7, 64, 65, 1000, 5000])
def test_partial_sums_merge_to_one_shard_per_id_with_bounded_message_count(shards):
    ids = np.arange(-150, 150)
    ids_by_shard = dict.fromkeys(range(shards), set(ids.tolist()))
    for span in merge_spans(shards):
        received_by_shard, num_messages = {}, 0
        for sender, held_ids in ids_by_shard.items():
            targets = assign_merge_shards(
                np.array(list(held_ids)), sender, span, shards
            ).tolist()
            num_messages += len(set(targets))
            for target, value in zip(targets, held_ids):
                received_by_shard.setdefault(target, set()).add(value)
        assert num_messages <= (SHARDS_PER_MERGE + 2) * shards and set(
            received_by_shard
        ) <= set(range(shards))
        ids_by_shard = received_by_shard
    assert (
        sorted(value for held_ids in ids_by_shard.values() for value in held_ids)
        == ids.tolist()
    )
    assert max(map(len, ids_by_shard.values())) < 2 * len(ids) / shards + 10
