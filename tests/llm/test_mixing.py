"""Tests for source mixing against targets computed by hand or by iterative redistribution."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm import queries
from ratingloom.llm.mixing import cyclic_weights, mix_sources
from ratingloom.operators.ranking import add_running_total
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows

SCHEMA = "doc_id long, source string, text string"


def make_weights_table(spark, weights: dict):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_query_meets_each_target_within_one_document(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "source", "text")
    word_counts = {doc_id: len(text.encode().split()) for doc_id, _, text in docs}
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted({source for _, source, _ in docs}))
    }
    actual = queries.source_mix(spark, sample_dir).collect()

    assert sorted((row.doc_id, row.size) for row in actual) == sorted(
        word_counts.items()
    )
    assert (
        0
        <= sum(word_counts.values()) - sum(row.taken for row in actual)
        < max(word_counts.values())
    )
    for source, weight in weights.items():
        source_rows = [row for row in actual if row.source == source]
        target = sum(word_counts.values()) * weight / sum(weights.values())
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_redistributes_small_source_shortfall_and_keeps_prefixes_proportional(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = ["a"] * 700 + ["b"] * 110 + ["c"] * 10 + [None] * 180
    docs_df = create_small_dataframe(
        spark,
        ((doc_id, source, "two words") for doc_id, source in enumerate(sources)),
        SCHEMA,
    )
    # Initially only c exceeds its cap; redistributing its excess pushes b over its cap too.
    targets = {"a": 640, "b": 660, "c": 60, None: 640}
    mix = mix_sources(docs_df, cyclic_weights(docs_df, [1, 2, 3]))

    report = mix.report().collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    stream_rows = mix.stream.orderBy("words_so_far").collect()
    assert [row.words_so_far for row in stream_rows] == list(range(2, 2001, 2))
    for length in (100, 500, 1000):
        source_counts = Counter(row.source for row in stream_rows[:length])
        assert source_counts == pytest.approx(
            {source: target * length / 2000 for source, target in targets.items()},
            abs=1.5,
        )

    assert_same_rows(
        mix_sources(docs_df.repartition(7), cyclic_weights(docs_df, [1, 2, 3]))
        .report()
        .collect(),
        report,
    )
    reseeded_report = (
        mix_sources(docs_df, cyclic_weights(docs_df, [1, 2, 3]), seed=1)
        .report()
        .collect()
    )
    assert {row.doc_id for row in reseeded_report if row.taken} != {
        row.doc_id for row in report if row.taken
    }


def test_empty_table(spark):
    docs_df = create_small_dataframe(spark, [], SCHEMA)
    mix = mix_sources(docs_df, cyclic_weights(docs_df, [1]))
    assert mix.report().collect() == mix.apply(docs_df).collect() == []


def test_running_totals_span_range_partitions_and_reset_per_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "z"]), position, rng.randrange(9))
        for position in range(500)
    ]
    df = create_small_dataframe(spark, rows, "name string, place long, amount long")
    actual = (
        add_running_total(df, "amount", ["place"], "total", restart_by=["name"])
        .orderBy("place")
        .collect()
    )
    for group_key in ("hot", "a", "z"):
        expected = accumulate(
            amount for row_key, _, amount in rows if row_key == group_key
        )
        assert [row.total for row in actual if row.name == group_key] == list(expected)
