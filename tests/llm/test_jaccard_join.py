"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm import queries, queries_sql
from ratingloom.llm.components import connected_components
from ratingloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_classes,
)
from ratingloom.llm.kernels.chosen_paths import extend_paths, recall
from ratingloom.llm.kernels.shingles import jaccard_matrix, shingle_sets
from ratingloom.llm.neighborhoods import ExactCheck
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)


def shingles(text: str) -> set:
    tokens = text.lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    }


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label != max_label
            else labels
        )
    return labels


def brute_force_clusters(texts: list[str], threshold: float) -> list[tuple]:
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(sets)).tolist()
    duplicate_counts = [sets.count(shingle_set) - 1 for shingle_set in sets]
    return list(
        zip(
            range(len(sets)),
            label_connected_components(len(sets), edges),
            degrees,
            duplicate_counts,
        )
    )


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(original)), num_edits)
    return [
        words(rng, 1)[0] if index in edit_indices else word
        for index, word in enumerate(original)
    ]


def make_skewed_corpus() -> list[str]:
    """Build a corpus in which a third of the texts are near-duplicates of one original.

    It also contains many exact duplicates, a chain of incremental edits, and texts that share a passage.
    """
    rng = random.Random(3)
    original = words(rng, 120)
    passage = words(rng, 50)
    chain = [words(rng, 80)]
    while len(chain) < 30:
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [
            replace_random_words(rng, original, rng.choice([1, 1, 2, 4]))
            for _ in range(100)
        ]
        + [original] * 40
        + chain
    )
    texts += [passage + words(rng, rng.choice([5, 20, 60])) for _ in range(70)]
    texts += [words(rng, rng.randrange(1, 50)) for _ in range(60)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, small_dir),
        small_dir,
        queries_sql.NEAR_DUPLICATE_CLASSES,
    )


def test_keeps_one_document_per_large_cluster(spark):
    texts = make_skewed_corpus()
    deduplicated_rows = drop_near_duplicates(
        make_documents(spark, texts), JoinSettings(small_bucket=8, block_sets=16)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {row[1] for row in brute_force_clusters(texts, 0.8)}
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def check_tiles_spy(self, tiles_df):
        assert tiles_df.isEmpty()
        return original_check_tiles(self, tiles_df)

    original_check_tiles = ExactCheck._check_tiles
    rng = random.Random(4)
    monkeypatch.setattr(ExactCheck, "_check_tiles", check_tiles_spy)
    original = words(rng, 300)
    actual = similarity_classes(
        make_documents(
            spark,
            (" ".join(replace_random_words(rng, original, 1)) for _ in range(2000)),
        )
    ).collect()
    assert len(actual) == 2000 and {(row.class_id, row.n_links) for row in actual} == {
        (0, 1999)
    }


def test_large_clusters_in_one_neighborhood_are_resolved_iteratively(
    spark, monkeypatch
):
    def check_tiles_spy(self, tiles_df):
        sizes = {
            tuple(row[:3]): row[3]
            for row in tiles_df.groupBy("neighborhood", "block", "partner")
            .count()
            .collect()
        }
        comparison_counts.extend(
            size * sizes.get((neighborhood, partner, block), 0) / 2
            for (neighborhood, block, partner), size in sizes.items()
        )
        return original_check_tiles(self, tiles_df)

    original_check_tiles = ExactCheck._check_tiles
    comparison_counts = []
    rng = random.Random(6)
    monkeypatch.setattr(ExactCheck, "_check_tiles", check_tiles_spy)
    # The three templates are too dissimilar to match each other, but each matches their shared prefix.
    shared_prefix = words(rng, 330)
    templates = [shared_prefix + words(rng, 70) for _ in range(3)]
    texts = [
        " ".join(shared_prefix),
        *(
            " ".join(replace_random_words(rng, template, 1))
            for template in templates * 80
        ),
    ]
    actual = similarity_classes(
        make_documents(spark, texts), JoinSettings(small_bucket=8, block_sets=16)
    ).collect()
    assert_same_rows(actual, brute_force_clusters(texts, 0.8))
    assert {row.class_id for row in actual} == {0} and sum(comparison_counts) < 3 * len(
        texts
    )


def test_low_threshold_matches_brute_force(spark):
    texts = make_skewed_corpus()
    result_df = similarity_classes(
        make_documents(spark, texts),
        JoinSettings(threshold=0.45, max_depth=3, target_recall=0.9999),
    )
    assert_same_rows(result_df.collect(), brute_force_clusters(texts, 0.45))


def test_edge_case_rows(spark):
    long_doc_words = words(random.Random(1), 200_000)
    boundary_text = "a b c d e f g h"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Too short"),
        (5, "too\tSHORT"),
        (6, "too"),
        (None, "too"),
    ]
    rows += [
        (-7, boundary_text),
        (8, f"{boundary_text} i"),
        (8, f"{boundary_text} i"),
        (9, f"{boundary_text} x y"),
    ]
    # The second long text differs from the first only in its last third, and the third only in its first word.
    rows += [
        (10, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[:130_000] + long_doc_words[:70_000][::-1])),
        (12, " ".join(long_doc_words[1:])),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )

    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
        (-7, -7, 2),
        (8, -7, 2),
        (8, -7, 2),
    ]
    expected += [(9, 9, 0), (10, 10, 1), (11, 11, 0), (12, 10, 1)]
    assert_same_rows(
        (row[:3] for row in similarity_classes(docs_df).collect()), expected
    )

    deduplicated_rows = drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id = 6"))
    ).collect()
    assert_same_rows(
        ((row.doc_id,) for row in deduplicated_rows),
        zip([1, 4, 6, None, -7, 9, 10, 11]),
    )
    assert all(map(preserves_conflicting_columns, deduplicated_rows))


def test_empty_table(spark):
    empty_df = make_documents(spark, [])
    assert (
        similarity_classes(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_collision_rate_at_threshold_matches_predicted_recall():
    rng, collisions = random.Random(5), []
    for run in range(0, 1800, 3):
        tokens = words(rng, 104)
        signatures = shingle_sets(
            pa.array([" ".join(tokens), " ".join(tokens[:84])]), 5
        ).signatures()
        set_indices = np.repeat([0, 1], 3)
        parents, paths = extend_paths(
            np.tile(np.arange(run, run + 3), 2), set_indices, signatures, 0.8, levels=6
        )
        collisions.append(
            bool(
                set(paths[set_indices[parents] == 0])
                & set(paths[set_indices[parents] == 1])
            )
        )
    assert np.mean(collisions) == pytest.approx(recall(0.8, depth=6, runs=3), abs=0.04)


def test_run_count_increases_with_target_recall():
    assert (
        JoinSettings(target_recall=0.9).runs
        < JoinSettings().runs
        < JoinSettings(target_recall=0.9999).runs
    )
    assert JoinSettings(threshold=1.0).runs == 1
    with pytest.raises(ValueError, match="out of reach"):
        assert JoinSettings(target_recall=1.0).runs


def test_jaccard_matrix_is_exact_for_rare_and_common_shingles():
    texts = make_skewed_corpus()[:90]
    sets = shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles, texts))
    similarities = [
        [len(left & right) / len(left | right) for right in reference_sets[30:]]
        for left in reference_sets[:30]
    ]
    assert jaccard_matrix(sets.part(0, 30), sets.part(30, 90)).tolist() == similarities


def test_connected_components_handles_long_path_star_and_cycles(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((node, 79) for node in range(40, 79)),
        (80, 80),
        (81, 82),
        (82, 81),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert_same_rows(
        actual,
        (
            pair
            for pair in enumerate(label_connected_components(83, edges))
            if pair[0] != pair[1]
        ),
    )
