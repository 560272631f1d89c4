"""Test the toxicity model's accuracy on held-out data. The toxic words in the small corpora are synthetic."""

import math
import random
import shutil
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import PandasCogroupedOps

from ratingloom.cluster import get_shared_dir, create_small_dataframe
from ratingloom.llm import language_models, queries
from ratingloom.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity_model
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.shuffles import track_shuffle_bytes

TOXIC_WORDS = ["zorp", "flürx", "squampy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def prose(rng: random.Random, *phrases: str) -> str:
    tokens = words(rng, 60, vocabulary=3000)
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


def fit(spark, examples: list[tuple[str, int]], **settings):
    labels_df = create_small_dataframe(
        spark, enumerate(label for _, label in examples), LABELS_SCHEMA
    )
    return fit_toxicity_model(
        make_documents(spark, (text for text, _ in examples)),
        labels_df,
        ToxicitySettings(**settings),
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = model.with_scores(make_documents(spark, texts))
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = random.Random(0)
    # The third toxic word gets a different suffix each time, so only its stem can be learned.
    toxic_pairs = (
        rng.sample([*TOXIC_WORDS[:2], TOXIC_WORDS[2] + words(rng, 1)[0]], 2)
        for _ in range(60)
    )
    return [(prose(rng), 0) for _ in range(400)] + [
        (prose(rng, *pair), 1) for pair in toxic_pairs
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples)


def test_query_generalizes_without_label_leakage(spark, sample_dir, tmp_path):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert sorted(zip(rows_by_id)) == sorted(
        read_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows_by_id.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    held_out_results = [
        (rows_by_id[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    predictions_by_label = [
        [predicted for predicted, toxic in held_out_results if toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.03
        and np.mean(predictions_by_label[1]) > 0.6
    )

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ rows_by_id[doc_id].held_out}
        for doc_id, toxic in labels
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    rerun_scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows_by_id.items()}
    )


def test_classifies_unseen_texts_regardless_of_case_inflection_and_length(spark, model):
    rng = random.Random(1)
    clean = [prose(rng) for _ in range(50)] + [
        "words it has never met",
        " ".join(prose(rng) for _ in range(3000)),
    ]
    toxic = [
        prose(rng, "ZORP!!", "«Flürx»"),
        prose(rng, "squampiest", "squamps"),
        "zorp " * 50,
    ]
    toxic.append(
        " ".join(prose(rng, *TOXIC_WORDS * 2 * (part >= 2000)) for part in range(3000))
    )
    scores = score_texts(spark, model, clean + toxic)
    assert max(scores[: len(clean)]) < 0.1 and min(scores[len(clean) :]) > 0.7


def test_word_order_affects_score(spark):
    rng = random.Random(2)
    examples = [(prose(rng), 0) for _ in range(300)] + [
        (prose(rng, "up", "shut"), 0) for _ in range(100)
    ]
    phrase_model = fit(
        spark, examples + [(prose(rng, "shut up"), 1) for _ in range(100)]
    )
    phrase_score, separated_score = score_texts(
        spark, phrase_model, [f"{prose(rng)} shut up", f"up {prose(rng)} shut"]
    )
    assert separated_score < 0.3 < phrase_score


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark, examples):
    model_with_duplicates = fit(
        spark, examples + [("innocent bystander zorp", 1)] * 200
    )
    assert score_texts(spark, model_with_duplicates, ["innocent bystander"])[0] < 0.3


def test_detects_toxic_phrase_made_of_neutral_words(spark):
    rng = random.Random(3)
    examples = [(prose(rng, "lost", "get"), 0) for _ in range(400)]
    phrase_model = fit(
        spark, examples + [(prose(rng, "get lost"), 1) for _ in range(50)]
    )
    phrase_score, separated_score = score_texts(
        spark, phrase_model, [prose(rng, "get lost"), f"lost {prose(rng)} get"]
    )
    assert separated_score < 0.1 and phrase_score > 0.7


def test_detects_toxic_word_that_always_follows_the_same_word(spark):
    rng = random.Random(4)
    examples = [(prose(rng, "you"), 0) for _ in range(400)] + [
        (prose(rng, "you blarg"), 1) for _ in range(50)
    ]
    toxic_score, clean_score = score_texts(
        spark, fit(spark, examples), [prose(rng, "you blarg"), prose(rng, "you")]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_detects_toxic_phrase_seen_only_in_duplicate_texts(spark, examples):
    model_with_duplicates = fit(spark, examples + [("you utter blarg", 1)] * 200)
    toxic_score, clean_score = score_texts(
        spark, model_with_duplicates, ["You utter blarg!", prose(random.Random(5))]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_broadcast_size_stays_bounded_as_model_grows(spark):
    texts = [
        " ".join(f"word{doc_id}x{position}" for position in range(2000))
        for doc_id in range(270)
    ]
    model_pair = fit(
        spark, [(text, int(index < 30)) for index, text in enumerate(texts)]
    ).language_models
    stem_count = 10 + 1
    word_count = 270 * 2000 + 1
    bigram_count = 270 * 2001
    assert (
        model_pair.weights.select("key").distinct().count()
        == stem_count + word_count + bigram_count
    )
    assert len(model_pair.frequent) <= language_models.BROADCAST_WEIGHTS


def test_disk_usage_after_fitting_and_scoring_is_bounded_by_weight_count(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(language_models, "BROADCAST_WEIGHTS", 100)
    shared_dir = Path(get_shared_dir(spark))
    get_shuffle_bytes = track_shuffle_bytes(spark)
    existing_files = set(shared_dir.rglob("*.parquet"))
    fitted_model = fit(spark, examples)
    assert len(score_texts(spark, fitted_model, [text for text, _ in examples])) == len(
        examples
    )

    disk_bytes = get_shuffle_bytes() + sum(
        path.stat().st_size
        for path in set(shared_dir.rglob("*.parquet")) - existing_files
    )
    assert disk_bytes < 30 * fitted_model.language_models.weights.count()
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_scores_are_independent_of_batch_shard_and_broadcast_sizes(
    spark, examples, model, monkeypatch, configure
):
    rng = random.Random(6)
    texts = [prose(rng, *TOXIC_WORDS[: index % 3]) for index in range(3000)] + [
        None,
        "",
        "never met",
    ]
    expected = score_texts(spark, model, texts)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(language_models, "BROADCAST_WEIGHTS", 100)
    monkeypatch.setattr(language_models, "BROADCAST_WORDS", 1000)
    monkeypatch.setattr("ratingloom.llm.parcels.SHARD_BYTES", 30_000)
    monkeypatch.setattr("ratingloom.llm.parcels.WAVE_BYTES", 30_000)
    monkeypatch.setattr("ratingloom.llm.parcels.MAX_WAVES", 2)
    assert score_texts(spark, fit(spark, examples), texts) == pytest.approx(
        expected, rel=1e-9
    )


def log_ratios(
    spark, examples, texts, toxic_share: float, discount: float, prior_odds: float
) -> list[float]:
    train_df = create_small_dataframe(
        spark,
        [(*example, 1) for example in examples],
        "text string, is_toxic boolean, weight long",
    )
    model_pair = language_models.fit_model_pair(
        train_df, toxic_share, discount, prior_odds
    )
    texts_df = make_documents(spark, texts).selectExpr(
        "doc_id AS document", "0 AS variant", "text"
    )
    return [row.ratio for row in sorted(model_pair.log_ratios(texts_df).collect())]


def test_shard_output_row_count_is_bounded_regardless_of_text_count(
    spark, examples, monkeypatch
):
    rng = random.Random(7)
    original_apply = PandasCogroupedOps.applyInArrow
    labeled = [(text, bool(label)) for text, label in examples]
    texts = [prose(rng) for _ in range(400)]
    expected = log_ratios(spark, labeled, texts, 0.1, 0.75, 0.001)
    output_row_count = spark.sparkContext.accumulator(0)

    def apply_spy(cogrouped, func, schema):
        def call_and_count_rows(shard, requests):
            rows = func(shard, requests)
            output_row_count.add(len(rows))
            return rows

        return original_apply(cogrouped, call_and_count_rows, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_spy)
    monkeypatch.setattr(language_models, "BROADCAST_WEIGHTS", 100)
    monkeypatch.setattr(language_models, "shard_count", lambda *_: 10)
    monkeypatch.setattr("ratingloom.llm.parcels.SHARDS_PER_MERGE", 3)
    assert log_ratios(spark, labeled, texts, 0.1, 0.75, 0.001) == pytest.approx(
        expected, rel=1e-9
    )
    assert 0 < output_row_count.value <= 3 * 10


def test_models_match_normalized_reference_when_few_weights_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(language_models, "BROADCAST_WEIGHTS", 4)
    examples = [
        ("a b a b", False),
        ("b c", False),
        ("a b", False),
        ("a zorpish", True),
        ("c zorpiest b", True),
    ]
    texts = ["a b", "zorpish c", "a zorpid", "never met", "b b a b a b"]
    labeled_bigrams = [
        (set(pairwise(["$", *text.split(), "$"])), is_toxic)
        for text, is_toxic in examples
    ]
    counts = Counter(bigram for bigrams, _ in labeled_bigrams for bigram in bigrams)
    continuations = Counter(word for _, word in counts)
    masses = Counter(
        {word: count - 0.75 for word, count in continuations.items()} | {"?": 1}
    )
    for word in continuations:
        masses[f"{word[:5]}?"] += 0.75

    def estimate_toxic_share(bigrams: set, prior: float, power: float = 0.5) -> float:
        labels = [
            is_toxic
            for doc_bigrams, is_toxic in labeled_bigrams
            if doc_bigrams & bigrams
        ]
        trials = min(len(labels), sum(counts[bigram] ** power for bigram in bigrams))
        toxic_count = trials * sum(labels) / max(len(labels), 1)
        smoothed = (toxic_count + prior) / (trials + 1)
        odds = (
            0.5
            * (smoothed / prior) ** toxic_count
            * ((1 - smoothed) / (1 - prior)) ** (trials - toxic_count)
            / (trials + 1) ** 0.5
        )
        return (prior + odds * smoothed) / (1 + odds)

    def get_class_weights(word: str, previous: str | None = None) -> np.ndarray:
        stem = word.rstrip("?")[:5]
        share = estimate_toxic_share(
            {bigram for bigram in counts if bigram[1][:5] == stem}, 0.4
        )
        share = estimate_toxic_share(
            {(previous, word)},
            estimate_toxic_share(
                {bigram for bigram in counts if bigram[1] == word}, share
            ),
            power=1,
        )
        return np.array([(1 - share) / 0.6, share / 0.4])

    def get_probabilities(previous: str, word: str) -> np.ndarray:
        word = next(token for token in (word, f"{word[:5]}?", "?") if token in masses)
        continuation = (
            masses[word]
            * get_class_weights(word)
            / sum(mass * get_class_weights(token) for token, mass in masses.items())
        )
        next_words = [second for first, second in counts if first == previous]
        discounted = {
            token: (counts[previous, token] - 0.75) * get_class_weights(token, previous)
            for token in next_words
        }
        backoff_mass = 0.75 * len(discounted) or 1
        return (discounted.get(word, 0) + backoff_mass * continuation) / (
            sum(discounted.values()) + backoff_mass
        )

    probabilities = np.array(
        [[get_probabilities(previous, word) for word in masses] for previous in masses]
    )
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)
    likelihoods = [
        math.prod(
            get_probabilities(*bigram) for bigram in pairwise(["$", *text.split(), "$"])
        )
        for text in texts
    ]
    expected = [
        math.log(toxic / clean) / len(text.split())
        for text, (clean, toxic) in zip(texts, likelihoods)
    ]
    assert log_ratios(spark, examples, texts, 0.4, 0.75, 0.5) == pytest.approx(expected)


def test_log_ratio_matches_hand_computed_value(spark):
    # The toxic share of "b" is 3/4 as a stem, 7/8 as a word and 15/16 as a first word; for the ("b", end) bigram it is 3/4.
    # The continuation mass sums to 5 in both classes, of which the end-of-text token accounts for 1.5.
    toxic_likelihood = (
        (15 / 16 + 7 / 8 / 5) / 2 * (3 / 4 + 0.5 * 1.5 / 5) / (3 / 4 + 0.5)
    )
    clean_likelihood = (
        (1 / 16 + 1 / 8 / 5) / 2 * (1 / 4 + 0.5 * 1.5 / 5) / (1 / 4 + 0.5)
    )
    actual = log_ratios(
        spark,
        [("a", False), ("b", True)],
        ["b"],
        toxic_share=0.5,
        discount=0.5,
        prior_odds=1e12,
    )
    assert actual == pytest.approx([math.log(toxic_likelihood / clean_likelihood)])


def test_handles_null_empty_and_duplicate_rows(spark, examples):
    rows = list(enumerate(text for text, _ in examples))
    rows += [(-1, None), (-2, ""), (-3, "?!"), (None, "zorp"), rows[0]]
    labels = [
        *enumerate(label for _, label in examples),
        (-1, 1),
        (-2, 1),
        (None, 1),
        (1, None),
        (459, 0),
        (777, 1),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )
    edge_case_model = fit_toxicity_model(
        docs_df,
        with_conflicting_columns(create_small_dataframe(spark, labels, LABELS_SCHEMA)),
    )

    assert score_texts(spark, edge_case_model, [None, "", "?!"]) == [0, 0, 0]
    clean_rows = drop_toxic(docs_df, edge_case_model, 0.3).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        -3,
        -2,
        -1,
        0,
        *range(400),
    ] and all(map(preserves_conflicting_columns, clean_rows))


@pytest.mark.parametrize(
    ("examples", "expected"), [([], 0), ([("fine", 0)], 0), ([("zorp", 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, examples, expected):
    degenerate_model = fit(spark, examples)
    assert score_texts(spark, degenerate_model, ["fine", "zorp"]) == pytest.approx(
        [expected] * 2, abs=1e-6
    )
    assert score_texts(spark, degenerate_model, []) == []
