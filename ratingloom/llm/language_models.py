"""Kneser-Ney bigram models of toxic and ordinary text over the full vocabulary, stored in Spark tables.

In each class, ``P(w | v) = (direct(v, w) + backoff(v) * continuation(w)) / total(v)``. ``direct`` is the
bigram's discounted document frequency, ``backoff`` is the mass that discounting removes from the context,
and ``continuation`` is proportional to the discounted number of distinct words that precede ``w``. The mass
discounted from the continuation count goes to the unseen forms of the word's stem.

Each count is split between the classes by a smoothed toxic share. The share backs off from bigram to word,
from word to stem, and from stem to the whole corpus. Without this smoothing, sampling noise from the many
rare n-grams would outweigh the few informative ones.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    sqrt,
    try_divide,
)

from ratingloom.llm.kernels.kneser_ney import (
    bigram_keys,
    extract_symbols,
    count_keys_per_text,
)
from ratingloom.llm.kernels.ragged import run_offsets, text_slices
from ratingloom.llm.kernels.words import lookup_ids
from ratingloom.llm.parcels import (
    merge_spans,
    assign_merge_shards,
    pack_by_shard,
    packed_schema,
    shard_count,
    assign_shards,
    unpack_records,
    pass_count,
)
from ratingloom.operators.joins import lookup_join_all
from ratingloom.sources.scratch import ScratchTables

STEM, WORD, BIGRAM = range(3)
# Each estimate is also computed with one ordinary or toxic occurrence left out, to score a training text as unseen.
LEAVE_ONE_OUT_VARIANTS = {"all": (0, 0), "less_ordinary": (1, 0), "less_toxic": (0, 1)}
# Counts are pre-aggregated over this many bytes of text within a task before they are returned to Spark.
COUNT_BATCH_BYTES = 2**21
# At most this many of the most frequent weights are broadcast. The rest are looked up in their own shards.
BROADCAST_WEIGHTS = 2**19
# Maximum number of words (those with the most neighbors) whose statistics are broadcast to compute bigram weights.
BROADCAST_WORDS = 2**18
# Spark's default bucket limit. Above it, multiple shards share a bucket.
MAX_BUCKETS = 100_000

_EXPRESSION = ["level", "parent", "word"]
_CLASSES = ["ordinary", "toxic"]
_COUNT_DTYPES = dict.fromkeys(_EXPRESSION + _CLASSES, np.int64)
_WEIGHT_DTYPES = {"key": np.int64, "texts": np.int64} | dict.fromkeys(
    LEAVE_ONE_OUT_VARIANTS, np.float64
)
_TEXT_DTYPES = {"document": np.int64, "variant": np.int32}
_OCCURRENCE_DTYPES = _TEXT_DTYPES | {"key": np.int64}
_SUBTOTAL_DTYPES = _TEXT_DTYPES | {"words": np.int64, "subtotal": np.float64}


@dataclass(frozen=True)
class KneserNeyPair:
    """The two models' log-likelihood ratio as a sum: ``offset`` per symbol plus a weight per known n-gram.

    The :attr:`weights` were fitted on ``text_bytes`` of text and are stored in ``tables`` as packed records
    (``parcels``), bucketed by shard. ``frequent`` copies those whose document frequency exceeds ``rare_up_to``.
    """

    parcels: DataFrame
    shards: int
    frequent: pa.Table
    rare_up_to: int
    offset: float
    text_bytes: int
    tables: ScratchTables

    @property
    def weights(self) -> DataFrame:
        """The ``key``, document frequency (``texts``) and weights of each stem, word and bigram.

        There is one weight column per name in :data:`LEAVE_ONE_OUT_VARIANTS`.
        """
        return _unpack_weights(self.parcels, _WEIGHT_DTYPES)

    def log_ratios(
        self, texts: DataFrame, variants: Sequence[str] = ("all",)
    ) -> DataFrame:
        """Return the toxic minus ordinary log-likelihood per word as ``ratio``, or null for a text without words.

        ``texts`` has ``text``, a 64-bit ``document`` key shared only by identical texts, and ``variant``, an
        index into ``variants`` that selects the weights. It is scanned eagerly, several times. The result
        has one row per ``document`` and ``variant``.
        """
        if self.rare_up_to:
            text_bytes = _text_bytes(texts)
            num_passes = pass_count(text_bytes, self.text_bytes // 2)
            copies = math.ceil(
                shard_count(texts.sparkSession, text_bytes // num_passes) / self.shards
            )
            texts_by_pass = (
                texts.where(pmod("document", lit(num_passes)) == pass_index)
                for pass_index in range(num_passes)
            )
            subtotals = _union(
                self.tables.store(self._looked_up(df, variants, copies))
                for df in texts_by_pass
            )
        else:
            subtotals = self._asked(texts, variants, 1).mapInArrow(
                lambda batches: (
                    pa.record_batch(unpack_records(batch, _SUBTOTAL_DTYPES))
                    for batch in batches
                ),
                _schema(_SUBTOTAL_DTYPES),
            )
        return subtotals.groupBy(*_TEXT_DTYPES).agg(
            try_divide(F.sum("subtotal"), F.sum("words")).alias("ratio")
        )

    def _asked(
        self, texts: DataFrame, variants: Sequence[str], copies: int
    ) -> DataFrame:
        """Return packed records with each text's subtotal of frequent weights and lookup requests for its other keys."""
        frequent_keys, first_indices = np.unique(
            self.frequent["key"], return_index=True
        )
        frequent_weights = np.pad(
            [np.asarray(self.frequent[name])[first_indices] for name in variants],
            [(0, 0), (0, 1)],
        )
        offset = self.offset
        num_shards = self.shards
        has_rare = self.rare_up_to > 0

        def emit_subtotals_and_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            key_index = pd.Index(frequent_keys)
            for batch in _slice_batches(batches):
                documents = np.asarray(batch["document"])
                variant = np.asarray(batch["variant"])
                replica_offsets = assign_shards(documents, copies) * num_shards
                text_indices, stems, words, previous = extract_symbols(batch["text"])
                lengths = np.bincount(text_indices)
                symbol_variants = variant[text_indices]
                subtotals, unmatched = offset * lengths, []
                for keys in (stems, words, bigram_keys(previous, words)):
                    positions = key_index.get_indexer(keys)
                    subtotals += np.bincount(
                        text_indices, frequent_weights[symbol_variants, positions]
                    )
                    misses = np.flatnonzero(positions < 0)
                    unmatched.append((text_indices[misses], keys[misses]))
                subtotal_fields = dict(
                    zip(_SUBTOTAL_DTYPES, [documents, variant, lengths - 1, subtotals])
                )
                yield pack_by_shard(
                    replica_offsets + (documents >> 8) % num_shards,
                    subtotal_fields,
                    _SUBTOTAL_DTYPES | _OCCURRENCE_DTYPES,
                )

                if has_rare:
                    text_indices, keys = map(np.concatenate, zip(*unmatched))
                    occurrences = dict(
                        zip(
                            _OCCURRENCE_DTYPES,
                            [documents[text_indices], variant[text_indices], keys],
                        )
                    )
                    yield pack_by_shard(
                        replica_offsets[text_indices] + assign_shards(keys, num_shards),
                        occurrences,
                        _SUBTOTAL_DTYPES | _OCCURRENCE_DTYPES,
                    )

        return texts.select(*_TEXT_DTYPES, "text").mapInArrow(
            emit_subtotals_and_requests,
            packed_schema(_SUBTOTAL_DTYPES | _OCCURRENCE_DTYPES),
        )

    def _looked_up(
        self, texts: DataFrame, variants: Sequence[str], copies: int
    ) -> DataFrame:
        """Sum each text's weights. Weights are only shuffled when a large input needs multiple ``copies`` of each shard.

        A text has a subtotal in each shard that holds one of its rare keys, so at most one per rare key.
        Subtotals are merged as packed records, a bounded number per shard and step, and only totals become rows.
        """
        dtypes = {name: _WEIGHT_DTYPES[name] for name in ("key", *variants)}
        num_shards = self.shards * copies
        first_span, *wider_spans = merge_spans(num_shards)

        def compute_subtotals(packed_weights: pa.Table, requests: pa.Table) -> pa.Table:
            frequent_subtotals = pa.table(
                unpack_records(
                    requests.filter(pc.is_null(requests["key"])), _SUBTOTAL_DTYPES
                )
            )
            if not packed_weights.num_rows:
                return frequent_subtotals
            known_keys, *weights = unpack_records(packed_weights, dtypes).values()
            documents, variant, keys = unpack_records(
                requests.filter(pc.is_valid(requests["key"])), _OCCURRENCE_DTYPES
            ).values()
            key_ids = lookup_ids(keys, known_keys)
            documents, variant, key_ids = (
                values[key_ids > 0] for values in (documents, variant, key_ids)
            )
            starts = run_offsets(documents, variant)[:-1]
            subtotals = np.add.reduceat(np.array(weights)[variant, key_ids - 1], starts)
            rare_subtotals = pa.table(
                [documents[starts], variant[starts], 0 * starts, subtotals],
                schema=frequent_subtotals.schema,
            )
            return pa.concat_tables([frequent_subtotals, rare_subtotals])

        def score_shard(packed_weights: pa.Table, requests: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return pa.table({})
            return _route_subtotals(
                compute_subtotals(packed_weights, requests),
                requests["shard"][0].as_py(),
                first_span,
                num_shards,
            )

        packed_weights = self.parcels.select("shard", *dtypes)
        if copies > 1:
            packed_weights = packed_weights.withColumn(
                "copy", explode(sequence(lit(0), lit(copies - 1)))
            )
            packed_weights = packed_weights.withColumn(
                "shard", col("copy") * self.shards + col("shard")
            ).drop("copy")
        requests = self._asked(texts, variants, copies).repartition(
            min(num_shards, MAX_BUCKETS), "shard"
        )
        packed_subtotals = (
            packed_weights.groupBy("shard")
            .cogroup(requests.groupBy("shard"))
            .applyInArrow(score_shard, packed_schema(_SUBTOTAL_DTYPES))
        )
        for span in wider_spans:
            packed_subtotals = _merge_subtotals(packed_subtotals, span, num_shards)
        return packed_subtotals.groupBy("shard").applyInArrow(
            lambda packed: _sum_subtotals(_unpack_subtotals(packed)),
            _schema(_SUBTOTAL_DTYPES),
        )


def fit_model_pair(
    examples: DataFrame, toxic_share: float, discount: float, prior_odds: float
) -> KneserNeyPair:
    """Fit both models, counting each ``text`` ``weight`` times toward the class given by ``is_toxic``."""
    spark = examples.sparkSession
    text_bytes = _text_bytes(examples)
    num_shards = shard_count(spark, text_bytes)
    num_passes = pass_count(text_bytes, text_bytes // 2)
    tables = ScratchTables(spark)
    num_buckets = min(num_shards, MAX_BUCKETS)
    with ExitStack() as stack:
        scratch, *scratch_by_pass = (
            stack.enter_context(closing(ScratchTables(spark)))
            for _ in range(num_passes + 1)
        )
        counts = [
            pass_scratch.store(
                _count_ngrams(examples, num_shards, pass_index, num_passes)
            )
            for pass_index, pass_scratch in enumerate(scratch_by_pass)
        ]
        weights_to_shuffle, partitioned_weights, offset = _compute_weights(
            counts, toxic_share, discount, prior_odds, scratch
        )

        def iter_packed_weights() -> Iterator[DataFrame]:
            yield _pack_weights(weights_to_shuffle, num_shards).repartition(
                num_buckets, "shard"
            )
            for weights, pass_scratch in zip(partitioned_weights, scratch_by_pass):
                yield _pack_weights(weights, num_shards)
                pass_scratch.close()

        packed_weights = tables.store_in_buckets(
            iter_packed_weights(), "shard", num_buckets
        )
    rare_cutoff = _find_count_cutoff(
        _unpack_weights(packed_weights, ["texts"]), "texts", BROADCAST_WEIGHTS
    )
    frequent_weights = _unpack_weights(
        packed_weights, _WEIGHT_DTYPES, rare_cutoff
    ).toArrow()
    return KneserNeyPair(
        packed_weights,
        num_shards,
        frequent_weights,
        rare_cutoff,
        offset,
        text_bytes,
        tables,
    )


def _compute_weights(
    counts: Sequence[DataFrame],
    toxic_share: float,
    discount: float,
    prior_odds: float,
    scratch: ScratchTables,
) -> tuple[DataFrame, list[DataFrame], float]:
    """Return the weights that need a shuffle, the already partitioned weights per part of ``counts``, and the offset."""
    parts = [
        df.where(col("level") == BIGRAM)
        .drop("level")
        .toDF("previous", "word", *_CLASSES)
        for df in counts
    ]
    bigrams = _union(parts)
    stems, words = _compute_stem_and_word_stats(
        _union(counts), bigrams, toxic_share, prior_odds, scratch
    )

    def split_by_class(amount: Column, toxic_amount: Column) -> list[Column]:
        return [(amount - toxic_amount) / (1 - toxic_share), toxic_amount / toxic_share]

    # Reserve one extra continuation for words whose stem is also out of vocabulary.
    masses = words.select(
        (col("continuations") - discount).alias("mass"), col("word_all").alias("share")
    )
    masses = masses.union(stems.select(discount * col("forms"), "stem_all"))
    class_masses = masses.agg(
        *split_by_class(F.sum("mass"), F.sum(col("mass") * col("share")))
    ).first()
    continuation_totals = [1 + (total or 0) for total in class_masses]

    successor_count = count("*").alias("followers")
    contexts = scratch.store(
        bigrams.groupBy("previous").agg(
            successor_count, F.sum(_document_frequency() - discount).alias("direct")
        )
    )
    word_stats = words.select("word", "continuations", *_variant_columns("word"))
    parts, shuffled_bigrams = _join_word_stats(
        parts, contexts.select("previous", "followers"), word_stats, scratch
    )
    shares = {
        f"bigram_{name}": _smoothed_toxic_share(
            name, _document_frequency(name), col(f"word_{name}"), prior_odds
        )
        for name in LEAVE_ONE_OUT_VARIANTS
    }
    parts = [df.withColumns(shares) for df in (shuffled_bigrams, *parts)]
    backoff_mass = discount * col("followers")

    def compute_bigram_weight(name: str) -> Column:
        direct = greatest(_document_frequency(name) - discount, lit(0.0))
        mass = col("continuations") - discount
        ordinary, toxic = (
            log1p(class_direct * total / (backoff_mass * continuation))
            for class_direct, continuation, total in zip(
                split_by_class(direct, direct * col(f"bigram_{name}")),
                split_by_class(mass, mass * col(f"word_{name}")),
                continuation_totals,
            )
        )
        return (toxic - ordinary).alias(name)

    # Every symbol in a text is a context exactly once, so the ratio of its normalizers is included in its weight.
    toxic_direct = F.sum((_document_frequency() - discount) * col("bigram_all")).alias(
        "toxic_direct"
    )
    contexts = contexts.join(
        _union(parts).groupBy("previous").agg(toxic_direct), "previous"
    )
    ordinary, toxic = (
        class_direct + backoff_mass
        for class_direct in split_by_class(col("direct"), col("toxic_direct"))
    )
    words = words.join(
        contexts.select("previous", log(toxic / ordinary)).toDF("word", "totals"),
        "word",
    )

    base_log_odds = _log_odds(lit(toxic_share))
    doc_frequency = _document_frequency().alias("texts")
    stem_weights = (
        (_log_odds(col(f"stem_{name}")) - base_log_odds).alias(name)
        for name in LEAVE_ONE_OUT_VARIANTS
    )
    log_odds_ratios = (
        _log_odds(col(f"word_{name}")) - _log_odds(col(f"stem_{name}"))
        for name in LEAVE_ONE_OUT_VARIANTS
    )
    weighted_stems = stems.select(
        col("stem").alias("key"), doc_frequency, *stem_weights
    )
    unigram_weights = weighted_stems.union(
        words.select(
            "word", doc_frequency, *(ratio - col("totals") for ratio in log_odds_ratios)
        )
    )
    key = shiftleft("previous", 1).bitwiseXOR(col("word")).alias("key")
    shuffled_weights, *partitioned_weights = (
        df.select(
            key, doc_frequency, *map(compute_bigram_weight, LEAVE_ONE_OUT_VARIANTS)
        )
        for df in parts
    )
    return (
        unigram_weights.union(shuffled_weights),
        partitioned_weights,
        math.log(continuation_totals[0] / continuation_totals[1]),
    )


def _count_ngrams(
    examples: DataFrame, num_shards: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Count each n-gram's document frequency per class. ``parent`` is a word's stem or a bigram's first word.

    Each pass counts the n-grams in a subset of the shards, with one partition per shard.
    """
    start_shard = num_shards * pass_index // num_passes
    end_shard = num_shards * (pass_index + 1) // num_passes

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            text_indices, stems, words, previous = extract_symbols(batch["text"])
            weights = [
                np.asarray(batch["weight"]) * (np.asarray(batch["is_toxic"]) == label)
                for label in (False, True)
            ]
            levels = {
                STEM: (stems, 0 * stems),
                WORD: (stems, words),
                BIGRAM: (previous, words),
            }
            for level, (parents, level_words) in levels.items():
                keys = bigram_keys(parents, level_words)
                shard_ids = assign_shards(keys, num_shards)
                selected = np.flatnonzero(
                    (shard_ids >= start_shard) & (shard_ids < end_shard)
                )
                positions, containing_texts, key_ids, _ = count_keys_per_text(
                    text_indices[selected], keys[selected]
                )
                counts = (
                    np.bincount(key_ids, weight[containing_texts]) for weight in weights
                )
                distinct = selected[positions]
                columns = [
                    np.full(len(distinct), level),
                    parents[distinct],
                    level_words[distinct],
                    *counts,
                ]
                yield pack_by_shard(
                    shard_ids[distinct],
                    dict(zip(_COUNT_DTYPES, columns)),
                    _COUNT_DTYPES,
                )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partial_counts := [
            pa.table(unpack_records(batch, _COUNT_DTYPES)) for batch in batches
        ]:
            grouped = pa.concat_tables(partial_counts).group_by(
                _EXPRESSION, use_threads=False
            )
            sums = grouped.aggregate(
                [(name, "sum") for name in _CLASSES]
            ).rename_columns(list(_COUNT_DTYPES))
            # Sort by parent, because runs of equal values compress very well.
            yield from sums.take(np.argsort(np.asarray(sums["parent"]))).to_batches()

    packed_counts = examples.select("text", "is_toxic", "weight").mapInArrow(
        compute_partial_counts, packed_schema(_COUNT_DTYPES)
    )
    return packed_counts.repartitionById(
        max(1, end_shard - start_shard), "shard"
    ).mapInArrow(merge_counts, _schema(_COUNT_DTYPES))


def _join_word_stats(
    parts: Sequence[DataFrame],
    contexts: DataFrame,
    words: DataFrame,
    scratch: ScratchTables,
) -> tuple[list[DataFrame], DataFrame]:
    """Join word statistics to bigrams: a broadcast join per part if both words are common, otherwise a shuffle join."""
    columns = parts[0].columns
    lookups = []
    cutoffs = []
    for stats, join_key, count_col in (
        (contexts, "previous", "followers"),
        (words, "word", "continuations"),
    ):
        cutoffs.append(_find_count_cutoff(stats, count_col, BROADCAST_WORDS))
        parts = [
            df.join(
                broadcast(stats.where(col(count_col) > cutoffs[-1])), join_key, "left"
            )
            for df in parts
        ]
        lookups.append((stats.withColumn("rows", col(count_col)), join_key))
    if not any(cutoffs):
        return parts, parts[0].limit(0)
    is_matched = isnotnull("followers") & isnotnull("continuations")
    shuffled_bigrams = lookup_join_all(
        _union(parts).where(~is_matched).select(columns),
        lookups,
        "inner",
        row_count="rows",
    )
    return [df.where(is_matched) for df in parts], scratch.store(shuffled_bigrams)


def _compute_stem_and_word_stats(
    counts: DataFrame,
    bigrams: DataFrame,
    toxic_share: float,
    prior_odds: float,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return stems with their toxic shares and number of ``forms``, and words with their shares and ``continuations``.

    Near duplicates and boilerplate inflate counts within a context, so ``support`` sums the counts' square roots.
    """
    support = F.sum(sqrt(_document_frequency())).alias("support")
    words = counts.where(col("level") == WORD).withColumnRenamed("parent", "stem")
    continuation_stats = bigrams.groupBy("word").agg(
        count("*").alias("continuations"), support
    )
    words = scratch.store(words.join(continuation_stats, "word"))
    form_stats = words.groupBy("stem").agg(
        count("*").alias("forms"), F.sum("support").alias("support")
    )
    stems = (
        counts.where(col("level") == STEM)
        .withColumnRenamed("parent", "stem")
        .join(form_stats, "stem")
    )

    def estimate_share(name: str, prior_share: Column) -> Column:
        return _smoothed_toxic_share(
            name,
            least(
                col("support") - sum(LEAVE_ONE_OUT_VARIANTS[name]),
                _document_frequency(name),
            ),
            prior_share,
            prior_odds,
        )

    stems = scratch.store(
        stems.withColumns(
            {
                f"stem_{name}": estimate_share(name, lit(toxic_share))
                for name in LEAVE_ONE_OUT_VARIANTS
            }
        )
    )
    words = words.join(stems.select("stem", *_variant_columns("stem")), "stem")
    shares = {
        f"word_{name}": estimate_share(name, col(f"stem_{name}"))
        for name in LEAVE_ONE_OUT_VARIANTS
    }
    return stems, scratch.store(words.withColumns(shares))


def _smoothed_toxic_share(
    variant: str, trials: Column, prior_share: Column, prior_odds: float
) -> Column:
    """Average the row's toxic share and ``prior_share``, weighted by their posterior probabilities given ``trials``."""
    observed = greatest(
        col("toxic") - LEAVE_ONE_OUT_VARIANTS[variant][1], lit(0)
    ) / greatest(_document_frequency(variant), lit(1))
    observed = least(observed, lit(1.0))
    estimate = (observed * trials + prior_share) / (trials + 1)
    log_likelihood_gain = observed * log(estimate / prior_share) + (1 - observed) * log(
        (1 - estimate) / (1 - prior_share)
    )
    share = prior_share + (estimate - prior_share) / (
        1 + sqrt(trials + 1) * exp(-trials * log_likelihood_gain) / prior_odds
    )
    # Clamp below 1 so that rounding cannot give an n-gram zero probability in ordinary texts.
    return least(share, lit(1 - 1e-9))


def _merge_subtotals(parts: DataFrame, span: int, num_shards: int) -> DataFrame:
    def merge_shard(packed: pa.Table) -> pa.Table:
        return _route_subtotals(
            _unpack_subtotals(packed), packed["shard"][0].as_py(), span, num_shards
        )

    return parts.groupBy("shard").applyInArrow(
        merge_shard, packed_schema(_SUBTOTAL_DTYPES)
    )


def _route_subtotals(
    subtotals: pa.Table, source_shard: int, span: int, num_shards: int
) -> pa.Table:
    """Sum a shard's subtotals per text and pack each sum for the shard that merges it with the rest of the span."""
    sums = dict(
        zip(_SUBTOTAL_DTYPES, map(np.asarray, _sum_subtotals(subtotals).columns))
    )
    return pa.table(
        pack_by_shard(
            assign_merge_shards(sums["document"], source_shard, span, num_shards),
            sums,
            _SUBTOTAL_DTYPES,
        )
    )


def _unpack_subtotals(packed: pa.Table) -> pa.Table:
    return pa.table(unpack_records(packed, _SUBTOTAL_DTYPES))


def _sum_subtotals(subtotals: pa.Table) -> pa.Table:
    grouped = subtotals.group_by(list(_TEXT_DTYPES), use_threads=False)
    return grouped.aggregate([("words", "sum"), ("subtotal", "sum")]).rename_columns(
        list(_SUBTOTAL_DTYPES)
    )


def _pack_weights(weights: DataFrame, num_shards: int) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = {name: np.asarray(batch[name]) for name in _WEIGHT_DTYPES}
            yield pack_by_shard(
                assign_shards(fields["key"], num_shards), fields, _WEIGHT_DTYPES
            )

    return weights.mapInArrow(pack_batches, packed_schema(_WEIGHT_DTYPES))


def _unpack_weights(
    packed_weights: DataFrame, columns: Iterable[str], frequency_cutoff: int = 0
) -> DataFrame:
    dtypes = {name: _WEIGHT_DTYPES[name] for name in columns}

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = unpack_records(batch, dtypes)
            yield pa.record_batch(fields).filter(fields["texts"] > frequency_cutoff)

    return packed_weights.select(*dtypes).mapInArrow(unpack_batches, _schema(dtypes))


def _schema(dtypes: dict[str, type]) -> str:
    sql_types = {np.int32: "int", np.int64: "long", np.float64: "double"}
    return ", ".join(f"`{name}` {sql_types[dtype]}" for name, dtype in dtypes.items())


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _find_count_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the lowest count exceeded by at most ``max_rows`` rows, or 0 if all fit. Avoids a single-task sort."""
    histogram = (
        df.groupBy(count_col).count().toArrow().sort_by([(count_col, "descending")])
    )
    return int(
        np.asarray(histogram[count_col])[np.cumsum(histogram["count"]) > max_rows].max(
            initial=0
        )
    )


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _document_frequency(variant: str = "all") -> Column:
    return col("ordinary") + col("toxic") - sum(LEAVE_ONE_OUT_VARIANTS[variant])


def _variant_columns(level: str) -> list[str]:
    return [f"{level}_{name}" for name in LEAVE_ONE_OUT_VARIANTS]


def _log_odds(share: Column) -> Column:
    return log(share / (1 - share))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], COUNT_BATCH_BYTES)
    )
