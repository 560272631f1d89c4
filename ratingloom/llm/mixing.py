"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the source's
target. Merging the queues by finish time produces a stream that has the target proportions in every
segment, not just overall. The stream ends when the word budget is exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnan,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint
from ratingloom.llm.documents import (
    document_key,
    text_or_empty,
    flatten_row,
    join_decisions,
)
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.ranking import add_row_number, add_running_total


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mix of sources.

    ``queued`` has every document with its ``size``, ``source_size`` and ``target``. ``stream`` has one
    row per sampled copy of a document, with ``doc_id``, ``source``, ``epoch``, ``finish_time``, ``words``
    and ``words_so_far``, which defines the training order.
    """

    queued: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return one row per input row, with its sample count (``copies``) and total words sampled (``taken``)."""
        df = self.queued.join(self._copies(), "document", "left").fillna({"copies": 0})
        sampled_words = (col("size") * col("copies")).alias("taken")
        return _repeat_rows(df, "row_count").select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the sampled documents unchanged, repeated once per occurrence in the mix."""
        sampled_docs = join_decisions(
            docs, _document_key(), checkpoint(self._copies()), "inner"
        )
        return flatten_row(_repeat_rows(sampled_docs, "copies"), {})

    def _copies(self) -> DataFrame:
        return self.stream.groupBy("document").agg(count("*").alias("copies"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_share`` times the total word count, allocated by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others
    by weight. Documents are never split, so a source deviates from its target by about one document. The
    result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. Null
    and blank texts have size 0 and are never sampled; long texts count in full. Rows with the same
    ``doc_id`` (null-safe), ``source`` and ``text`` are queued together. Ties in finish time are broken by
    source. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = checkpoint(
        docs.groupBy(_document_key(), "source", word_count("text").alias("size")).agg(
            count("*").alias("row_count")
        )
    ).withColumns({"queue": _source_key(), "words": col("size") * col("row_count")})
    sources = checkpoint(_compute_source_weights(doc_sizes, weights, max_epochs))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = least("limit", col("weight") * _words_per_weight(sources, budget))
    targets = sources.select(
        "queue", "documents", "source_size", target.alias("target")
    )

    queued = lookup_join(doc_sizes, targets, "queue", row_count="documents")
    scheduled = _finish_times(
        queued.filter("words > 0 AND target > 0"), max_epochs, seed
    )
    merged = add_running_total(
        scheduled,
        "words",
        ["finish_time", "queue", "epoch", "document"],
        "words_so_far",
    )
    stream = merged.filter(col("words_so_far") <= budget).drop("queue")
    return Mix(
        queued.withColumn("doc_id", col("document.doc_id")),
        stream.select("document.doc_id", "*"),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = add_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("place") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def _document_key() -> Column:
    return document_key("source", "text")


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return coalesce(concat(lit("source "), "source"), lit("unnamed"))


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn("repeat", explode(sequence(lit(1), count_col))).drop("repeat")


def _compute_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("queue").agg(
        F.sum("words").alias("source_size"), count("*").alias("documents")
    )
    positive_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = positive_weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    limit = (col("source_size") * max_epochs).cast("double")
    return (
        source_sizes.join(source_weights, "queue", "left")
        .fillna({"weight": 0.0})
        .withColumn("limit", limit)
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling: repeatedly redistribute the budget capped sources cannot use."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("limit") <= col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0.0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _finish_times(queued: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute virtual finish times. All epochs share one shuffled order to maximize the gap between a document's repeats."""
    shuffled = queued.withColumn("lot", xxhash64(lit(seed), "document"))
    running_totals = add_running_total(
        shuffled, "words", ["lot", "document"], "sent", restart_by=["queue"]
    )
    epochs = running_totals.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    finish_time = (col("epoch") * col("source_size") + col("sent")) / col("target")
    return epochs.select(
        "document",
        "source",
        "queue",
        "epoch",
        finish_time.alias("finish_time"),
        "words",
    )
