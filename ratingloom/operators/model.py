"""The collaborative-filtering model: one latent factor vector per user and per product."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ratingloom.functions.vectors import dot
from ratingloom.operators.dictionaries import ITEM, USER, Side
from ratingloom.operators.joins import lookup_join_all


@dataclass(frozen=True)
class FactorModel:
    """Distributed user and item factor tables. The dot product of their ``features`` predicts a weighted rating.

    ``users`` has ``user_id``, ``reviewer_id`` and ``features``; ``items`` has ``item_id``, ``asin``
    and ``features``.
    """

    users: DataFrame
    items: DataFrame

    @classmethod
    def from_ids(
        cls, users: DataFrame, items: DataFrame, dictionaries: DataFrame
    ) -> FactorModel:
        """Build a model from two (id, vector) tables and the dictionaries that map ids to source keys."""

        def with_keys(factors: DataFrame, side: Side) -> DataFrame:
            return (
                side.of(dictionaries)
                .select(side.id, side.key)
                .join(factors.toDF(side.id, "features"), side.id)
            )

        return cls(with_keys(users, USER), with_keys(items, ITEM))

    def predict(self, pairs: DataFrame, drop_cold: bool = False) -> DataFrame:
        """Add the model's ids and a ``prediction`` to rows with ``reviewer_id`` and ``asin``.

        Cold-start pairs, whose user or product is not in the model, get a null prediction, or are
        dropped if ``drop_cold`` is set.
        """
        return predict_pairs(pairs, self.lookups, drop_cold)

    @cached_property
    def lookups(self) -> list[tuple[DataFrame, str]]:
        """The factor tables and their join keys, for :func:`predict_pairs`. Cached so each is measured only once."""
        tables = ((self.users, USER), (self.items, ITEM))
        return [
            (table.withColumnRenamed("features", f"_{side.name}"), side.key)
            for table, side in tables
        ]

    def by_side(self) -> DataFrame:
        """Union both factor tables into one with ``side``, ``id``, ``source_key`` and ``features``."""
        return USER.labelled(self.users).unionByName(ITEM.labelled(self.items))

    def renumbered(self, dictionaries: DataFrame) -> FactorModel:
        """Remap the factors to the ids in ``dictionaries``, which must contain all of the model's keys."""

        def with_ids(factors: DataFrame, side: Side) -> DataFrame:
            return (
                factors.drop(side.id)
                .join(side.of(dictionaries), side.key)
                .select(side.id, side.key, "features")
            )

        return FactorModel(with_ids(self.users, USER), with_ids(self.items, ITEM))


def predict_pairs(
    pairs: DataFrame, lookups: list[tuple[DataFrame, str]], drop_cold: bool = False
) -> DataFrame:
    """Score pairs as in :meth:`FactorModel.predict`, using a model's ``lookups`` or the subset the pairs need."""
    with_factors = lookup_join_all(
        pairs.drop(USER.id, ITEM.id), lookups, "inner" if drop_cold else "left"
    )
    return with_factors.withColumn("prediction", dot("_user", "_item")).drop(
        "_user", "_item"
    )
