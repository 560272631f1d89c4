"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row document lines line key position dropped size words queue weight copies repeat place digest
bucket block path slot bits score partition links class_id set_id count is_toxic _salt _hot_key _range""".split()


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def preserves_conflicting_columns(row) -> bool:
    return all(
        row[name] == f"my {name}" for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    )


def words(rng: random.Random, count: int, vocabulary: int = 100_000) -> list[str]:
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkn")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            ).fetchall()
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
