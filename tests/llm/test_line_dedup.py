"""Tests for line deduplication against reference SQL and hand-computed results."""

import re

import pytest
from ratingloom.llm import queries, queries_sql
from ratingloom.llm.line_dedup import drop_common_lines
from tests.llm.corpus import assert_matches_sql, make_documents, get_query_plan


def test_query_matches_sql_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.DEDUPLICATED_LINES)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df, capsys))


def test_thresholds_are_inclusive(spark):
    docs_df = make_documents(spark, ["ten\nab\nnine"] * 9 + ["ten\nab"])
    assert {row.text for row in drop_common_lines(docs_df, min_length=3).collect()} == {
        "ab\nnine",
        "ab",
    }


def test_empty_table(spark):
    assert drop_common_lines(make_documents(spark, [])).collect() == []
