"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame
from ratingloom.plans import features, reports, text
from ratingloom.plans.inputs import history
from ratingloom.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_partial_aggregation(spark, small_dir, plan_of):
    plan = plan_of(reports.most_active_users(spark, small_dir))
    assert (
        "ReadSchema: struct<reviewer_id:string,overall:double,review_text:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(review_text)]" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
