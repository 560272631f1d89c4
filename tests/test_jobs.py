"""End-to-end tests for the batch jobs and the CLI."""

import numpy as np
import pytest

from ratingloom.cli import main
from ratingloom.cluster import create_small_dataframe
from ratingloom.jobs import serving
from ratingloom.jobs.reports import export_top_rows, write_summary
from ratingloom.plans.inputs import history
from ratingloom.plans.shared_sql import VALIDATED_LINES_CTES, clean_reviews_sql
from ratingloom.sources.tables import read_table
from tests.comparison import assert_same_rows, sql_rows


def check_test_predictions(rows: list, data_dir: str) -> None:
    ratings_sql = f"WITH {VALIDATED_LINES_CTES} SELECT reviewer_id, asin, weighted_rating FROM ({clean_reviews_sql('accepted_lines')})"
    train, test = (
        sql_rows(
            data_dir, f"{ratings_sql} WHERE rating IS NOT NULL AND bucket {condition}"
        )
        for condition in ("< 70", ">= 85")
    )
    users, products, labels = zip(*train)

    assert_same_rows((row[:3] for row in rows), test)
    assert all(
        (row.prediction is not None)
        == (row.reviewer_id in users and row.asin in products)
        for row in rows
    )
    actual, predicted = np.array(
        [row[2:4] for row in rows if row.prediction is not None]
    ).T
    assert np.linalg.norm(actual - predicted) < 0.8 * np.linalg.norm(
        actual - np.mean(labels)
    )


def test_error_messages_identify_missing_inputs(spark, small_dir, tmp_path, capsys):
    with pytest.raises(FileNotFoundError, match="no processed reviews"):
        serving.evaluate(spark, small_dir)
    assert main(["evaluate", "--model", str(tmp_path)]) == 1
    assert "no model" in capsys.readouterr().err
    assert main(["recommend", "--model", small_dir]) == 1
    assert "at least one user" in capsys.readouterr().err


def test_export_overwrites_file_with_title_and_ranked_rows(spark, tmp_path):
    counts_df = create_small_dataframe(
        spark,
        [("b", 2), ("none", None), ("a", 2), ("c", 10)],
        "asin string, review_count bigint",
    )
    path = tmp_path / "new" / "top.txt"
    export_top_rows(counts_df, str(path), title="An older, longer export")
    export_top_rows(counts_df, str(path), n=2, ascending=True, title="Fewest")
    assert path.read_text().splitlines() == [
        "# Fewest",
        "",
        "rank  asin  review_count",
        "   1     a             2",
        "   2     b             2",
    ]


def test_summary_is_written_when_metrics_are_unavailable(spark, tmp_path):
    ratings = [("u", "p", 4.256), ("v", "p", None)]
    reviews_df = create_small_dataframe(
        spark, ratings, "reviewer_id string, asin string, rating double"
    )
    predictions_df = create_small_dataframe(
        spark, [(4.0, None)], "weighted_rating double, prediction double"
    )
    write_summary(reviews_df, predictions_df, str(tmp_path / "summary.md"))
    lines = (tmp_path / "summary.md").read_text().splitlines()
    assert {
        "- Users: 2",
        "- Mean rating: 4.26",
        "- RMSE: n/a",
        "- Coverage: 0.0000",
    } <= set(lines)
