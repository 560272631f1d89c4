"""Command-line interface: ``python -m ratingloom run|train|recommend|evaluate``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import create_small_dataframe
from ratingloom.jobs import serving
from ratingloom.jobs.full_run import run_pipeline
from ratingloom.jobs.training import tune_and_save
from ratingloom.operators.recommend import DEFAULT_TOP_K
from ratingloom.session import build_session
from ratingloom.sources.text_reports import render_table
from ratingloom.sources.versions import read_published_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ratingloom").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    run_pipeline(spark, args.data, args.model, args.as_of)
    _print_table(
        read_published_table(spark, args.model, "segments/centers"), "Segments"
    )
    _print_table(read_published_table(spark, args.model, "metrics"), "Test metrics")
    _print_table(
        read_published_table(spark, args.model, "sample_recommendations"),
        "For the most active users",
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    tune_and_save(spark, args.data, args.model, args.as_of)
    _print_table(read_published_table(spark, args.model, "tuning"), "Cross-validation")
    _print_table(read_published_table(spark, args.model, "metrics"), "Test metrics")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    users = [(user_id, None) for user_id in args.user_id] + [
        (None, key) for key in args.reviewer_id
    ]
    if not users:
        raise ValueError("Name at least one user with --user-id or --reviewer-id.")
    requests = create_small_dataframe(
        spark,
        [(request_id, *user, None) for request_id, user in enumerate(users, start=1)],
        "request_id bigint, user_id bigint, reviewer_id string, num_recs int",
    )
    _print_table(
        serving.recommend(spark, args.model, requests, args.count, args.reviews),
        "Recommendations",
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_table(
        serving.evaluate(spark, args.model, args.reviews),
        "Test metrics by user activity",
    )


def _print_table(small_df: DataFrame, title: str) -> None:
    rows = small_df.orderBy(*small_df.columns).collect()
    print(render_table(small_df.columns, rows, title))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingloom", description="Review analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, trains_model: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--model", required=True, help="location of the model and of its tables"
        )
        if trains_model:
            subparser.add_argument(
                "--data", required=True, help="JSON-lines file, or a folder of them"
            )
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=datetime.now(UTC).date(),
                help="day up to which the age of a review is counted (default: today)",
            )
        else:
            subparser.add_argument(
                "--reviews",
                help="reviews to use instead of those stored with the model",
            )
        return subparser

    add_command(
        "run",
        _run,
        "build reports, segments and the default model from raw files",
        trains_model=True,
    )
    add_command(
        "train",
        _train,
        "tune a model on raw files by cross-validation",
        trains_model=True,
    )
    add_command(
        "evaluate",
        _evaluate,
        "measure a stored model on the test split",
        trains_model=False,
    )
    recommend_parser = add_command(
        "recommend",
        _recommend,
        "list unseen products for some users",
        trains_model=False,
    )
    recommend_parser.add_argument(
        "--user-id", type=int, nargs="+", default=[], help="numeric ids of users"
    )
    recommend_parser.add_argument(
        "--reviewer-id", nargs="+", default=[], help="keys of users"
    )
    recommend_parser.add_argument(
        "--count", type=int, default=DEFAULT_TOP_K, help="products per user"
    )
    return parser
