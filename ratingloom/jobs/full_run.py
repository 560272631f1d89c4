"""End-to-end pipeline from raw files to reports, segments and an evaluated model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import run_concurrently
from ratingloom.jobs.ingest import write_intake
from ratingloom.jobs.model_table import write_model_table
from ratingloom.jobs.reports import write_chart_tables
from ratingloom.jobs.segments import write_segments
from ratingloom.jobs.training import write_test_results
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.recommend import recommend_for_most_active
from ratingloom.operators.segments import SWEEP_COUNTS
from ratingloom.operators.splits import DEFAULT_SPLIT, TRAIN, Split
from ratingloom.operators.training import DEFAULT_SETTINGS, AlsSettings, RatingMatrix
from ratingloom.sources.intake import accepted_reviews
from ratingloom.sources.models import write_model
from ratingloom.sources.versions import VersionedFolder


def run_pipeline(
    spark: SparkSession,
    source: str,
    location: str,
    as_of: date,
    settings: AlsSettings = DEFAULT_SETTINGS,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Process the JSON-lines files at ``source`` and return the test predictions with each user's segment.

    All outputs are published as a single version at ``location``, which can also be loaded as a model:
    ``intake``, ``model_table``, ``dictionaries``, ``reports``, ``segments``, the two factor tables,
    ``predictions``, ``metrics`` and ``sample_recommendations``. The raw files are parsed once, and
    independent steps run concurrently.
    """
    with VersionedFolder(spark, location).publish() as version_dir:
        reviews = accepted_reviews(
            write_intake(spark, source, f"{version_dir}/intake", as_of)
        )
        fitted_model, members, (feature_table, dictionaries), _ = run_concurrently(
            spark,
            lambda: RatingMatrix.of(split.rows(reviews, TRAIN)).fit(settings),
            lambda: write_segments(
                reviews, f"{version_dir}/segments", compared_counts=SWEEP_COUNTS
            ),
            lambda: write_model_table(reviews, version_dir),
            lambda: write_chart_tables(reviews, f"{version_dir}/reports"),
        )
        model = write_model(fitted_model.renumbered(dictionaries), version_dir)
        predictions, _ = run_concurrently(
            spark,
            lambda: write_test_results(model, feature_table, version_dir, split),
            lambda: recommend_for_most_active(model, feature_table).write.parquet(
                f"{version_dir}/sample_recommendations"
            ),
        )
    return lookup_join(
        predictions,
        members.selectExpr("reviewer_id", "int(segment_id) AS segment"),
        "reviewer_id",
    )
