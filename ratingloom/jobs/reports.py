"""Human-readable reports. Only the rows that are rendered are collected to the driver."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from ratingloom.cluster import checkpoint, run_concurrently, create_small_dataframe
from ratingloom.operators import reports
from ratingloom.operators.evaluation import METRICS, prediction_metrics
from ratingloom.operators.ranking import top_n
from ratingloom.sources.filesystem import write_text
from ratingloom.sources.text_reports import render_number, render_sections, render_table

CHART_TABLES = {
    "rating_distribution": reports.rating_distribution,
    "monthly_trend": reports.monthly_trend,
    "rating_by_verified": reports.rating_by_verified,
    "length_histogram": reports.length_histogram,
}


def write_chart_tables(reviews: DataFrame, output_dir: str) -> None:
    """Write the data for the four standard charts to a new directory."""

    def write_chart_table(name: str) -> None:
        CHART_TABLES[name](reviews).write.parquet(f"{output_dir}/{name}")

    run_concurrently(
        reviews.sparkSession,
        *(partial(write_chart_table, name) for name in CHART_TABLES),
    )


def export_top_rows(
    df: DataFrame,
    path: str,
    n: int = 10,
    sort_column: str = "review_count",
    ascending: bool = False,
    title: str | None = None,
) -> DataFrame:
    """Write the top ``n`` rows by ``sort_column`` to a single text file and return them with their ``rank``.

    In either direction, nulls sort last and ties are broken by the first column in ascending order.
    """
    sort_order = (
        asc_nulls_last(sort_column) if ascending else desc_nulls_last(sort_column)
    )
    return _write_ranking(top_n(df, n, [sort_order, df.columns[0]]), path, title)


def write_product_rankings(
    reviews: DataFrame, output_dir: str, n: int = 10
) -> DataFrame:
    """Write ``most_reviewed.txt`` and ``top_rated.txt`` and return their union, labeled by the ``ranking`` column."""
    products = checkpoint(reports.product_ratings(reviews))

    def write_report(name: str, ranking: DataFrame, title: str) -> DataFrame:
        return _write_ranking(ranking, f"{output_dir}/{name}.txt", title).select(
            lit(name).alias("ranking"), "*"
        )

    by_count = write_report(
        "most_reviewed",
        reports.most_reviewed(products, n),
        f"The {n} products with the most ratings",
    )
    by_mean = write_report(
        "top_rated",
        reports.top_rated(products, n),
        f"The {n} best rated products with more than {reports.TOP_RATED_SUPPORT} ratings",
    )
    return by_count.unionByName(by_mean)


def write_summary(
    reviews: DataFrame, test_predictions: DataFrame, path: str
) -> DataFrame:
    """Write dataset statistics and test metrics as Markdown and return them as a single unrounded row."""
    spark = reviews.sparkSession
    stats_df = reports.dataset_summary(reviews)
    metrics_df = prediction_metrics(test_predictions).select(*METRICS)
    stats, metrics = run_concurrently(spark, stats_df.first, metrics_df.first)
    sections = {
        "Data set statistics": {
            "Users": render_number(stats.total_users),
            "Products": render_number(stats.total_products),
            "Reviews": render_number(stats.total_ratings),
            "Mean rating": render_number(stats.avg_rating, 2),
        },
        "Model on the test split": {
            "RMSE": render_number(metrics.rmse, 4),
            "MAE": render_number(metrics.mae, 4),
            "Coverage": render_number(metrics.coverage, 4),
            "Joint hit rate": render_number(metrics.joint_hit_rate, 4),
        },
    }
    write_text(spark, path, render_sections("Recommender summary", sections))
    return create_small_dataframe(
        spark,
        [(*stats, *metrics)],
        f"{stats_df.schema.toDDL()}, {metrics_df.schema.toDDL()}",
    )


def _write_ranking(ranking: DataFrame, path: str, title: str | None) -> DataFrame:
    arrow_table = ranking.toArrow().sort_by("rank")
    rows = [list(row.values()) for row in arrow_table.to_pylist()]
    write_text(
        ranking.sparkSession, path, render_table(arrow_table.column_names, rows, title)
    )
    return ranking.sparkSession.createDataFrame(arrow_table, ranking.schema)
