"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

STREAM_BATCH_BYTES = 64 * 1024**3

REVIEW_FIELDS = {
    "reviewer_id": "string",
    "asin": "string",
    "overall": "double",
    "review_text": "string",
    "summary": "string",
    "unix_review_time": "bigint",
    "verified": "boolean",
}
_REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_FIELDS.items()
)

SCHEMAS = {
    "reviews": f"review_id bigint, {_REVIEW_SCHEMA}",
    "review_feed": f"event_id bigint, received_at timestamp, {_REVIEW_SCHEMA}",
    "review_lines": "file_name string, raw_line string",
    "rec_requests": "request_id bigint, requested_at timestamp, user_id bigint, reviewer_id string, num_recs int",
    "user_factors": "user_id bigint, reviewer_id string, features array<float>",
    "item_factors": "item_id bigint, asin string, features array<float>",
    "segment_centers": (
        "segment_id bigint, center_rating double, center_sentiment double, "
        "center_engagement double, center_count double"
    ),
    "opinion_words": "word string, polarity string",
    "stop_words": "word string",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, limited to roughly ``batch_bytes`` per micro-batch."""
    # The streaming source requires a literal path to be a directory, whereas a glob also matches a single file.
    path_glob = table_path(base_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )
