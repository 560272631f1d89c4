"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``,
including extra columns, regardless of their names or null values. Every stage reads texts without
truncation, breaks ties as documented by its operator, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from ratingloom.cluster import new_output_dir
from ratingloom.llm.documents import repartition_documents, flatten_row
from ratingloom.llm.jaccard_join import drop_near_duplicates
from ratingloom.llm.line_dedup import drop_common_lines
from ratingloom.llm.mixing import cyclic_weights, mix_sources
from ratingloom.llm.packing import pack_documents, tokenizer_file
from ratingloom.llm.queries import SOURCE_WEIGHTS, TOKENIZER, TOXICITY_THRESHOLD
from ratingloom.llm.tables import read_corpus_table
from ratingloom.llm.toxicity import drop_toxic, fit_toxicity_model
from ratingloom.sources.versions import write_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``.

    The result depends only on the full text, so duplicate rows are treated alike. Null and empty texts are kept.
    """
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(repartition_documents(docs), model, TOXICITY_THRESHOLD)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no removed lines, such as those with
    null text, are unchanged. Duplicate rows count as one document.
    """
    cleaned = drop_common_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = col("n_dropped") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("text"))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return flatten_row(cleaned, {"text": text, "n_chars": n_chars})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Repeated rows count as duplicates, as do all null and empty texts. Rows with a null id are kept.
    """
    return drop_near_duplicates(repartition_documents(docs))


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to three times so that sources are weighted 1, 2, 3, 1, ... in name order.

    The null source sorts last. Documents without words are dropped, and duplicate rows are sampled equally often.
    """
    return mix_sources(
        repartition_documents(docs), cyclic_weights(docs, SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return the chunks of 1,024-token sequences with their ids.

    A null or empty text yields only the separator token. A long text spans multiple sequences.
    """
    chunks = pack_documents(repartition_documents(docs), tokenizer_file(TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    output_dir = new_output_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
