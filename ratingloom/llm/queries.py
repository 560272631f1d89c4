"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ratingloom.llm.documents import repartition_documents
from ratingloom.llm.impact_search import exact_top_k, quantize_embedding
from ratingloom.llm.jaccard_join import similarity_classes
from ratingloom.llm.licenses import scan_licenses
from ratingloom.llm.line_dedup import drop_common_lines
from ratingloom.llm.mixing import cyclic_weights, mix_sources
from ratingloom.llm.nearest_neighbors import build_index
from ratingloom.llm.packing import pack_documents, tokenizer_file
from ratingloom.llm.secret_scan import (
    PATTERNS,
    TAGGER_KIND,
    find_secrets,
    train_secret_tagger,
)
from ratingloom.llm.tables import read_corpus_table
from ratingloom.llm.toxicity import fit_toxicity_model

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
# Vector searches return this many neighbors for every vector whose id is a multiple of QUERY_STRIDE.
NUM_NEIGHBORS = 20
QUERY_STRIDE = 20
QUANTIZATION_SCALE = 64


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a 5-gram Jaccard similarity of 0.8 or more."""
    return similarity_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def exact_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbors by inner product for every 20th vector, with components quantized to 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantized = vectors.withColumn(
        "embedding", quantize_embedding("embedding", QUANTIZATION_SCALE)
    )
    return exact_top_k(_query_vectors(quantized), quantized, NUM_NEIGHBORS)


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbors by inner product for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(_query_vectors(vectors), NUM_NEIGHBORS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-pattern counts and a digest of the regex matches."""
    tagger = train_secret_tagger(read_corpus_table(spark, data_dir, "documents"))
    scanned = find_secrets(_read_documents(spark, data_dir), tagger, whole_matches=True)
    counts = (
        size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind, _, _ in PATTERNS
    )
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != TAGGER_KIND)
    digest = sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, _format_spans(col("secrets")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A quarter of the labels are held out for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)
    scored = model.with_scores(_read_documents(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score"
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights 1, 2, 3, 1, ... in name order."""
    weights = cyclic_weights(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return mix_sources(_read_documents(spark, data_dir), weights).report()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return piece_checksums(
        pack_documents(_read_documents(spark, data_dir), tokenizer_file(TOKENIZER))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license whose text each document matches, and the licenses it declares."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    deduplicated = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    return pieces.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_corpus_table(spark, data_dir, "documents"))


def _query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)


def _filter_spans(kind: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
