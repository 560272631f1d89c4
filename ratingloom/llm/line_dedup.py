"""Remove boilerplate lines shared by many documents, using only DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from ratingloom.cluster import checkpoint
from ratingloom.llm.documents import (
    WHITE_SPACE,
    document_key,
    text_or_empty,
    flatten_row,
    join_decisions,
)
from ratingloom.operators.joins import lookup_join

# Use two 64-bit hashes, because a single one would have collisions at a trillion lines.
LINE_HASH = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every ``text``.

    Lines are split on line feeds and compared by a normalized key, with whitespace trimmed and A-Z
    lowercased. Lines whose key is shorter than ``min_length`` are always kept. Only hashes and positions
    are aggregated and joined; each text is then rebuilt within its own row.

    Every input row is returned with all its columns, plus the filtered ``text``, the original ``n_lines``
    and ``n_dropped``, which overwrite columns of the same name. A null or empty text counts as one empty
    line, and a text with every line removed becomes empty. Rows with the same ``doc_id`` (null-safe) and
    ``text`` count as one document. Texts may have any length, and empty input returns no rows.
    """
    doc_key = document_key("text")
    lines = checkpoint(_hashed_lines(docs.select(doc_key, "text"), min_length))
    line_counts = lines.groupBy(*LINE_HASH).agg(
        count_distinct("document").alias("documents"), count("*").alias("occurrences")
    )
    common_lines = checkpoint(
        line_counts.filter(col("documents") >= min_documents).drop("documents")
    )
    matches = lookup_join(
        lines, common_lines, LINE_HASH, "inner", row_count="occurrences"
    )
    dropped_positions = checkpoint(
        matches.groupBy("document").agg(collect_set("position").alias("dropped"))
    )
    return _reassemble(join_decisions(docs, doc_key, dropped_positions, "left"))


def _split_lines(text: Column | str) -> Column:
    return split(text_or_empty(text), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(
        "document", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length("line") == length("line")
    line_key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(LINE_HASH)
    )
    return trimmed.withColumn("key", line_key).select("document", "position", *hashes)


def _reassemble(df: DataFrame) -> DataFrame:
    df = df.withColumns(
        {
            "lines": _split_lines("row.text"),
            "dropped": coalesce("dropped", array().cast("array<int>")),
        }
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    output_columns = {
        "text": array_join(
            transform(retained_positions, lambda position: get("lines", position)), "\n"
        ),
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("dropped").cast("long"),
    }
    return flatten_row(df, output_columns)
