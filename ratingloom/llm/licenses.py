"""Detect licenses by the digest of their canonical form, using only DataFrame functions.

The canonical form follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and spelling variants are ignored. All other words are significant, so a license with a
changed or added condition does not match the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_set,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from ratingloom.cluster import checkpoint
from ratingloom.llm.documents import text_or_empty
from ratingloom.llm.license_catalog import known_licenses
from ratingloom.operators.joins import lookup_join

# Maps words that are equivalent in a license to their canonical spelling.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Compounds that are also written as one word.
COMPOUNDS = ["non commercial", "non infringement", "per cent", "sub license"]

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"
# Require a symbol or a year after "copyright", since a wrapped sentence may also begin a line with that word.
COPYRIGHT_LINE = rf"^{_NON_ALPHANUMERIC}*?(?:©|\(c\)\s*\d{{4}}|copyright\b(?:\s*(?:©|\(c\)|[<\[{{])|.*\b(?:19|20)\d\d\b))"
LIST_MARKER = rf"^{_NON_ALPHANUMERIC}*+(?:\d{{1,2}}|[a-h]|i{{1,3}})[.)]\s+(?=\p{{L}})"
# This line belongs to the copyright statement above a license, not to the license.
RIGHTS_RESERVED = "all rights reserved"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each full ``text``, and each of its lines, against the digests of known licenses.

    ``catalog`` has ``license_id`` and ``text``, and defaults to the built-in catalog. The result has
    ``doc_id``, the SHA-256 ``text_digest`` of the canonical text, ``text_license`` if the full text is
    a known license, and ``licenses``: the sorted ids of the full-text match and all one-line notices.

    Null and empty texts get the digest of the empty string and no license; long texts are not truncated.
    Rows are deduplicated by ``doc_id`` (null-safe) and canonical text. Catalog entries with the same
    canonical text resolve to the smallest id. Other columns are ignored, and empty input returns no rows.
    """
    license_digests = _known_digests(
        known_licenses(docs.sparkSession) if catalog is None else catalog
    )
    texts = _with_digest(docs.select("doc_id", "text"))
    line_digests = transform(array_distinct("lines"), _digest)
    candidates = texts.select(
        "doc_id",
        "text_digest",
        posexplode(array_prepend(line_digests, col("text_digest"))).alias(
            "place", "digest"
        ),
    )
    is_full_text = col("place") == 0
    matches = lookup_join(candidates, license_digests, "digest").filter(
        is_full_text | col("license_id").isNotNull()
    )
    return matches.groupBy("doc_id", "text_digest").agg(
        F.min(when(is_full_text, col("license_id"))).alias("text_license"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )


def _known_digests(catalog: DataFrame) -> DataFrame:
    digests = _with_digest(catalog.select("license_id", "text").dropna())
    unique_digests = digests.groupBy(col("text_digest").alias("digest")).agg(
        F.min("license_id").alias("license_id")
    )
    return checkpoint(unique_digests).filter(col("digest") != _digest(lit("")))


def _with_digest(texts: DataFrame) -> DataFrame:
    """Add the non-empty canonical ``lines`` and their combined ``text_digest``, which ignores line breaks."""
    lowercased = replace(lower(text_or_empty()), lit("&"), lit(" and "))
    texts = texts.withColumn(
        "lines", array_remove(transform(split(lowercased, "\n"), _canonical_line), "")
    )
    license_lines = array_remove("lines", RIGHTS_RESERVED)
    lines_to_hash = when(size(license_lines) > 0, license_lines).otherwise(col("lines"))
    return texts.withColumn("text_digest", _digest(array_join(lines_to_hash, " ")))


def _canonical_line(line: Column) -> Column:
    words = array_remove(
        split(regexp_replace(line, LIST_MARKER, ""), f"{_NON_ALPHANUMERIC}+"), ""
    )
    return when(line.rlike(COPYRIGHT_LINE), "").otherwise(
        array_join(transform(words, _normalize_spelling), " ")
    )


def _normalize_spelling(word: Column) -> Column:
    spelling_map = map_from_arrays(
        lit(list(EQUIVALENT_WORDS)), lit(list(EQUIVALENT_WORDS.values()))
    )
    # Check `isin` first: it probes a hash set, whereas a map lookup is a linear scan.
    return when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(word)


def _digest(canonical_text: Column) -> Column:
    for compound in COMPOUNDS:
        canonical_text = replace(
            canonical_text, lit(compound), lit(compound.replace(" ", ""))
        )
    return sha2(canonical_text, 256)
