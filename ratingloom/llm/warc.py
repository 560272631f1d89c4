"""Convert legacy ARC archives to WARC 1.1 and read WARC files."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    overlay,
    regexp_replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from ratingloom.cluster import checkpoint
from ratingloom.llm.archive_files import read_archives, split_http, write_archives
from ratingloom.operators.joins import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Maps `read_warc` output columns to WARC header fields.
FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "refers_to": "warc-refers-to",
    "block_digest": "warc-block-digest",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
    "content_type": "content-type",
}


def convert_to_warc(
    arc_records: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    precedence: Sequence[Column | str] = ("date",),
) -> None:
    """Write one WARC record for each row of :func:`~ratingloom.llm.arc.read_arc` into a new folder.

    Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, malformed lines and corruption
    markers to ``metadata``, and everything else to ``resource``. Complete responses with identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence``, then record id, keeps its
    payload and the others become ``revisit`` records that refer to it. Record ids are name-based UUIDs
    derived from file name, position, URL and date, so they are stable across runs.

    Payloads may be empty or of any length, and null is treated as empty. Other null fields are omitted
    from the header, except that a missing or invalid date defaults to the Unix epoch. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces archives with no records.
    """
    records = _add_warc_metadata(arc_records, precedence, min_revisit_bytes)
    original = F.min(struct("precedence", "record_id", "url", "date")).alias("original")
    payloads = (
        records.dropna(subset="shared_digest")
        .groupBy("shared_digest")
        .agg(original, count("*").alias("copies"))
    )
    duplicates = checkpoint(payloads.filter(col("copies") > 1))
    # Records that cannot be revisits use their record id as the join key to avoid skew on null keys.
    keyed = records.withColumn("shared_digest", coalesce("shared_digest", "record_id"))
    joined = lookup_join(keyed, duplicates, "shared_digest", row_count="copies")
    write_archives(_serialize_records(joined), folder, ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` as one row per record, with :data:`FIELDS`, ``http_head`` and ``payload``."""
    header_schema = ", ".join(f"{name} string" for name in FIELDS)
    return read_archives(
        spark, path, parse_warc, f"{header_schema}, http_head binary, payload binary"
    )


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one decompressed WARC file. Raise ``ValueError`` if it is malformed."""
    while line := stream.readline():
        if line.isspace():
            continue
        header = {}
        while field := stream.readline().rstrip(b"\r\n"):
            name, _, value = field.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip(" \t")
        length = header.get("content-length", "")
        if not line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"Not a WARC record: {line[:80]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(
                f"The file ends within record {header.get('warc-record-id')}."
            )
        is_http = header.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        yield {name: header.get(field) for name, field in FIELDS.items()} | {
            "http_head": http_head,
            "payload": payload,
        }


def _add_warc_metadata(
    arc_records: DataFrame, precedence: Sequence[Column | str], min_revisit_bytes: int
) -> DataFrame:
    """Derive the WARC record id, timestamp, type and digest for each ARC record."""
    http_head, payload = (coalesce(name, lit(b"")) for name in ("http_head", "payload"))
    is_http = F.length(http_head) > 0
    record_type = (
        when(col("problem").isin("malformed", "damaged"), "metadata")
        .when(col("url").startswith("filedesc:"), "warcinfo")
        .when(is_http | col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    content_type = coalesce(
        when(is_http, "application/http; msgtype=response"), declared_type
    )
    record_key = concat_ws(
        " ", substring_index("file", "/", -1), "position", "url", "date"
    )
    with_metadata = arc_records.select(
        struct(*precedence).alias("precedence"),
        record_type.alias("record_type"),
        _name_based_uuid(record_key).alias("record_id"),
        _warc_date(col("date")).alias("date"),
        regexp_replace("url", r"\s", "%20").alias("url"),
        when(~col("ip").isin("0.0.0.0", "-"), col("ip")).alias("ip"),
        coalesce(content_type, lit("application/octet-stream")).alias("content_type"),
        when(col("problem") == "truncated", "unspecified").alias("truncated"),
        http_head.alias("http_head"),
        payload.alias("payload"),
        _digest(payload).alias("payload_digest"),
    )
    is_complete_response = (col("record_type") == "response") & col(
        "truncated"
    ).isNull()
    can_deduplicate = is_complete_response & (F.length("payload") >= min_revisit_bytes)
    return with_metadata.withColumn(
        "shared_digest", when(can_deduplicate, col("payload_digest"))
    )


def _warc_date(arc_date: Column) -> Column:
    """Convert an ARC date (``yyyyMMddHHmmss`` in UTC, possibly truncated or with fractional seconds) to ISO 8601."""
    formatted = regexp_replace(
        rpad(arc_date, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    is_valid = formatted.try_cast("timestamp_ntz").isNotNull()
    return when(is_valid, concat(formatted, lit("Z"))).otherwise(UNKNOWN_DATE)


def _name_based_uuid(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace, formatted as a WARC record id."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = overlay(overlay(digest, lit("5"), 13), variant, 17)
    return regexp_replace(
        uuid_hex, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _serialize_records(records: DataFrame) -> DataFrame:
    is_revisit = col("original.record_id") != col("record_id")
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    has_target = col("record_type").isin("response", "resource")
    header = _build_header(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": when(has_target, col("url")),
            "WARC-IP-Address": when(has_target, col("ip")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
            "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
            "WARC-Truncated": col("truncated"),
            "WARC-Payload-Digest": when(has_target, col("payload_digest")),
            "WARC-Block-Digest": _digest(col("block")),
            "Content-Type": col("content_type"),
            "Content-Length": F.length("block").cast("string"),
        }
    )
    return records.withColumn("block", block).select(
        concat(header, "block", lit(b"\r\n\r\n")).alias("record")
    )


def _build_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header: the version line, one line per non-null field, and a blank line."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")
