"""Reader for ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from ratingloom.llm.archive_files import DamagedMemberError, read_archives, split_http

RECORD_SCHEMA = (
    "position long, version int, url string, ip string, date string, content_type string, "
    "status string, checksum string, location string, http_head binary, payload binary, problem string"
)

# Record header patterns by version. URLs in old crawls may contain spaces, so the remaining fields delimit the URL.
_COMMON_HEADER_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>\S+)"
)
_V2_HEADER_FIELDS = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+"
HEADER_LINES = {
    1: re.compile(rf"{_COMMON_HEADER_FIELDS} (?P<length>\d{{1,10}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_HEADER_FIELDS} {_V2_HEADER_FIELDS} (?P<length>\d{{1,10}})", re.ASCII
    ),
}
MAX_HEADER_BYTES = 2**16
READ_BYTES = 2**24


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files (versions 1 and 2) under ``path``, one row per record.

    ``position`` is the record's offset in the decompressed file. Each block is read to the length in its
    header, regardless of content, and split into ``http_head`` and ``payload``. ``problem`` is ``truncated``
    on an unexpected end of file. An invalid line where a header is expected becomes the payload of a
    row flagged ``malformed``, and parsing resumes at the next header. A gzip member that cannot be
    decompressed yields a row flagged ``damaged``, whose payload gives the member's offset in the
    compressed file, and parsing resumes at the next member.
    """
    return read_archives(spark, path, parse_arc, RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one decompressed file. Both versions are tried until a version block specifies one."""
    versions = sorted(HEADER_LINES, reverse=True)
    while True:
        position = stream.tell()
        try:
            line = stream.readline(MAX_HEADER_BYTES)
            if not line:
                return
            if line.isspace():
                continue
            record = _read_record(line, stream, versions)
        except DamagedMemberError as error:
            record = {
                "http_head": b"",
                "payload": str(error).encode(),
                "problem": "damaged",
            }
        if record.get("url", "").startswith("filedesc:"):
            versions = [
                v for v in HEADER_LINES if record["payload"].startswith(b"%d " % v)
            ] or versions
        yield record | {"position": position}


def _read_record(line: bytes, stream: BinaryIO, versions: list[int]) -> dict:
    header = _parse_header(line, versions)
    if header is None:
        return {"http_head": b"", "payload": line, "problem": "malformed"}
    length = int(header.pop("length"))
    block = _read_up_to(stream, length)
    http_head, payload = split_http(block)
    problem = "truncated" if len(block) < length else None
    return header | {"http_head": http_head, "payload": payload, "problem": problem}


def _parse_header(line: bytes, versions: list[int]) -> dict | None:
    text = line.decode("utf-8", "replace").rstrip("\r\n")
    for version in versions:
        if match := HEADER_LINES[version].fullmatch(text):
            return match.groupdict() | {"version": version}
    return None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
