"""Round-trip tests for ARC to WARC conversion using files on disk. The pages and corrupt data are synthetic."""

import gzip
import hashlib
import io
import random
import re
import uuid
import zlib
from collections import Counter
from pathlib import Path

import pytest

from ratingloom.cluster import create_small_dataframe
from ratingloom.llm.arc import RECORD_SCHEMA, parse_arc, read_arc
from ratingloom.llm.archive_files import write_archives
from ratingloom.llm.warc import UNKNOWN_DATE, convert_to_warc, parse_warc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains every byte value, plus lines that resemble ARC and WARC record headers.
PAGE_BODY = (
    bytes(range(256))
    + b"\nhttp://fake/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Example\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://example.org/a b 192.0.2.1 19961104142103 text/html",
        HTTP_HEADERS + PAGE_BODY,
    ),
    make_arc_record(
        "dns:example.org 192.0.2.53 199611041421 text/dns",
        b"example.org. 60 IN A 192.0.2.1",
    ),
    b"not a header\n",
    make_arc_record(
        "ftp://example.org/file 192.0.2.1 19961304142103 no-type", PAGE_BODY
    ),
    make_arc_record(
        "http://example.org/cut 192.0.2.1 19961104142104 text/html",
        HTTP_HEADERS + PAGE_BODY + b"lost",
    )[:-5],
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Example\nURL IP-address\n",
    ),
    make_arc_record(
        "http://example.org/early 192.0.2.2 19950402023000123 text/html 200 - - 9 -",
        b"HTTP/1.0 200\n\n" + PAGE_BODY,
    ),
    make_arc_record(
        "http://example.org/empty 192.0.2.2 19970101000000 text/html 302 abc http://x/ 9 two.arc",
        HTTP_HEADERS,
    ),
    make_arc_record(
        "http://example.org/empty2 192.0.2.2 19970101000000 text/html 200 - - 9 two.arc",
        HTTP_HEADERS,
    ),
]


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return members


def sha256(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def test_arc_v1_and_v2_convert_to_equivalent_warc_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    convert_to_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    by_url = {row.url: row for row in records}

    type_counts = Counter(row.record_type for row in records)
    assert type_counts == {
        "warcinfo": 2,
        "metadata": 1,
        "resource": 1,
        "response": 5,
        "revisit": 1,
    }
    assert all(
        row.block_digest == sha256(row.http_head + row.payload) for row in records
    )
    original = by_url["http://example.org/early"]
    revisit = by_url["http://example.org/a%20b"]
    assert (original.payload, original.date, original.ip) == (
        PAGE_BODY,
        "1995-04-02T02:30:00Z",
        "192.0.2.2",
    )
    assert (revisit.refers_to, revisit.http_head, revisit.payload) == (
        original.record_id,
        HTTP_HEADERS,
        b"",
    )
    assert revisit.payload_digest == original.payload_digest == sha256(PAGE_BODY)
    uuid_name = f"two.arc.gz {len(ARC_V2_RECORDS[0])} http://example.org/early 19950402023000123"
    assert original.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"

    assert by_url["dns:example.org"].date == "1996-11-04T14:21:00Z"
    resource = by_url["ftp://example.org/file"]
    truncated_record = by_url["http://example.org/cut"]
    assert (resource.date, resource.content_type, resource.payload) == (
        UNKNOWN_DATE,
        "application/octet-stream",
        PAGE_BODY,
    )
    assert (
        truncated_record.record_type,
        truncated_record.truncated,
        truncated_record.payload,
    ) == ("response", "unspecified", PAGE_BODY)

    members = [
        member
        for file in (tmp_path / "warc").glob("*.warc.gz")
        for member in split_gzip_members(file.read_bytes())
    ]
    assert len(members) == len(records)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_recovers_partial_data_from_truncated_gzip_file(spark, tmp_path):
    payload = random.Random(0).randbytes(300_000)
    last_record = make_arc_record(
        "http://example.org/big 192.0.2.1 19961104142103 image/gif",
        HTTP_HEADERS + payload,
    )
    (tmp_path / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [*ARC_V1_RECORDS[:2], last_record]))[:-1000]
    )
    *complete_records, truncated_record = (
        read_arc(spark, str(tmp_path)).orderBy("position").collect()
    )
    assert [row.problem for row in (*complete_records, truncated_record)] == [
        None,
        None,
        "truncated",
    ]
    assert (
        payload.startswith(truncated_record.payload)
        and len(truncated_record.payload) > 290_000
    )


def test_corrupt_gzip_members_do_not_affect_other_records(spark, tmp_path):
    def make_gzip_member(name: str, size: int) -> bytes:
        payloads[f"http://x/{name}"] = payload = random.Random(size).randbytes(size)
        return gzip.compress(
            make_arc_record(
                f"http://x/{name} 192.0.2.1 19961104142103 image/gif",
                HTTP_HEADERS + payload,
            ),
            mtime=0,
        )

    def corrupt_byte(content: bytes, offset: int) -> bytes:
        return (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )

    payloads = {}
    members = [
        make_gzip_member("a", 10),
        corrupt_byte(make_gzip_member("large", 300_000), 200_000),
        make_gzip_member("b", 100_000),
    ]
    members += [
        corrupt_byte(make_gzip_member("small", 20), 40),
        corrupt_byte(make_gzip_member("headless", 30), 0),
        make_gzip_member("c", 40),
        b"trailing junk",
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/worn.arc.gz").write_bytes(b"".join(members))
    convert_to_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc")).collect()

    intact_payloads = {
        url: payloads[url] for url in ("http://x/a", "http://x/b", "http://x/c")
    }
    assert {
        row.url: row.payload for row in records if row.record_type == "response"
    } == intact_payloads
    reported_offsets = [
        int(re.search(rb"byte (\d+)", row.payload)[1])
        for row in records
        if row.record_type == "metadata"
    ]
    assert sorted(reported_offsets) == [
        sum(map(len, members[:index])) for index in (1, 3, 6)
    ]
    assert len({row.record_id for row in records}) == len(records) == 6


def test_empty_table(spark, tmp_path):
    convert_to_warc(
        create_small_dataframe(spark, [], f"file string, {RECORD_SCHEMA}"),
        str(tmp_path / "warc"),
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_record_over_16_mb_is_written_as_valid_gzip(spark, tmp_path):
    records_df = spark.range(0, 2, 1, 1).selectExpr(
        "binary(repeat('x', int(17000000 - id * 16999999))) AS record"
    )
    write_archives(records_df, str(tmp_path / "out"), ".gz")
    (file,) = Path(tmp_path, "out").glob("*.gz")
    assert gzip.decompress(file.read_bytes()) == b"x" * 17_000_001


def test_version_block_determines_header_format():
    ambiguous_record = make_arc_record(
        "http://x/ 1.1.1.1 19990101000000 a/b 200 - 2.2.2.2 20000101000000 c/d", b""
    )
    v1_record, v2_record = (
        [*parse_arc(io.BytesIO(version_block + ambiguous_record))][1]
        for version_block in (ARC_V1_RECORDS[0], ARC_V2_RECORDS[0])
    )
    assert (
        v1_record["version"],
        v1_record["content_type"],
        v2_record["version"],
        v2_record["status"],
    ) == (1, "c/d", 2, "200")


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.0\r\n\r\n", b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_malformed_warc_raises_value_error(content):
    with pytest.raises(ValueError, match="record"):
        list(parse_warc(io.BytesIO(content)))
