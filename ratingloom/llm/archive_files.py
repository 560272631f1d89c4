"""Web archive I/O on any Spark-supported file system, with one gzip member per record, as crawlers write them."""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.cluster import run_concurrently
from ratingloom.sources.filesystem import list_directory, rename

# The two gzip magic bytes, followed by the compression method byte for deflate.
MEMBER_START = re.compile(b"\x1f\x8b\x08")
GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Approximate size of each batch of parsed records returned to Spark.
BATCH_BYTES = 2**22


class DamagedMemberError(ValueError):
    """Raised when a gzip member cannot be decompressed. The stream stays usable and resumes at the next member."""


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    record_schema: str,
) -> DataFrame:
    """Read each plain or gzipped file under ``path`` with ``parse``, adding the source ``file`` to every record.

    A task loads the raw file into memory and decompresses it record by record. Spark limits such files
    to 2 GB; archives are typically rolled over at 100 MB to 1 GB.
    """
    schema = StructType.fromDDL(f"file string, {record_schema}")
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            stream = _open_stream(memoryview(content.as_buffer()))
            records = []
            batch_start = 0
            for record in parse(stream):
                records.append(record | {"file": file_path.as_py()})
                if stream.tell() - batch_start >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_start = [], stream.tell()
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, schema)
    )


def write_archives(
    records: DataFrame, path: str, suffix: str, records_per_file: int = 20_000
) -> None:
    """Write the binary column ``record`` to a new directory, as files ending in ``suffix``.

    Uses Spark's text writer so that its commit protocol handles failed and retried tasks. That writer
    always appends a separator to each row. A gzip member ends with its uncompressed length, whose last
    byte is zero below 16 MB, so that byte is stripped and written back as the separator.
    """
    spark = records.sparkSession

    @arrow_udf("binary")
    def gzip_without_last_byte(rows: pa.Array) -> pa.Array:
        members = (
            zlib.compress(row.as_buffer(), zlib.Z_BEST_SPEED, GZIP_FORMAT)
            for row in rows
        )
        padded = (
            (
                member
                if member[-1] == 0
                else member + zlib.compress(b"", wbits=GZIP_FORMAT)
            )
            for member in members
        )
        return pa.array((member[:-1] for member in padded), pa.binary(), size=len(rows))

    members = records.select(gzip_without_last_byte("record").cast("string"))
    members.write.options(
        lineSep="\0", maxRecordsPerFile=records_per_file, compression="none"
    ).text(path)
    stems = [
        f"{path}/{name.removesuffix('.txt')}"
        for name in list_directory(spark, path)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        *(partial(rename, spark, f"{stem}.txt", f"{stem}{suffix}") for stem in stems),
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP response head (with the trailing blank line) and payload. The head may be empty."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().strip(b"\r\n"):
        pass
    return block[: stream.tell()], block[stream.tell() :]


def _open_stream(content: memoryview) -> BinaryIO:
    return (
        io.BufferedReader(_GzipMembers(content), 2**16)
        if MEMBER_START.match(content)
        else io.BytesIO(content)
    )


class _GzipMembers(io.RawIOBase):
    """A gzip reader that, unlike ``GzipFile``, has low per-member overhead and tolerates truncated or corrupt files."""

    def __init__(self, content: memoryview):
        self._content = content
        self._position = 0
        self._last_damage = None
        self._begin_member(0)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while self._offset < len(self._content) and not decompressed:
            if self._member.eof:
                self._begin_member(self._offset)
            try:
                decompressed = self._inflate(len(buffer))
            except zlib.error as error:
                self._skip_member(error)
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)

    def _begin_member(self, offset: int) -> None:
        self._member, self._member_offset, self._offset = (
            zlib.decompressobj(GZIP_FORMAT),
            offset,
            offset,
        )

    def _inflate(self, max_bytes: int) -> bytes:
        compressed = self._content[self._offset : self._offset + io.DEFAULT_BUFFER_SIZE]
        decompressed = self._member.decompress(compressed, max_bytes)
        unconsumed = (
            self._member.unused_data
            if self._member.eof
            else self._member.unconsumed_tail
        )
        self._offset += len(compressed) - len(unconsumed)
        return decompressed

    def _skip_member(self, error: zlib.error) -> None:
        """Skip to the next apparent gzip header, raising only once per contiguous corrupt region."""
        corrupt_offset = self._member_offset
        next_header = MEMBER_START.search(self._content, corrupt_offset + 1)
        self._begin_member(next_header.start() if next_header else len(self._content))
        if self._last_damage != self._position:
            self._last_damage = self._position
            raise DamagedMemberError(
                f"The gzip member at byte {corrupt_offset} is damaged: {error}"
            ) from error
