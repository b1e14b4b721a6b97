"""Split WARC files (ISO 28500), uncompressed or gzipped per record, into hashed byte regions.

The scanner tolerates corrupt files. When a record cannot be parsed, it skips to the next one and reports the skipped
bytes as a separate region, so every byte of a file belongs to exactly one region. Files are streamed, so neither a
file nor a record has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.llm.batches import arrow_schema, record_batch
from jobaugur.llm.storage import open_for_reading
from jobaugur.sources.telemetry import relative_file_path

RECORD_COLUMNS = "file string, offset long, length long, sha256 string, is_readable boolean, record_id string, uri string"

_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 16 << 10
_MAX_HEADER_BYTES = 64 << 10
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r]*)",
    re.IGNORECASE,
)


class Region(NamedTuple):
    """A byte range holding either one record or unparseable data. ``sha256`` is the hash of the raw stored bytes."""

    offset: int
    length: int
    sha256: str
    is_readable: bool
    record_id: str | None
    uri: str | None


def hash_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively scan the ``.warc`` and ``.warc.gz`` files under ``input_dir`` and return one row per region.

    ``file`` is the path relative to ``input_dir``; the other columns are the fields of :class:`Region`. Empty files
    produce no rows, and missing or corrupt header fields are null.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.format("binaryFile").options(**options).load(input_dir)
    schema = arrow_schema(RECORD_COLUMNS)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_for_reading(entry["path"]) as file:
                regions = scan_file(file, gzipped=entry["path"].endswith(".gz"))
                while chunk := list(islice(regions, 10_000)):
                    yield record_batch(
                        schema,
                        [[entry["file"]] * len(chunk), *zip(*chunk, strict=True)],
                    )

    return files_df.select(
        F.col("path"), relative_file_path(spark, input_dir).alias("file")
    ).mapInArrow(scan_partition, RECORD_COLUMNS)


def scan_file(file: pa.NativeFile, *, gzipped: bool) -> Iterator[Region]:
    """Yield the regions of one file in offset order."""
    content = _BufferedReader(file)
    parse_record, marker = (
        (_parse_gzipped_record, _GZIP_MAGIC)
        if gzipped
        else (_parse_plain_record, _VERSION)
    )
    offset = 0
    while offset < content.size:
        end, fields = parse_record(content, offset)
        if not (is_readable := end is not None):
            end = content.find(marker, offset + 1)
            while end < content.size and not parse_record(content, end)[1]:
                end = content.find(marker, end + 1)
        digest = hashlib.sha256()
        for start in range(offset, end, _BUFFER_BYTES):
            digest.update(content.read(start, min(_BUFFER_BYTES, end - start)))
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        yield Region(
            offset, end - offset, digest.hexdigest(), is_readable, *identifiers
        )
        offset = end


class _BufferedReader:
    """Random-access reader with a single read-ahead buffer, optimized for mostly sequential reads."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        if offset >= self.size:
            return b""
        if offset < self._start or min(offset + length, self.size) > self._start + len(
            self._buffer
        ):
            self._start, self._buffer = offset, self._file.read_at(
                max(length, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : offset - self._start + length]

    def find(self, marker: bytes, offset: int, limit: int | None = None) -> int:
        """Return the next offset of ``marker``, or the file size if not found. May overshoot ``limit`` by a chunk."""
        for start in range(offset, min(limit or self.size, self.size), _STEP_BYTES):
            if (
                match_index := self.read(start, _STEP_BYTES + len(marker) - 1).find(
                    marker
                )
            ) >= 0:
                return start + match_index
        return self.size


def _parse_plain_record(
    content: _BufferedReader, offset: int
) -> tuple[int | None, dict[str, str]]:
    """Return the end offset of the record at ``offset`` (None if incomplete) and any parseable header fields."""
    header_size = min(
        content.find(_BLANK_LINE, offset, offset + _MAX_HEADER_BYTES) - offset,
        _MAX_HEADER_BYTES,
    )
    fields = _parse_header_fields(content.read(offset, header_size))
    if not re.fullmatch(
        r"[0-9]{1,18}", content_length := fields.get("content-length", "")
    ):
        return None, fields
    block_end = offset + header_size + len(_BLANK_LINE) + int(content_length)
    is_complete = content.read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
    return block_end + len(_BLANK_LINE) if is_complete else None, fields


def _parse_gzipped_record(
    content: _BufferedReader, offset: int
) -> tuple[int | None, dict[str, str]]:
    """Like :func:`_parse_plain_record`, but for a gzip member. The gzip checksum verifies its integrity."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    header = b""
    position = offset
    try:
        while not decompressor.eof and (chunk := content.read(position, _STEP_BYTES)):
            header += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(header)]
            position += len(chunk) - len(decompressor.unused_data)
    except zlib.error:
        return None, _parse_header_fields(
            header or _decompress_partial(content.read(offset, _STEP_BYTES))
        )
    fields = _parse_header_fields(header)
    return position if decompressor.eof and fields else None, fields


def _decompress_partial(member: bytes) -> bytes:
    """Recover as much of the WARC header as possible from a corrupt gzip member, stopping at the first error."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    header = b""
    for start in range(0, len(member), 16):
        try:
            header += decompressor.decompress(member[start : start + 16])
        except zlib.error:
            break
        if _BLANK_LINE in header or len(header) > _MAX_HEADER_BYTES:
            break
    return header


def _parse_header_fields(header: bytes) -> dict[str, str]:
    if not header.startswith(_VERSION):
        return {}
    matches = _FIELD.findall(header.partition(_BLANK_LINE)[0])
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in matches
    }
