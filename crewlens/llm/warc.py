"""Read and write web archives (WARC 1.1, ISO 28500).

Files may be uncompressed or gzipped per record. Corrupt data never fails a scan: each unreadable
byte range is reported as one segment, and reading resumes at the next valid record. A scan holds
one record in memory at a time and treats headers longer than 1 MB as corrupt.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_empty_string
from crewlens.llm.batches import split_batches_by_bytes
from crewlens.llm.binary_files import TRAILING_BYTE, BufferedFileReader, write_files

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
# Each line must be a named field or a continuation, so corrupt data cannot run into the next header.
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_INFLATE_STEP = 8192
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_USUAL_HEADER, _LONGEST_HEADER = 4 << 10, 1 << 20


class Segment(NamedTuple):
    """A byte range of a file, holding a record or, if ``fields`` is None, corrupt data."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes | None = None


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the leading header into (fields, block start, block end), or None if it is invalid."""
    header = _HEADER.match(data, 0, _LONGEST_HEADER)
    if not header:
        return None
    lines = (
        line.partition(":") for line in header[1].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, header.end(), header.end() + int(fields["content-length"])


def _read_plain_record(file: BufferedFileReader, at: int) -> Segment | None:
    header = _parse_header(file.read(at, _USUAL_HEADER)) or _parse_header(
        file.read(at, _LONGEST_HEADER)
    )
    if not header:
        return None
    fields, start, end = header
    if file.read(at + end, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return Segment(at, end + len(_BLANK_LINE), fields, file.read(at, end)[start:])


def _read_gzipped_record(file: BufferedFileReader, at: int) -> Segment | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    bytes_read = 0
    try:
        while not decompressor.eof and (
            compressed := file.read(at + bytes_read, _INFLATE_STEP)
        ):
            chunks.append(decompressor.decompress(compressed))
            bytes_read += len(compressed)
    except zlib.error:
        return None
    decompressed = b"".join(chunks)
    header = decompressor.eof and _parse_header(decompressed)
    if not header:
        return None
    fields, start, end = header
    if decompressed[end:] != _BLANK_LINE:
        return None
    return Segment(
        at, bytes_read - len(decompressor.unused_data), fields, decompressed[start:end]
    )


def find_first_record(file: BufferedFileReader, at: int, stop: int) -> Segment | None:
    """Return the first valid record starting in ``[at, stop)``. It may extend past ``stop``."""
    while (
        start := file.find(_RECORD_START, _MAX_START_MARKER_BYTES, at, stop)
    ) is not None:
        is_gzipped = file.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        if record := (_read_gzipped_record if is_gzipped else _read_plain_record)(
            file, start
        ):
            return record
        at = start + 1
    return None


def iter_segments_in_range(
    file: BufferedFileReader, at: int, stop: int
) -> Iterator[Segment]:
    """Yield complete segments, from the one at ``at`` to the last that starts before ``stop``."""
    while at < stop:
        record = find_first_record(file, at, file.size)
        next_offset = record.offset if record else file.size
        if at < next_offset:
            yield Segment(at, next_offset - at)
        if next_offset >= stop:
            return
        yield record
        at = record.offset + record.length


def iter_segments(content: bytes) -> Iterator[Segment]:
    """Yield a file's records and corrupt ranges in order, covering every byte exactly once."""
    return iter_segments_in_range(
        BufferedFileReader(pa.BufferReader(content)), 0, len(content)
    )


def build_resource_record(
    page_id: int | None, url: str, html: bytes, captured_at: datetime
) -> bytes:
    """Serialize a page as an uncompressed record, with an id derived only from the page."""
    digest = hashlib.sha256(html).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) or "about:invalid",
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + html + _BLANK_LINE


def _build_file_batch(gzip_members: bytearray) -> pa.RecordBatch:
    # A gzip member under 16 MB ends in a zero byte. Append an empty warcinfo record after a larger one.
    if not gzip_members.endswith(TRAILING_BYTE):
        padding_record = (
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0" + 2 * _BLANK_LINE
        )
        gzip_members += zlib.compress(padding_record, wbits=_GZIP_WBITS)
    return pa.record_batch({"content": [bytes(gzip_members)]})


def write_archive(
    pages: DataFrame, output_dir: str, captured_at: datetime, file_bytes: int = 16 << 20
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped records, in files of about ``file_bytes``.

    Every row becomes a record, including duplicates. Null HTML is written as an empty block, a null
    or empty URL becomes ``about:invalid``, and invalid URL characters are percent-encoded. Empty
    input produces no files.
    """

    def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in split_batches_by_bytes(batches, "html"):
            for page in batch.to_pylist():
                buffer += zlib.compress(
                    build_resource_record(**page, captured_at=captured_at),
                    3,
                    _GZIP_WBITS,
                )
                if len(buffer) >= file_bytes:
                    yield _build_file_batch(buffer)
                    buffer = bytearray()
        if buffer:
            yield _build_file_batch(buffer)

    url, html = (
        or_empty_string(F.col(name).cast("string")) for name in ("url", "html")
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(url).alias("url"),
        html.cast("binary").alias("html"),
    )
    write_files(normalized_pages.mapInArrow(pack_files, "content binary"), output_dir)


def read_records(files: DataFrame) -> DataFrame:
    """Return the valid records in ``files`` (``file``, ``content``), with offset and ``block``."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"], batch["content"]):
                records = [
                    segment
                    for segment in iter_segments(content.as_py() or b"")
                    if segment.fields
                ]
                headers = {
                    column: pa.array(
                        [record.fields.get(field) for record in records], pa.string()
                    )
                    for column, field in (
                        ("type", "warc-type"),
                        ("url", "warc-target-uri"),
                    )
                }
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_name, len(records)),
                        "offset": pa.array(
                            [record.offset for record in records], pa.int64()
                        ),
                        **headers,
                        "block": pa.array(
                            [record.block for record in records], pa.binary()
                        ),
                    }
                )

    schema = "file string, offset long, type string, url string, block binary"
    return files.select("file", "content").mapInArrow(parse_files, schema)
