"""Binary file I/O: whole-file reads and writes through Spark, and random access within tasks."""

import hashlib
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.runtime.files import qualify_path

TRAILING_BYTE = b"\0"

# Hadoop URI schemes that Arrow also supports, mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}


def write_files(files_df: DataFrame, directory: str) -> None:
    """Write each ``content`` value to its own file in a new directory.

    Values must end in ``TRAILING_BYTE``. Spark has no binary sink, but its text sink writes bytes
    unchanged and appends a line separator, which supplies the trailing byte here. The commit
    protocol hides output from failed and duplicate task attempts. Spark chooses the file names
    (``part-*.txt``), so readers identify the format by its magic bytes.
    """
    body = F.substring("content", F.lit(1), F.octet_length("content") - 1).cast(
        "string"
    )
    writer = files_df.select(body).write.option("maxRecordsPerFile", 1)
    writer.text(directory, compression="none", lineSep=TRAILING_BYTE.decode())


def _files(spark: SparkSession, directory: str) -> DataFrame:
    files_df = spark.read.load(directory, format="binaryFile", recursiveFileLookup=True)
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(spark, directory).rstrip("/")) + 2)
    )
    return files_df.filter(F.col("length") > 0).withColumn("file", relative_path)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's relative path (``file``) and ``length`` without opening it.

    Skips empty files and names that Spark treats as hidden (starting with ``_`` or ``.``).
    """
    return _files(spark, directory).select("file", "length")


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``content`` of each ``file`` in ``list_files``, from any Spark file system.

    Each task holds one whole file in memory at a time, and Spark rejects files over 2 GB.
    """
    return _files(spark, directory).select("file", "content")


def seekable_uri(spark: SparkSession, directory: str) -> str | None:
    """Return a directory's Arrow URI for random access, or None if the scheme is unsupported."""
    scheme, _, path = qualify_path(spark, directory).partition(":")
    return (
        f"{_ARROW_SCHEMES[scheme]}:{quote(path, '/:@')}"
        if scheme in _ARROW_SCHEMES
        else None
    )


def open_file(directory_uri: str, file: str) -> pa.NativeFile:
    """Open ``file`` for random access, relative to a URI returned by ``seekable_uri``."""
    filesystem, directory = FileSystem.from_uri(directory_uri)
    return filesystem.open_input_file(f"{directory}/{file}")


class BufferedFileReader:
    """Random-access reader that buffers about ``window_bytes``, regardless of file ``size``."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = 4 << 20) -> None:
        self.size = file.size()
        self._file = file
        self._window_bytes = window_bytes
        self._start, self._held = 0, b""

    def _hold(self, offset: int, end: int) -> None:
        if offset < self._start or end > self._start + len(self._held):
            n_bytes = min(max(end - offset, self._window_bytes), self.size - offset)
            self._start, self._held = offset, self._file.read_at(n_bytes, offset)

    def read(self, offset: int, n_bytes: int) -> bytes:
        """Read ``n_bytes`` starting at ``offset``, or fewer at the end of the file."""
        end = min(offset + n_bytes, self.size)
        if offset >= end:
            return b""
        self._hold(offset, end)
        return self._held[offset - self._start : end - self._start]

    def find(
        self, pattern: re.Pattern, max_match_bytes: int, offset: int, stop: int
    ) -> int | None:
        """Return the offset of the first match starting in ``[offset, stop)``, or None.

        Assumes that matches are at most ``max_match_bytes`` long.
        """
        while offset < stop:
            self._hold(offset, min(offset + max_match_bytes, self.size))
            if match := pattern.search(self._held, offset - self._start):
                match_offset = self._start + match.start()
                return match_offset if match_offset < stop else None
            buffer_end = self._start + len(self._held)
            offset = (
                stop if buffer_end == self.size else buffer_end - max_match_bytes + 1
            )
        return None

    def sha256(self, offset: int, n_bytes: int) -> bytes:
        """Compute the SHA-256 digest of a byte range of any length, reading it in chunks."""
        digest, end = hashlib.sha256(), offset + n_bytes
        for start in range(offset, end, self._window_bytes):
            digest.update(self.read(start, min(self._window_bytes, end - start)))
        return digest.digest()
