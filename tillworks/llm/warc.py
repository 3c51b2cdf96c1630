"""Locate records in uncompressed or per-record gzipped WARC files, including corrupt ones.

Files are read through a fixed-size buffer, so neither a file nor a record has to fit in memory.
"""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_RECORD_START_BYTES = len(b"WARC/1.1\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1024 * 1024
_READ_CHUNK_BYTES = 16 * 1024
_BUFFER_BYTES = 8 * 1024 * 1024

_URI_PATTERN = re.compile(r"(?:(\w+):)?(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_SCHEMES = {"": "file", "s3a": "s3", "s3n": "s3"}


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the `replica`, `file` and `path` of all `.warc` and `.warc.gz` files under `folders`.

    `file` is the path relative to the replica's folder. No content is read, but rows are
    partitioned according to file size. Spark does not list empty files.
    """
    return _read_replica_files(spark, folders).drop("content")


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Like `list_replicas`, but return each file's `content` instead of its `path`.

    Use this for storage that only Hadoop can open. A task loads a whole file, of at most 2 GB.
    """
    return _read_replica_files(spark, folders).drop("path")


def open_archive(path: str) -> BinaryIO:
    """Open a path listed by Spark, using Arrow's file systems and the worker's credentials."""
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    uri = f"{_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    file_system, file_path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def iter_record_ranges(archive: BinaryIO) -> Iterator[tuple[int, int, bool]]:
    """Yield (offset, length, is_well_formed) for each record in a seekable file.

    Every byte belongs to exactly one range: gaps between well-formed records are reported as
    malformed. An empty file yields one empty range. The caller may read the file between yields.
    """
    size = archive.seek(0, io.SEEK_END)
    previous_end = position = 0
    while candidate := _find_next_record_start(archive, position, size):
        start, is_compressed = candidate
        end = (_find_gzip_member_end if is_compressed else _find_record_end)(
            archive, start, size
        )
        if end is None:
            position = start + 1
            continue
        if start > previous_end:
            yield previous_end, start - previous_end, False
        yield start, end - start, True
        previous_end = position = end
    if previous_end < size or not size:
        yield previous_end, size - previous_end, False


def read_range(archive: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Yield the bytes from `start` to `end` (exclusive) in small chunks."""
    for position in range(start, end, _READ_CHUNK_BYTES):
        yield _read_at(archive, position, min(_READ_CHUNK_BYTES, end - position))


def _read_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    def read_replica(replica: str, folder: str) -> DataFrame:
        files_df = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        root_uri = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
        relative_path = substr("path", lit(len(root_uri.rstrip("/")) + 2))
        return files_df.select(
            lit(replica).alias("replica"),
            relative_path.alias("file"),
            "path",
            "content",
        )

    return reduce(DataFrame.union, (read_replica(*entry) for entry in folders.items()))


def _read_at(archive: BinaryIO, position: int, length: int) -> bytes:
    archive.seek(position)
    return archive.read(length)


def _find_next_record_start(
    archive: BinaryIO, start: int, size: int
) -> tuple[int, bool] | None:
    """Return the offset of the next candidate record and whether it is compressed."""
    for position in range(start, size, _READ_CHUNK_BYTES):
        match = _RECORD_START.search(
            _read_at(archive, position, _READ_CHUNK_BYTES + _RECORD_START_BYTES)
        )
        if match:
            return position + match.start(), match[0] == _GZIP_MAGIC
    return None


def _find_record_end(archive: BinaryIO, start: int, size: int) -> int | None:
    """Return an uncompressed record's end offset, if Content-Length points to its terminator."""
    header = _read_at(archive, start, _READ_CHUNK_BYTES)
    if _BLANK_LINE not in header:
        header = _read_at(archive, start, _MAX_HEADER_BYTES)
    header_end = header.find(_BLANK_LINE)
    length_match = header_end >= 0 and _CONTENT_LENGTH.search(header, 0, header_end + 2)
    if not length_match:
        return None
    block_end = start + header_end + len(_BLANK_LINE) + int(length_match[1])
    is_terminated = (
        block_end < size
        and _read_at(archive, block_end, len(_BLANK_LINE)) == _BLANK_LINE
    )
    return block_end + len(_BLANK_LINE) if is_terminated else None


def _find_gzip_member_end(archive: BinaryIO, start: int, size: int) -> int | None:
    """Return a gzip member's end offset, if it is complete and passes its checksum."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    end = start
    for chunk in read_range(archive, start, size):
        end += len(chunk)
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return None
        if decompressor.eof:
            return end - len(decompressor.unused_data)
    return None
