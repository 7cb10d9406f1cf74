"""Read and write WARC files (ISO 28500).

Each record is a row with a `header` (the raw version line and named fields) and a content `block`.
Files are streamed, so a task holds only a few records in memory at a time. Any file system that
Arrow supports can be used: shared directories, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudoscope.llm.tasks import map_rows
from kudoscope.sources import files

_RECORD_SCHEMA = "file STRING, offset BIGINT, header STRING, block BINARY, error STRING"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC, _GZIP_FRAME = b"\x1f\x8b", 31
_CHUNK_BYTES, _LONGEST_HEADER = 1 << 14, 1 << 20
# Hadoop uses the `s3a` and `s3n` schemes, but Arrow only recognizes `s3`.
_HADOOP_S3 = re.compile("^s3[an](?=://)")


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after a WARC or HTTP header's first line, keeping order and duplicates."""
    parts = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to the form that Arrow file systems accept."""
    return _HADOOP_S3.sub("s3", uri)


def read_warc(
    spark: SparkSession, path: str, max_block_bytes: int = 1 << 30
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` as `(file, offset, header, block, error)`.

    `offset` is in uncompressed bytes. Corrupt data yields a row with an `error` and a null block,
    as does a block larger than `max_block_bytes`, since a row cannot hold 2 GB. Reading resumes at
    the next record if decompression can continue. File system errors fail the task.
    """

    def read_files(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (uri,) in rows:
            file_system, file_path = FileSystem.from_uri(to_arrow_uri(uri))
            with file_system.open_input_stream(file_path, compression=None) as raw:
                stream = io.BufferedReader(raw, 1 << 20)
                if stream.peek(2).startswith(_GZIP_MAGIC):
                    stream = io.BufferedReader(_GzipMemberReader(stream), 1 << 16)
                yield from (
                    (uri, *record) for record in _iter_records(stream, max_block_bytes)
                )

    listing = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_rows(listing.select("_metadata.file_path"), _RECORD_SCHEMA, read_files)


class _GzipMemberReader(io.RawIOBase):
    """A multi-member gzip reader that returns all data preceding any corruption."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._member = None
        self._input = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._input or self._source.read(_CHUNK_BYTES)
            if not compressed and self._member is None:
                return 0
            member = self._member or zlib.decompressobj(_GZIP_FRAME)
            data = member.decompress(compressed, len(buffer))
            if not (compressed or data or member.eof):
                raise zlib.error("the file ends inside a member")
            self._input = member.unused_data if member.eof else member.unconsumed_tail
            self._member = None if member.eof else member
            if data:
                buffer[: len(data)] = data
                return len(data)


def _iter_records(stream: BinaryIO, max_block_bytes: int) -> Iterator[tuple]:
    """Yield `(offset, header, block, error)` for each record and once per corrupt byte range."""
    offset, resyncing = 0, False
    try:
        while line := stream.readline(_LONGEST_HEADER):
            start, offset = offset, offset + len(line)
            if not line.startswith(b"WARC/"):
                if line.strip() and not resyncing:
                    resyncing = True
                    yield start, None, None, "bytes outside any record"
                continue
            raw_header = bytearray(line)
            while line.strip() and len(raw_header) < _LONGEST_HEADER:
                raw_header += (line := stream.readline(_LONGEST_HEADER))
            header, length_match = raw_header.decode(errors="replace").rstrip(
                "\r\n"
            ), _CONTENT_LENGTH.search(raw_header)
            offset = start + len(raw_header)
            resyncing = not length_match or int(length_match[1]) > max_block_bytes
            if resyncing:
                yield start, header, None, (
                    "block too large" if length_match else "no Content-Length"
                )
                continue
            block = stream.read(int(length_match[1]))
            offset += len(block)
            complete = len(block) == int(length_match[1])
            yield (
                (start, header, block, None)
                if complete
                else (start, header, None, "block cut off")
            )
    except zlib.error as error:
        yield offset, None, None, f"damaged compression: {error}"


def write_warc(records: DataFrame, path: str, compression_level: int = 6) -> int:
    """Write `(header, block)` rows to a new directory and return the number of records written.

    Each partition becomes one `.warc.gz` file, with one gzip member per record so that other tools
    can seek to it. Files are renamed into place once complete, and a retried task overwrites its
    file. `_SUCCESS` marks a complete directory. Rows with a null header or block, such as the
    reader's error rows, are skipped.
    """
    spark = records.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    uri = quote(files.qualify_path(spark, path), safe="/:@")

    def write_partition(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple[int]]:
        if (first := next(rows, None)) is None:
            return
        file_system, folder = FileSystem.from_uri(to_arrow_uri(uri))
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        count = 0
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            for count, (header, block) in enumerate(chain([first], rows), 1):
                record = b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)
                stream.write(zlib.compress(record, compression_level, _GZIP_FRAME))
        file_system.move(
            temp_path, f"{folder}/part-{TaskContext.get().partitionId():05}.warc.gz"
        )
        yield (count,)

    counts = map_rows(
        records.select("header", "block").dropna(), "records BIGINT", write_partition
    )
    records_written = counts.agg(F.zeroifnull(F.sum("records"))).first()[0]
    files.write_bytes(spark, f"{path}/_SUCCESS", b"")
    return records_written
