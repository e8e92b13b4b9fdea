"""Byte-level file operations: downloading, validating and splitting.

These run inside Spark tasks and stream each file block by block. The module imports nothing from the rest of
the package and is pickled by value, so the library does not need to be installed on executors.
"""

import csv
import gzip
import http.client
import re
import shutil
import sys
import urllib.request
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 1 << 20
# Matches CSV in which every quote opens a field, closes one or is escaped by doubling.
_VALID_QUOTING_PATTERN = re.compile(
    rb'[^"]*+(?:(?<![^,\n"])"[^"]*+"(?![^,\r\n"])[^"]*+)*+'
)


def for_each_file(
    files_df: DataFrame, num_files: int, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Distribute the `num_files` rows evenly across tasks and call `func` with each row as keyword arguments."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [func(**row) for row in batch.to_pylist()], arrow_schema
            )

    # An autoscaling cluster starts with few cores, so the shuffle partition count is a better estimate of its size.
    spark = files_df.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        files_df.coalesce(1)
        .repartition(min(num_files, max_tasks) or 1)
        .mapInArrow(process_batches, spark_schema)
    )


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it on success, so a failed task never exposes a partial file."""
    file_system, path = _resolve_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def download_file(url: str, uri: str, timeout_s: int) -> dict:
    """Download a URL to storage and return the error, if any."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response, new_file(
            uri
        ) as stream:
            shutil.copyfileobj(response, stream, _BLOCK_BYTES)
            if stream.tell() < int(response.headers.get("Content-Length", 0)):
                raise ConnectionError("The response broke off.")
    except (OSError, ValueError, http.client.HTTPException) as exc:
        return {"url": url, "error": str(exc) or type(exc).__name__}
    return {"url": url, "error": None}


def check_file(uri: str, pieces_uri: str | None, text_bytes: int) -> dict:
    """Validate a gzip CSV file in one pass and return its metadata. A corrupt or headerless file has a null header.

    With `pieces_uri`, the same pass writes splits of about `text_bytes` uncompressed bytes to that directory.
    Storage errors propagate, so Spark retries the task and a valid file is never reported as corrupt.
    """
    has_records, checksum = False, 0
    try:
        with _open_gzip(uri) as stream, ExitStack() as exit_stack:
            first_line = stream.readline(_BLOCK_BYTES)
            splitter = _CsvSplitter(pieces_uri, first_line, text_bytes, exit_stack)
            while block := stream.read(
                min(text_bytes, _BLOCK_BYTES) if pieces_uri else _BLOCK_BYTES
            ):
                has_records = has_records or bool(block.strip(b"\r\n"))
                checksum = zlib.crc32(block, checksum)
                splitter.add(block)
            splitter.add(b"")
            fingerprint = f"{stream.tell()} bytes, CRC {checksum}"
        header = next(csv.reader([first_line.decode("utf-8-sig")]), None)
    except (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError, csv.Error):
        return {"uri": uri}
    return {
        "uri": uri,
        "header": header or None,
        "line_end": "\r\n" if first_line.endswith(b"\r\n") else "\n",
        "has_records": has_records,
        "fingerprint": fingerprint,
        "pieces": splitter.pieces,
    }


class _CsvSplitter:
    """Splits a CSV stream at record boundaries into gzip files, each with the header, and lists them in `pieces`.

    Blocks are compressed and written as they arrive, so not even a partial record is buffered. The current split
    is managed by `exit_stack`, which discards it if the input is truncated.
    A stray quote makes record boundaries ambiguous. In that case splitting is aborted and `pieces` is None.
    """

    def __init__(
        self,
        folder_uri: str | None,
        header: bytes,
        text_bytes: int,
        exit_stack: ExitStack,
    ):
        self._folder_uri = folder_uri
        self._header = header
        self._text_bytes = text_bytes
        self._taken, self._unfinished = 0, 0
        self._in_quotes, self._last_byte = False, b""
        self._open_piece = exit_stack
        self._packer: gzip.GzipFile | None = None
        self.pieces: list[str] | None = [] if folder_uri else None

    def add(self, block: bytes) -> None:
        """Process the next block. An empty block signals the end of the input."""
        if self.pieces is None:
            return
        end = _end_of_last_record(block, self._in_quotes)
        self._unfinished = len(block) - end if end else self._unfinished + len(block)
        if self._unfinished > self._text_bytes or not self._follow_quotes(block):
            self.pieces = None
            return
        self._pack(block[:end])
        self._taken += len(block)
        if not block or (end and self._taken >= self._text_bytes):
            self._open_piece.close()
            self._packer, self._taken = None, 0
        self._pack(block[end:])

    def _follow_quotes(self, block: bytes) -> bool:
        """Update the quote state and return whether quoting is valid. Fields spanning blocks are padded with quotes."""
        if self._in_quotes:
            prefix = b'"'
        else:
            prefix = b'""' if self._last_byte == b'"' else self._last_byte
        self._in_quotes ^= block.count(b'"') % 2 == 1
        self._last_byte = block[-1:]
        suffix = b'"' if self._in_quotes and block else b""
        return bool(_VALID_QUOTING_PATTERN.fullmatch(b"".join((prefix, block, suffix))))

    def _pack(self, data: bytes) -> None:
        if not data:
            return
        if not self._packer:
            self.pieces.append(f"piece-{len(self.pieces):06d}.csv.gz")
            stream = self._open_piece.enter_context(
                new_file(f"{self._folder_uri}/{self.pieces[-1]}")
            )
            self._packer = self._open_piece.enter_context(
                gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=1)
            )
            self._packer.write(self._header)
        self._packer.write(data)


def _end_of_last_record(block: bytes, prior_quote_count: int) -> int:
    """Return the offset after the last line break preceded by an even number of quotes, or 0 if there is none."""
    end = block.rfind(b"\n") + 1
    quote_count = prior_quote_count + block.count(b'"', 0, end)
    while end and quote_count % 2:
        start = block.rfind(b"\n", 0, end - 1) + 1
        quote_count = quote_count - block.count(b'"', start, end)
        end = start
    return end


@contextmanager
def _open_gzip(uri: str) -> Iterator[gzip.GzipFile]:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_stream(path, compression=None) as stream, gzip.open(
        stream
    ) as gzip_file:
        yield gzip_file


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"s3:{rest}" if scheme in ("s3a", "s3n") else uri
    )
