"""Read landed gzip CSV files, using each file's own header as its schema.

Gzip is not splittable, so Spark would parse each file in a single task. Large files are therefore split during
validation, which is many times faster than parsing them. A file may also be landed as a directory of the same name
containing gzip part files, each with a header.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.types import StringType, StructField, StructType

from staylake.operators.small_tables import create_local_table
from staylake.sources.file_tasks import check_file, for_each_file
from staylake.storage import (
    StoredFile,
    as_uri,
    list_files,
    get_path_and_uri,
    remove,
    scratch_folder,
)

log = logging.getLogger(__name__)

# Quoted fields may contain commas and line breaks, and a quote is escaped by doubling it.
_DIALECT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}
# Keep records with too few or too many fields. The corrupt record column name cannot collide with a source column.
_ERROR_HANDLING_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "not kept",
    "ignoreCorruptFiles": False,
}
BYTES_PER_TASK = 16 << 20
_GZIP_COMPRESSION_RATIO = 4
_MAX_CONCURRENT_REQUESTS = 8


class FileSplit(NamedTuple):
    """The input of one task, identified by the path passed to Spark's reader and the URI that Spark reports."""

    path: str
    uri: str


@dataclass(frozen=True)
class LandedFile:
    """A validated file whose parts are all intact and share the same header. `fingerprints` identify its content."""

    parts: tuple[StoredFile, ...]
    pieces: tuple[FileSplit, ...]
    header: tuple[str, ...]
    line_end: str
    has_records: bool
    fingerprints: tuple[str, ...]
    scratch_folders: tuple[str, ...]

    @property
    def size(self) -> int:
        """The compressed size in bytes."""
        return sum(part.size for part in self.parts)


# A file and the label column values to add to its records.
LabelledFile = tuple[LandedFile, tuple[str, ...]]


def list_parts(
    spark: SparkSession, paths: Iterable[str]
) -> dict[str, list[StoredFile]]:
    """List the part files at each path. A missing path maps to an empty list."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return dict(pool.map(lambda path: (path, list_files(spark, path)), set(paths)))


def readable_files(
    spark: SparkSession, paths: Iterable[str], bytes_per_task: int = BYTES_PER_TASK
) -> dict[str, LandedFile]:
    """Validate the files in parallel and return those that exist, are intact and have a header, keyed by path.

    Spark's `ignoreCorruptFiles` would keep the first rows of a truncated file and silently load partial data
    for a city. Parts larger than `bytes_per_task` are split into a scratch directory in the same pass.
    """
    parts_by_path = {
        path: parts for path, parts in list_parts(spark, paths).items() if parts
    }
    all_parts = sorted(
        {part for parts in parts_by_path.values() for part in parts},
        key=lambda part: part.uri,
    )
    large_parts = [part for part in all_parts if part.size > bytes_per_task]
    scratch_dir = scratch_folder(spark) if large_parts else None
    split_dirs = {
        part: f"{scratch_dir}/{index}" for index, part in enumerate(large_parts)
    }
    results = (
        _validate_parts(
            spark, all_parts, split_dirs, bytes_per_task * _GZIP_COMPRESSION_RATIO
        )
        if parts_by_path
        else {}
    )

    def get_splits(part: StoredFile) -> list[FileSplit]:
        if results[part].pieces:
            path, uri = get_path_and_uri(spark, split_dirs[part])
            return [
                FileSplit(f"{path}/{name}", f"{uri}/{name}")
                for name in results[part].pieces
            ]
        if part in split_dirs:
            log.warning(
                "%s has stray quotes or huge records, and is parsed by one task",
                part.path,
            )
        return [FileSplit(part.path, part.uri)]

    valid_files = {}
    for path, parts in parts_by_path.items():
        part_results = [results[part] for part in parts]
        layouts = {
            row.header and (_normalise_column_names(row.header), row.line_end)
            for row in part_results
        }
        if len(layouts) == 1 and None not in layouts:
            has_records = any(row.has_records for row in part_results)
            fingerprints = tuple(row.fingerprint for row in part_results)
            splits = tuple(split for part in parts for split in get_splits(part))
            temp_dirs = tuple(split_dirs[part] for part in parts if part in split_dirs)
            valid_files[path] = LandedFile(
                tuple(parts),
                splits,
                *layouts.pop(),
                has_records,
                fingerprints,
                temp_dirs,
            )
    return valid_files


def release_splits(spark: SparkSession, file: LandedFile) -> LandedFile:
    """Delete a file's temporary splits and return a copy that reads from the original parts."""
    for split_dir in file.scratch_folders:
        remove(spark, split_dir)
    return replace(
        file,
        pieces=tuple(FileSplit(part.path, part.uri) for part in file.parts),
        scratch_folders=(),
    )


def read_records(
    spark: SparkSession,
    files: Sequence[LabelledFile],
    labels: Sequence[str],
    expected: Sequence[str] = (),
    reserved: Collection[str] = (),
) -> DataFrame:
    """Read all files as string columns, add each file's `labels` and union the results by column name.

    Empty fields, missing fields and missing columns are null, and extra fields are dropped. The `expected`
    columns are always present. A source column whose name collides with a label or a `reserved` column is
    renamed with a `_` suffix.
    """
    reserved_names = {*labels, *reserved}
    dfs = [
        spark.range(0).select(
            *(lit(None).cast("string").alias(name) for name in [*expected, *labels])
        )
    ]
    for header, records_df in scan_by_header(spark, files, labels):
        dfs.append(
            records_df.toDF(*_deduplicate_names(header, reserved_names), *labels)
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def scan_by_header(
    spark: SparkSession, files: Sequence[LabelledFile], labels: Sequence[str]
) -> Iterator[tuple[tuple[str, ...], DataFrame]]:
    """Yield one scan per distinct header and line ending, with columns `field_0`, `field_1`, ..., then the labels."""
    splits_by_layout = defaultdict(list)
    for file, values in files:
        splits_by_layout[file.header, file.line_end] += [
            (split, values) for split in file.pieces
        ]
    label_schema = ", ".join(f"{name} string" for name in ("piece_uri", *labels))
    unmatched_error = raise_error(
        concat(lit("Read a file that was not asked for: "), "piece_uri")
    )

    for (header, line_sep), splits in sorted(splits_by_layout.items()):
        fields = [f"field_{index}" for index in range(len(header))]
        csv_df = spark.read.options(
            **_DIALECT, **_ERROR_HANDLING_OPTIONS, lineSep=line_sep
        ).csv(
            sorted({_escape_glob(split.path) for split, _ in splits}),
            StructType([StructField(name, StringType()) for name in header]),
        )
        labels_df = create_local_table(
            spark, [(split.uri, *values) for split, values in splits], label_schema
        )
        records_df = (
            csv_df.select("*", csv_df.metadataColumn("_metadata").file_path)
            .toDF(*fields, "piece_uri")
            .join(labels_df, "piece_uri", "left")
        )
        yield header, records_df.select(
            *fields, *(coalesce(name, unmatched_error).alias(name) for name in labels)
        )


def _validate_parts(
    spark: SparkSession,
    parts: Sequence[StoredFile],
    folders: Mapping[StoredFile, str],
    text_bytes: int,
) -> dict[StoredFile, Row]:
    """Return the `check_file` result for each part. Parts in `folders` are also split into their mapped directory."""
    split_dir_uris = {
        part: as_uri(spark, split_dir) for part, split_dir in folders.items()
    }
    task_args = [
        (_percent_encode_non_ascii(part.uri), split_dir_uris.get(part), text_bytes)
        for part in parts
    ]
    results_df = for_each_file(
        create_local_table(
            spark, task_args, "uri string, pieces_uri string, text_bytes bigint"
        ),
        len(task_args),
        check_file,
        "uri string, header array<string>, line_end string, has_records boolean, fingerprint string, "
        "pieces array<string>",
    )
    results_by_uri = {row.uri: row for row in results_df.collect()}
    return {part: results_by_uri[_percent_encode_non_ascii(part.uri)] for part in parts}


def _normalise_column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Convert a header to unique names of lower-case letters, digits and underscores, which are valid in any table."""
    return _deduplicate_names(
        [
            re.sub(r"[^a-z0-9_]", "_", name.strip().lower()) or "unnamed"
            for name in header
        ]
    )


def _deduplicate_names(
    names: Sequence[str], reserved_names: Collection[str] = ()
) -> tuple[str, ...]:
    unique_names: list[str] = []
    for name in names:
        if name in reserved_names or name in unique_names:
            while name in reserved_names or name in unique_names or name in names:
                name += "_"
        unique_names.append(name)
    return tuple(unique_names)


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _percent_encode_non_ascii(uri: str) -> str:
    return re.sub(r"[^\x00-\x7f]+", lambda match: quote(match[0]), uri)
