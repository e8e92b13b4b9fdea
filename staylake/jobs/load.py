"""Load the downloaded files listed in the catalog into the three partitioned tables.

Each file atomically overwrites exactly one partition, so the job is idempotent and can be restarted after a
failure at any point. Each partition stores two markers: a file metadata fingerprint, which avoids decompressing an
unchanged file again, and a content fingerprint, which avoids a rewrite when a new download has the same content.
"""

import hashlib
import logging
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number, when, zeroifnull

from staylake.datasets import DATASETS, SNAPSHOT_KEYS, Dataset
from staylake.jobs.concurrency import for_each_dataset
from staylake.operators.cleaning import clean, stamp
from staylake.operators.small_tables import create_local_table
from staylake.operators.snapshots import build_snapshot_filter
from staylake.sources.catalog import file_requests
from staylake.sources.csv_files import (
    LandedFile,
    list_parts,
    read_records,
    readable_files,
    release_splits,
)
from staylake.sources.tables import BYTES_PER_COMMIT
from staylake.sources.warehouse import Warehouse
from staylake.storage import StoredFile

log = logging.getLogger(__name__)

_PARTITION_KEYS = ("dataset", *SNAPSHOT_KEYS)

# Files keyed by (city, snapshot date).
FilesBySnapshot = dict[tuple[str, str], LandedFile]


class UnreadableFilesError(RuntimeError):
    """Raised when a strict load finds invalid catalog entries or unreadable files."""


class Delivery:
    """Validate and load the files listed in a catalog, tracking the status of each.

    Args:
        catalog: rows matching `CATALOG_SCHEMA`.
        landing_root: output directory of the download job. If omitted, the URLs are read in place.
        datasets: if given, only files of these datasets are processed.
    """

    def __init__(
        self,
        catalog: DataFrame,
        landing_root: str | None = None,
        datasets: Sequence[Dataset] | None = None,
    ):
        self._spark = catalog.sparkSession
        self.datasets = tuple(datasets or DATASETS)
        self._requests = file_requests(catalog, landing_root)
        if datasets:
            self._requests = self._requests.filter(
                col("dataset").isin([dataset.name for dataset in datasets])
            )
        self._checked: dict[str, LandedFile | None] = {}
        # (dataset, city, snapshot date, path) of each file already loaded into its partition.
        self._finished: set[tuple[str, str, str, str]] = set()

    @cached_property
    def _wanted(self) -> list[Row]:
        """The partition keys and path of each valid request."""
        valid_requests = (
            self._requests.select(*_PARTITION_KEYS, "path")
            .dropna(subset="path")
            .collect()
        )
        if any(row.path.startswith(("http://", "https://")) for row in valid_requests):
            raise ValueError(
                "Files on the web cannot be read in place. Download them to a landing folder first."
            )
        return valid_requests

    def _readable(self, paths: Collection[str]) -> dict[str, LandedFile]:
        """Return the files that exist and are intact, keyed by path. Each is decompressed on first access."""
        unchecked_paths = set(paths) - self._checked.keys()
        self._checked |= dict.fromkeys(unchecked_paths) | readable_files(
            self._spark, unchecked_paths
        )
        return {path: self._checked[path] for path in paths if self._checked[path]}

    def _release(self, files: Collection[LandedFile]) -> None:
        """Release the temporary copies of files that have been loaded."""
        for path, file in list(self._checked.items()):
            if file in files:
                self._checked[path] = release_splits(self._spark, file)

    def readable_by_url(self) -> dict[str, LandedFile]:
        """Return the requested files that exist and are intact, keyed by URL."""
        readable = self._readable({row.path for row in self._wanted})
        return {
            url: readable[path]
            for url, path in self._requests.select("url", "path").collect()
            if path in readable
        }

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per requested file, with its load `status`.

        The first matching status applies: `invalid` (incomplete entry), `failed` (missing or corrupt),
        `ignored` (unknown dataset), `replaced` (superseded by a later file for the same partition) or `loaded`.
        """
        loaded_paths = {path for *_, path in self._finished}
        valid_paths = (
            loaded_paths
            | self._readable({row.path for row in self._wanted} - loaded_paths).keys()
        )
        readable_df = create_local_table(
            self._spark,
            [(path, True) for path in valid_paths],
            "path string, ok boolean",
        )
        newest_first = Window.partitionBy(*_PARTITION_KEYS, "ok").orderBy(
            desc("entry_id"), desc("file_no")
        )
        status = (
            when(col("path").isNull(), "invalid")
            .when(col("ok").isNull(), "failed")
            .when(col("dataset").isNull(), "ignored")
            .when(row_number().over(newest_first) > 1, "replaced")
            .otherwise("loaded")
        )
        outcomes_df = (
            self._requests.join(readable_df, "path", "left")
            .withColumn("status", status)
            .drop("ok")
        )
        # Safe to collect: there is one row per file, and Spark's readers need this list anyway.
        return self._spark.createDataFrame(outcomes_df.toArrow(), outcomes_df.schema)

    def files_to_load(
        self, dataset: Dataset, but: Collection[tuple[str, ...]] = ()
    ) -> FilesBySnapshot:
        """Return the file to load per partition of the dataset, excluding the (*partition keys, path) tuples in `but`."""
        selected_df = self.outcomes.filter(
            (col("status") == "loaded") & (col("dataset") == dataset.name)
        )
        rows = [
            row
            for row in selected_df.select(*_PARTITION_KEYS, "path").collect()
            if tuple(row) not in but
        ]
        readable = self._readable({row.path for row in rows})
        return {(row.city, row.snapshot_date): readable[row.path] for row in rows}

    def _find_finished(self, warehouse: Warehouse) -> set[tuple[str, str, str, str]]:
        """Return the already loaded requests whose file size and modification time are unchanged."""
        tables = {
            dataset.name: table
            for dataset in self.datasets
            if (table := warehouse.table(dataset.name)).exists()
        }
        candidates = [row for row in self._wanted if row.dataset in tables]
        parts = list_parts(self._spark, (row.path for row in candidates))
        return {
            tuple(row)
            for row in candidates
            if tables[row.dataset].has_mark(
                (row.city, row.snapshot_date),
                _file_metadata_fingerprint(parts[row.path]),
            )
        }

    def load(
        self,
        warehouse: Warehouse,
        processed_date: date,
        *,
        strict: bool = False,
        reload: bool = False,
        bytes_per_commit: int = BYTES_PER_COMMIT,
    ) -> None:
        """Clean the delivered files and overwrite their partitions, leaving all other partitions unchanged.

        Args:
            strict: raise before writing if an entry is invalid or a file is unreadable, instead of skipping it.
            reload: also rewrite partitions that are up to date, e.g. after the cleaning rules change.
            bytes_per_commit: approximate input size per write, which limits the work lost on failure.
        """
        self._finished = set() if reload else self._find_finished(warehouse)
        error_rows = self.outcomes.filter(
            col("status").isin("invalid", "failed")
        ).collect()
        skipped = [
            f"{row.status}: {row.file_name} of entry {row.entry_id}"
            for row in error_rows
        ]
        if skipped and strict:
            raise UnreadableFilesError("; ".join(skipped))
        if skipped:
            log.warning("Skipping %d files (%s)", len(skipped), "; ".join(skipped))

        def load_dataset(dataset: Dataset) -> None:
            table = warehouse.table(dataset.name)
            files = self.files_to_load(dataset, but=self._finished)
            pending_files = {
                snapshot: file
                for snapshot, file in files.items()
                if reload or not table.has_mark(snapshot, _content_fingerprint(file))
            }
            log.info(
                "%s: %d delivered files are to be loaded",
                dataset.name,
                len(pending_files),
            )
            for snapshot in files.keys() - pending_files.keys():
                table.mark(snapshot, _file_metadata_fingerprint(files[snapshot].parts))
            remaining_snapshots = set(pending_files)
            for batch in _batch_files_by_size(pending_files, bytes_per_commit):
                _commit(batch, dataset, warehouse, processed_date)
                remaining_snapshots -= batch.keys()
                self._release(
                    set(files.values())
                    - {files[snapshot] for snapshot in remaining_snapshots}
                )

        for_each_dataset(self._spark, self.datasets, load_dataset)

    def report(self, warehouse: Warehouse) -> DataFrame:
        """Return each requested file's status and, if it is readable, its row count. Call this after `load`.

        Counts for loaded files come from the tables, so only ignored and replaced files need to be parsed.
        """
        is_loaded = col("status") == "loaded"
        snapshot_filter = build_snapshot_filter(self.outcomes.filter(is_loaded))
        stored_dfs = [
            snapshot_filter(warehouse.history(dataset)).select(
                lit(dataset.name).alias("dataset"), *SNAPSHOT_KEYS
            )
            for dataset in self.datasets
        ]
        stored_counts_df = (
            reduce(DataFrame.union, stored_dfs)
            .groupBy(*_PARTITION_KEYS)
            .agg(count("*").alias("stored"))
        )

        unused = (
            self.outcomes.filter(col("status").isin("ignored", "replaced"))
            .select("path")
            .collect()
        )
        files = [
            (file, (path,))
            for path, file in self._readable(
                sorted({row.path for row in unused})
            ).items()
        ]
        parsed_counts_df = (
            read_records(self._spark, files, ["path"])
            .groupBy("path")
            .agg(count("*").alias("parsed"))
        )

        row_count = when(is_loaded, zeroifnull("stored")).when(
            col("status").isin("ignored", "replaced"), zeroifnull("parsed")
        )
        return (
            self.outcomes.join(stored_counts_df, list(_PARTITION_KEYS), "left")
            .join(parsed_counts_df, "path", "left")
            .withColumn("row_count", row_count)
            .select(
                "entry_id",
                "file_no",
                *SNAPSHOT_KEYS,
                "file_name",
                "dataset",
                "status",
                "row_count",
            )
        )


def load_catalog(
    catalog: DataFrame,
    warehouse: Warehouse,
    processed_date: date,
    *,
    landing_root: str | None = None,
    strict: bool = False,
    reload: bool = False,
) -> DataFrame:
    """Load every file listed in the catalog into the warehouse and return a per-file status report."""
    delivery = Delivery(catalog, landing_root)
    delivery.load(warehouse, processed_date, strict=strict, reload=reload)
    return delivery.report(warehouse)


def read_cleaned(
    spark: SparkSession, files: FilesBySnapshot, dataset: Dataset
) -> DataFrame:
    """Read and clean the files, returning the dataset's standard columns plus any extra source columns."""
    raw_df = read_records(
        spark,
        [(file, snapshot) for snapshot, file in files.items()],
        SNAPSHOT_KEYS,
        expected=list(dataset.columns),
        reserved=set(dataset.table_columns) - set(dataset.columns),
    )
    return clean(raw_df, dataset)


def _content_fingerprint(file: LandedFile) -> str:
    """Fingerprint everything that determines a partition's rows, except the cleaning rules and processing date."""
    return f"loaded-{_digest([*file.header, *file.fingerprints])}"


def _file_metadata_fingerprint(parts: Iterable[StoredFile]) -> str:
    """Fingerprint a file by the URI, size and modification time of its parts, without reading it."""
    return "from-" + _digest(
        f"{part.uri} {part.size} {part.modified}" for part in parts
    )


def _digest(values: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()


def _batch_files_by_size(
    files: FilesBySnapshot, bytes_per_batch: int
) -> Iterator[FilesBySnapshot]:
    """Yield file batches of roughly the given size. Always yields at least one, so the table gets created."""
    batch, batch_bytes = {}, 0
    for snapshot, file in files.items():
        if batch_bytes >= bytes_per_batch:
            yield batch
            batch, batch_bytes = {}, 0
        batch[snapshot] = file
        batch_bytes += file.size
    yield batch


def _commit(
    files: FilesBySnapshot, dataset: Dataset, warehouse: Warehouse, processed_date: date
) -> None:
    table = warehouse.table(dataset.name)
    cleaned_df = stamp(
        read_cleaned(warehouse.spark, files, dataset), dataset, processed_date
    )
    table.overwrite_partitions(cleaned_df, clustered=True)
    for snapshot, file in files.items():
        if file.has_records:
            table.mark(snapshot, _content_fingerprint(file))
            table.mark(snapshot, _file_metadata_fingerprint(file.parts))
        else:
            table.overwrite_with_nothing(snapshot)
