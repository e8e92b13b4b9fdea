"""Base class and helpers for streaming jobs: file source, checkpointing and state store configuration."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylake import storage
from staylake.datasets import Dataset
from staylake.operators.cleaning import apply_types

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


class StreamingJob(ABC):
    """A job that reads Parquet files arriving in `inbox` and stores its checkpoint, state and output under `root`.

    A new instance with the same root resumes from the existing checkpoint.

    Attributes:
        name: the job name, also used as its directory name.
        dataset: the source dataset.
        columns: the raw columns that the job reads.
        needs_order: whether snapshots must arrive complete and in chronological order.
    """

    name: str
    dataset: Dataset
    columns: tuple[str, ...]
    needs_order = False

    def __init__(
        self, spark: SparkSession, root: str | None = None, inbox: str | None = None
    ):
        self.spark = spark
        self.root = storage.resolve_output_root(spark, root)
        self.folder = f"{self.root}/streams/{self.name}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.inbox = inbox or f"{self.folder}/inbox"

    @abstractmethod
    def write(self, rows: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for the input stream, whose columns are already typed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def settings(self) -> Mapping[str, str]:
        """Return the Spark config overrides for this job."""
        return {}

    def start(
        self, every: str | None = None, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`. Without one, process available files and stop."""
        reader = self.spark.readStream.schema(self.dataset.raw_schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = self.write(
            apply_types(reader.parquet(self.inbox).select(*self.columns), self.dataset)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _override_settings(
            self.spark,
            {
                _STATE_PARTITIONS_KEY: str(_get_state_partition_count(self.spark)),
                **self.settings(),
            },
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, max_files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(max_files_per_batch=max_files_per_batch).awaitTermination()


def disk_state_store_settings() -> dict[str, str]:
    """Return RocksDB settings for unbounded state: it is kept on disk and each batch uploads only a changelog."""
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at one per core in local mode as each batch writes every partition."""
    num_partitions = int(spark.conf.get(_STATE_PARTITIONS_KEY))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if storage.is_single_machine(spark)
        else num_partitions
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame reused by several writes in a batch. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A streaming query copies it at startup and so keeps the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
