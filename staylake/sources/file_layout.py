"""Control how partitioned writes distribute rows across tasks, which determines output file count and size."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

_MAX_FILE_AMPLIFICATION = 8
_MAX_FILES_PER_TASK = 32
_MAX_OPEN_FILES = 128
_MIN_ROWS_PER_FILE = 500
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
    # Each open file buffers one uncompressed page per column.
    "parquet.page.size": 64 << 10,
}

# Per session: the number of active `unsorted_writes` contexts and the config keys set for them.
_session_ref_counts: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so each write task keeps one file open per partition instead of sorting.

    Otherwise Spark sorts even presorted rows, buffering or spilling the task's entire input uncompressed.
    It still falls back to sorting the remaining rows once a task hits the open file limit. The settings are
    session-wide: they apply until the last context in any thread exits, and never override existing values.
    """
    with _settings_lock:
        if not _session_ref_counts[spark]:
            _applied_settings[spark] = [
                key
                for key in _UNSORTED_WRITE_SETTINGS
                if spark.conf.get(key, None) is None
            ]
            for key in _applied_settings[spark]:
                spark.conf.set(key, _UNSORTED_WRITE_SETTINGS[key])
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                for key in _applied_settings.pop(spark):
                    spark.conf.unset(key)


def rebalance_partitions(
    df: DataFrame, partition_by: Sequence[str], *, split_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by the partition columns. Spark splits any partition that is too large for one task.

    With `split_by`, rows are range partitioned and split only between values of those columns, so a window over
    them needs no extra shuffle. Spark then computes the last stage of `df` twice to sample the range boundaries.
    """
    if split_by:
        return df.repartitionByRange(*partition_by, *split_by)
    return df.hint("rebalance", *partition_by)


def is_clustered(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a scan is clustered well enough to be written without a shuffle.

    This holds if each task or input file covers few partitions. It also holds if a task can keep a file open for
    each of its partitions and has many rows for each, as in a history that was exported in batches of listings.
    The check reads only the partition columns, which is far cheaper than the shuffle it can avoid.
    """
    num_files, num_tasks, num_partitions, num_rows = _compute_partition_stats(
        df, spark_partition_id(), partition_by
    )
    if num_files > _MAX_OPEN_FILES * num_tasks:
        return False
    if (
        _is_nearly_sorted(num_files, num_tasks, num_partitions)
        or num_rows >= _MIN_ROWS_PER_FILE * num_files
    ):
        return True
    # Spark bin-packs small files into tasks by size, so a task can span many partitions even if the input is sorted.
    if len(df.inputFiles()) <= num_tasks:
        return False
    num_pairs, num_sources, num_partitions, _ = _compute_partition_stats(
        df, xxhash64(input_file_name()), partition_by
    )
    return _is_nearly_sorted(num_pairs, num_sources, num_partitions)


def _compute_partition_stats(
    df: DataFrame, source_id: Column, partition_by: Sequence[str]
) -> Row:
    """Count the distinct (source, partition) pairs, distinct sources, distinct partitions and total rows."""
    return (
        df.select(source_id.alias("source"), *partition_by)
        .groupBy("source", *partition_by)
        .count()
        .agg(
            count("*"),
            count_distinct("source"),
            count_distinct(*partition_by),
            zeroifnull(F.sum("count")),
        )
        .first()
    )


def _is_nearly_sorted(num_pairs: int, num_sources: int, num_partitions: int) -> bool:
    # For perfectly sorted input, num_pairs < num_sources + num_partitions.
    return num_pairs <= min(
        _MAX_FILE_AMPLIFICATION * (num_sources + num_partitions),
        _MAX_FILES_PER_TASK * num_sources,
    )
