"""Utilities for managing broadcast joins, shuffle file cleanup and Arrow batch sizes."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from staylake.storage import materialise

BROADCAST_ROWS = 200_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialise a narrow lookup table and mark it for broadcast if it has at most `BROADCAST_ROWS` rows.

    Larger tables use a shuffle hash join, which avoids sorting the texts on the other side of the join. Adaptive
    query execution splits any skewed keys on that side.
    """
    materialised = materialise(rows)
    return (
        broadcast(materialised)
        if materialised.count() <= BROADCAST_ROWS
        else materialised.hint("shuffle_hash")
    )


def deduplicate_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per `key`. Duplicates are found in `keys`, which must contain each key at least as often as `rows`.

    Spark deduplicates wide rows by sorting all of them twice, so this sorts only the rows with duplicate keys.
    """
    duplicate_keys = prepare_lookup_table(
        keys.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    if duplicate_keys.isEmpty():
        return rows
    unique_rows, duplicate_rows = (
        rows.join(duplicate_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"]))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for jobs that materialise every step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_slices(
    values: pa.Array, max_length: int, max_rows: int = 1024
) -> Iterator[pa.Array]:
    """Yield slices of a string or list array, each with at most `max_rows` rows and about `max_length` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = np.concatenate(
        ([0], np.cumsum(length_fn(values).to_numpy(), dtype=np.int64))
    )
    start = 0
    while start < len(values):
        stop = min(
            start + max_rows, int(np.searchsorted(offsets, offsets[start] + max_length))
        )
        yield values[start:stop]
        start = stop
