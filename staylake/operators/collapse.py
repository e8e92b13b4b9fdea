"""Deduplication operators that reduce duplicate and conflicting rows to one row per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the minimum non-null value of each column. Rows with a null key are dropped.

    Using an aggregate combines duplicates map-side and makes the result independent of row order.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*(F.min(name).alias(name) for name in columns))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, emitting one row per key in the micro-batch where the key first appears.

    Streaming deduplication shuffles all rows for a key to the task that holds its state. Each task therefore
    deduplicates its own Arrow batches first, so that a heavily duplicated key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "position", pa.array(range(len(batch)), pa.int32())
            )
            yield batch.take(
                indexed.group_by(keys)
                .aggregate([("position", "min")])["position_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
