"""Snapshot filtering and ordering. Each city has its own snapshot dates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead

from staylake.datasets import SNAPSHOT_KEYS
from staylake.functions.predicates import is_one_of
from staylake.operators.small_tables import broadcast_if_small

_MAX_PREDICATE_SNAPSHOTS = 50_000


def build_snapshot_filter(
    snapshots: DataFrame,
    *,
    newest_only: bool = False,
    most_listed: int = _MAX_PREDICATE_SNAPSHOTS,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters to the city snapshots in `snapshots`, or to only the latest one per city.

    Up to `most_listed` snapshots are inlined as a literal predicate, which enables partition pruning and row
    group skipping. Above that limit, the filter falls back to a semi join.
    """
    keys = snapshots.select(*SNAPSHOT_KEYS).distinct()
    collected_keys = sorted(keys.take(most_listed + 1))
    if len(collected_keys) > most_listed:
        if newest_only:
            keys = keys.groupBy("city").agg(
                F.max("snapshot_date").alias("snapshot_date")
            )
        return lambda df: df.join(keys, list(SNAPSHOT_KEYS), "left_semi").select(
            *df.columns
        )

    predicate = is_one_of(
        SNAPSHOT_KEYS, dict(collected_keys).items() if newest_only else collected_keys
    )
    return lambda df: df.filter(predicate)


def filter_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of each city's latest snapshot."""
    return df.transform(build_snapshot_filter(df, newest_only=True))


def build_snapshot_sequence(df: DataFrame) -> DataFrame:
    """Return one row per city snapshot with its `previous_snapshot`, `next_snapshot` and `later_snapshots` count."""
    snapshot_window = Window.partitionBy("city").orderBy("snapshot_date")
    sequence = (
        df.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns(
            {
                "previous_snapshot": lag("snapshot_date").over(snapshot_window),
                "next_snapshot": lead("snapshot_date").over(snapshot_window),
                "later_snapshots": count("*").over(
                    snapshot_window.rowsBetween(1, Window.unboundedFollowing)
                ),
            }
        )
    )
    return broadcast_if_small(sequence)


def split_into_snapshot_batches(df: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split `df` into up to `max_batches` batches of whole snapshots, oldest first. Always returns at least one."""
    # Safe to collect: there is at most one snapshot date per day, regardless of table size.
    dates = sorted(day for (day,) in df.select("snapshot_date").distinct().collect())
    date_batches = (
        dates[i * len(dates) // max_batches : (i + 1) * len(dates) // max_batches]
        for i in range(max_batches)
    )
    return [
        df.filter(col("snapshot_date").between(batch[0], batch[-1]))
        for batch in date_batches
        if batch
    ] or [df]
