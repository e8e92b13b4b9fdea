"""Upsert batches into a partitioned table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, struct

from staylake.sources.tables import PartitionedTable


def get_affected_partitions(
    df: DataFrame, table: PartitionedTable
) -> set[tuple[str, ...]]:
    """Return the distinct non-null partition values in `df`. Each tuple identifies one partition in the catalog."""
    partitions = map(tuple, df.select(*table.partition_by).distinct().collect())
    return {values for values in partitions if None not in values}


def merge_into(
    table: PartitionedTable,
    updates_df: DataFrame,
    merge_keys: Sequence[str],
    merge_func: Callable[[DataFrame], DataFrame],
    *,
    clustered: bool = False,
) -> None:
    """Upsert `updates_df` into a table on `merge_keys`.

    `merge_func` reduces rows with the table's schema to one per key. If it is insensitive to row order and
    duplicates, the merge is idempotent: batches may arrive in any order and a failed batch can simply be retried.
    Set `clustered` if `merge_func` also clusters its output by partition.
    """
    if not table.exists():
        table.overwrite_partitions(merge_func(updates_df), clustered=clustered)
    elif set(table.partition_by) <= set(merge_keys):
        existing_df = table.read_partitions(get_affected_partitions(updates_df, table))
        table.overwrite_partitions(
            merge_func(existing_df.unionByName(updates_df)), clustered=clustered
        )
    else:
        _merge_across_partitions(table, updates_df, merge_keys, merge_func, clustered)


def _merge_across_partitions(
    table: PartitionedTable,
    updates_df: DataFrame,
    merge_keys: Sequence[str],
    merge_func: Callable[[DataFrame], DataFrame],
    clustered: bool,
) -> None:
    """Upsert keys that can move between partitions, also rewriting their old partitions, which may become empty."""
    matched_df = table.read().join(
        updates_df.select(*merge_keys).distinct(), list(merge_keys), "left_semi"
    )
    affected_partitions = get_affected_partitions(
        updates_df.unionByName(matched_df), table
    )
    if not affected_partitions:
        return
    merged_df = merge_func(
        table.read_partitions(affected_partitions).unionByName(updates_df)
    )
    observation = Observation()
    written_partitions = collect_set(struct(*table.partition_by)).alias("partitions")
    table.overwrite_partitions(
        merged_df.observe(observation, written_partitions), clustered=clustered
    )
    for stale_partition in affected_partitions - set(
        map(tuple, observation.get["partitions"])
    ):
        table.overwrite_with_nothing(stale_partition)
