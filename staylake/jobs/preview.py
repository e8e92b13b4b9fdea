"""Dry run of the load job that reports how a delivery would change the stored tables."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from staylake.datasets import PROCESSED_DATE, SNAPSHOT_KEYS, Dataset
from staylake.functions.predicates import is_one_of
from staylake.jobs.load import Delivery, read_cleaned
from staylake.sources.warehouse import Warehouse


def _hash_rows(
    df: DataFrame,
    dataset: Dataset,
    replaced_partitions: Collection[tuple[str, str]],
    is_delivered: bool,
) -> DataFrame:
    # Ignore null fields so that a missing column hashes the same as a null one.
    hash_columns = sorted(
        set(df.columns) - {PROCESSED_DATE} if dataset.stamped else df.columns
    )
    row_json = to_json(struct(*hash_columns), {"ignoreNullFields": "true"})
    return df.select(
        lit(dataset.name).alias("dataset"),
        *SNAPSHOT_KEYS,
        when(is_one_of(SNAPSHOT_KEYS, replaced_partitions), unhex(md5(row_json))).alias(
            "digest"
        ),
        lit(is_delivered).alias("is_delivered"),
    )


def preview_changes(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Count the kept, added and removed rows for each partition the delivery would overwrite or create.

    No table is written. Rows are compared by a hash of all columns except the processing date, so an updated
    row counts as one removed and one added. Duplicate rows are counted individually. New partitions have
    nothing to compare against, so only their row counts are shuffled.
    """
    hashed_dfs = []
    for dataset in delivery.datasets:
        files = delivery.files_to_load(dataset)
        table = warehouse.table(dataset.name)
        replaced_partitions = (
            files.keys() & map(tuple, table.partitions().collect())
            if table.exists()
            else set()
        )
        hashed_dfs.append(
            _hash_rows(
                read_cleaned(warehouse.spark, files, dataset),
                dataset,
                replaced_partitions,
                is_delivered=True,
            )
        )
        if replaced_partitions:
            hashed_dfs.append(
                _hash_rows(
                    table.read_partitions(replaced_partitions),
                    dataset,
                    replaced_partitions,
                    is_delivered=False,
                )
            )

    delivered_count = count_if("is_delivered")
    stored_count = count_if(~col("is_delivered"))
    kept_count = least(delivered_count, stored_count)
    counts = {
        "kept_rows": kept_count,
        "added_rows": delivered_count - kept_count,
        "removed_rows": stored_count - kept_count,
    }
    return (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("dataset", *SNAPSHOT_KEYS, "digest")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("dataset", *SNAPSHOT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
