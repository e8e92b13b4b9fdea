"""Warehouse table profiling: control totals for reconciliation before and after a load or retransform."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, stack

from staylake.datasets import DATASETS, PROCESSED_DATE, SNAPSHOT_KEYS, Dataset
from staylake.operators.small_tables import create_local_table
from staylake.sources.warehouse import Warehouse


def _aggregate_listing_totals(df: DataFrame, dataset: Dataset) -> DataFrame:
    known_columns = dataset.table_columns
    null_col = lit(None)
    return df.groupBy(
        lit(dataset.name).alias("dataset"),
        *SNAPSHOT_KEYS,
        col(dataset.listing_key).alias("listing_id"),
    ).agg(
        count("*").alias("row_count"),
        count(dataset.dated_by).alias("dated_rows"),
        (count_if("available") if "available" in known_columns else null_col)
        .cast("bigint")
        .alias("open_rows"),
        (F.sum("price") if "price" in known_columns else null_col)
        .cast("double")
        .alias("price_sum"),
        (F.min(col(PROCESSED_DATE).try_cast("date")) if dataset.stamped else null_col)
        .cast("date")
        .alias("stamp"),
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct listings, non-null dates and available nights, and sum prices, per dataset and partition.

    `processed_date` is the partition's earliest processing date. Metrics that do not apply to a dataset are null.
    """
    listing_totals = [
        _aggregate_listing_totals(warehouse.history(dataset), dataset)
        for dataset in DATASETS
    ]
    return (
        reduce(DataFrame.union, listing_totals)
        .groupBy("dataset", *SNAPSHOT_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("listing_id").alias("listing_count"),
            *(
                F.sum(name).alias(name)
                for name in ("dated_rows", "open_rows", "price_sum")
            ),
            F.min("stamp").cast("string").alias(PROCESSED_DATE),
        )
    )


def profile_extra_columns(warehouse: Warehouse) -> DataFrame:
    """Return row, non-null and distinct counts per partition for each source column outside the standard schema."""
    unpivoted_df = create_local_table(
        warehouse.spark,
        [],
        "dataset string, city string, snapshot_date string, column_name string, value string",
    )
    for dataset in DATASETS:
        df = warehouse.history(dataset)
        extra_columns = [
            name for name in df.columns if name not in dataset.table_columns
        ]
        if extra_columns:
            stack_args = [
                arg
                for name in extra_columns
                for arg in (lit(name), df[name].cast("string"))
            ]
            unpivoted_df = unpivoted_df.union(
                df.select(
                    lit(dataset.name),
                    *SNAPSHOT_KEYS,
                    stack(lit(len(extra_columns)), *stack_args),
                )
            )
    return unpivoted_df.groupBy("dataset", "column_name", *SNAPSHOT_KEYS).agg(
        count("*").alias("row_count"),
        count("value").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )
