"""Backfill job: clean the raw history once and write it to the same tables as the load job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.datasets import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    REVIEWS,
    SNAPSHOT_KEYS,
    Dataset,
)
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.jobs.concurrency import for_each_dataset
from staylake.operators.cleaning import clean, stamp
from staylake.sources.file_layout import is_clustered
from staylake.sources.raw_history import RawHistory
from staylake.sources.warehouse import Warehouse


def backfill(
    history: RawHistory,
    warehouse: Warehouse,
    processed_date: date,
    datasets: Sequence[Dataset] = DATASETS,
) -> None:
    """Parse, clean and write all historical snapshots. Shuffle only if the input is not clustered by snapshot."""

    def write_dataset(dataset: Dataset) -> None:
        raw_df = history.raw(dataset)
        cleaned_df = stamp(clean(raw_df, dataset), dataset, processed_date)
        warehouse.table(dataset.name).overwrite_partitions(
            cleaned_df, clustered=is_clustered(raw_df, SNAPSHOT_KEYS)
        )

    for_each_dataset(warehouse.spark, datasets, write_dataset)


def _backfill_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    dataset: Dataset,
    processed_date: date = DEFAULT_REPORTING_DATE,
) -> DataFrame:
    warehouse = Warehouse(spark, root)
    backfill(RawHistory(spark, data_dir), warehouse, processed_date, [dataset])
    return warehouse.history(dataset)


def transform_listings(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    processed_date: date = DEFAULT_REPORTING_DATE,
) -> DataFrame:
    """Parse and clean the full listings history, write it to a partitioned table and return that table."""
    return _backfill_dataset(spark, data_dir, root, LISTINGS, processed_date)


def transform_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the full calendar history, write it to a partitioned table and return that table."""
    return _backfill_dataset(spark, data_dir, root, CALENDAR)


def transform_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the full review history, write it to a partitioned table and return that table."""
    return _backfill_dataset(spark, data_dir, root, REVIEWS)
