"""Completeness checks for missing files and calendar dates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    last,
    length,
    lit,
    nullifzero,
    when,
)

from staylake.datasets import CALENDAR, DATASETS, SNAPSHOT_KEYS
from staylake.operators.nights import pack_nights, unpack_nights
from staylake.sources.folders import open_market


def check_snapshot_completeness(
    tables: Mapping[str, DataFrame], min_percent: int = 80
) -> DataFrame:
    """Classify each dataset in each city snapshot as `missing`, `shrunk` or `ok`.

    A dataset is `shrunk` if it has less than `min_percent` percent of the rows of its previous non-empty snapshot.
    """
    tagged_dfs = [
        df.select(*SNAPSHOT_KEYS, lit(name).alias("source"))
        for name, df in tables.items()
    ]
    row_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(*(count_if(col("source") == name).alias(name) for name in tables))
        .unpivot(list(SNAPSHOT_KEYS), list(tables), "dataset", "row_count")
    )
    dataset_window = Window.partitionBy("city", "dataset").orderBy("snapshot_date")
    preceding_window = dataset_window.rowsBetween(Window.unboundedPreceding, -1)
    status = (
        when(col("row_count") == 0, "missing")
        .when(col("row_count") * 100 < col("previous_count") * min_percent, "shrunk")
        .otherwise("ok")
    )
    previous_count = last(nullifzero("row_count"), ignorenulls=True).over(
        preceding_window
    )
    return row_counts.withColumn("previous_count", previous_count).withColumn(
        "status", status
    )


def find_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Find the missing date ranges between the first and last night of each listing's calendar.

    Dates are packed into bitmask blocks, and each block's night count is compared with the days elapsed since
    the previous block's last night. Blocks that match are not unpacked, so a complete calendar expands to few rows.
    """
    listing_keys = [*SNAPSHOT_KEYS, "listing_id"]
    block_window = Window.partitionBy("listing_id", *SNAPSHOT_KEYS).orderBy("block")

    def get_last_date(start_column: str, day_mask: Column) -> Column:
        return when(day_mask != 0, date_add(start_column, length(F.bin(day_mask)) - 1))

    last_night = get_last_date("block", col("days"))
    candidate_blocks = (
        pack_nights(calendar, listing_keys)
        .withColumn("before_block", lag(last_night).over(block_window))
        .filter(~datediff(last_night, "before_block").eqNullSafe(bit_count("days")))
        .withColumns({"first_day": col("block"), "present": col("days")})
    )
    earlier_days_mask = expr(
        "present & (shiftleft(1, datediff(calendar_date, first_day)) - 1)"
    )
    previous_night = coalesce(
        get_last_date("first_day", earlier_days_mask), "before_block"
    )
    return (
        unpack_nights(candidate_blocks)
        .select(
            *listing_keys,
            date_add(previous_night, 1).alias("gap_start"),
            date_sub("calendar_date", 1).alias("gap_end"),
            (datediff("calendar_date", previous_night) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag city snapshots in which a dataset is missing or its row count has dropped sharply."""
    market = open_market(spark, data_dir)
    return check_snapshot_completeness(
        {dataset.name: market.history(dataset) for dataset in DATASETS}
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges missing from each listing's calendar, which distort occupancy."""
    return find_calendar_gaps(open_market(spark, data_dir).history(CALENDAR))
