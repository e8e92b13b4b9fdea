"""Checks for parse failures and price outliers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, count, inline_outer, lit, struct

from staylake.datasets import DATASETS, LISTINGS, SNAPSHOT_KEYS, Dataset, ColumnKind
from staylake.functions.money import eval_as_decimal
from staylake.operators.cleaning import PARSERS
from staylake.operators.collapse import min_per_key
from staylake.operators.ranking import order_statistics
from staylake.operators.small_tables import broadcast_if_small
from staylake.sources.folders import open_market
from staylake.sources.raw_history import RawHistory

_PARSED_KINDS = (
    ColumnKind.WHOLE_NUMBER,
    ColumnKind.NUMBER,
    ColumnKind.PRICE,
    ColumnKind.DATE,
)


def count_parse_failures(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows, nulls and unparseable values per file and parsed column."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            (count(name) - count(PARSERS[kind](col(name)))).alias("unreadable_count"),
        )
        for name, kind in dataset.columns.items()
        if kind in _PARSED_KINDS and name in raw_df.columns
    ]
    file_stats = raw_df.groupBy(*SNAPSHOT_KEYS).agg(
        array(*column_stats).alias("findings")
    )
    return file_stats.select(
        lit(dataset.name).alias("dataset"), *SNAPSHOT_KEYS, inline_outer("findings")
    )


def flag_price_outliers(listings: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Flag listings priced above Tukey's upper fence for their city and room type.

    Expects one snapshot per city. The fence is `iqr_multiplier` interquartile ranges above the exact third quartile.
    """
    group_keys = ["city", "room_type"]
    priced_listings = min_per_key(
        listings, ["id", "city"], ["room_type", "price"]
    ).filter((col("price") > 0) & col("room_type").isNotNull())
    quartiles = order_statistics(
        priced_listings,
        group_keys,
        "price",
        q1=lambda size: ceil(size / 4),
        q3=lambda size: ceil(3 * size / 4),
    )

    def compute_upper_fence(q1: Column, q3: Column) -> Column:
        return q3 + iqr_multiplier * (q3 - q1)

    fences = quartiles.withColumn(
        "upper_fence", eval_as_decimal(compute_upper_fence, col("q1"), col("q3"))
    )
    return priced_listings.join(broadcast_if_small(fences), group_keys).select(
        "city",
        "id",
        "room_type",
        "price",
        "q1",
        "q3",
        "upper_fence",
        (col("price") > col("upper_fence")).alias("is_outlier"),
    )


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would silently convert to null, per file and column of the raw history."""
    history = RawHistory(spark, data_dir)
    return reduce(
        DataFrame.union,
        (count_parse_failures(history.raw(dataset), dataset) for dataset in DATASETS),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current listings with implausibly high prices, which distort the price rankings."""
    return flag_price_outliers(open_market(spark, data_dir).latest(LISTINGS))
