"""Approximate distinct counts using HyperLogLog, and quantiles using Spark's Greenwald-Khanna sketch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
)

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore

# 2^14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard errors.
_LOG2_REGISTERS = 14
_PERCENTILES = (10, 50, 90, 99)


def _hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch. They are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's HLL sketches and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_market_size(listings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct listings, hosts and neighbourhoods, per city and overall (null city)."""
    metric_cols = {
        "total_listings": "id",
        "unique_hosts": "host_id",
        "unique_neighbourhoods": "neighbourhood_cleansed",
    }
    return (
        listings.groupBy("city")
        .agg(
            count("*").alias("row_count"),
            *(_hll_sketch(F.col(col)).alias(name) for name, col in metric_cols.items()),
        )
        .rollup("city")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(_estimate_distinct_count(name).alias(name) for name in metric_cols),
        )
    )


def estimate_price_percentiles(calendar: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Count available nights with a positive price and estimate four price percentiles per city and month of stay.

    Each percentile is an observed price. Its rank error is at most the number of nights divided by `accuracy`.
    """
    valid_price = when(
        F.col("calendar_date").isNotNull() & (F.col("price") > 0), F.col("price")
    )
    quantiles = percentile_approx(
        valid_price, [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return (
        calendar.filter(F.col("available"))
        .groupBy("city", trunc("calendar_date", "month").alias("stay_month"))
        .agg(
            count(valid_price).alias("nights"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
        .filter(F.col("nights") > 0)
    )


def sketch_guests(reviews: DataFrame) -> DataFrame:
    """Build one HLL sketch of guests per city and year. Sketches from later loads can be appended incrementally."""
    return (
        reviews.filter(
            F.col("reviewer_id").isNotNull() & F.col("review_date").isNotNull()
        )
        .groupBy("city", year("review_date").alias("review_year"))
        .agg(_hll_sketch(F.col("reviewer_id")).alias("sketch"))
    )


def estimate_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per city and year, per city, per year and overall. Null marks a rolled-up dimension."""
    return sketches.cube("city", "review_year").agg(
        _estimate_distinct_count("sketch").alias("guests")
    )


def approx_general_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings, hosts and neighbourhoods per city and overall, across the full history."""
    return estimate_market_size(open_market(spark, data_dir).history(LISTINGS))


def approx_nightly_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles of available nights per city and month of stay, across the full calendar history."""
    return estimate_price_percentiles(open_market(spark, data_dir).history(CALENDAR))


def approx_distinct_guests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save one guest sketch per city and year, then save the distinct counts estimated from those sketches alone."""
    store = ResultStore(spark, root)
    sketches = store.save(
        "guest_sketches", sketch_guests(open_market(spark, data_dir).history(REVIEWS))
    )
    return store.save("approx_distinct_guests", estimate_guests(sketches))
