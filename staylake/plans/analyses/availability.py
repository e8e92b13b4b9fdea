"""Standard analyses of availability and occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
)

from staylake.datasets import CALENDAR
from staylake.functions.money import rounded_percent
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore


def count_availability(calendar: DataFrame, *keys: str) -> DataFrame:
    """Return the total and available calendar row counts and the percentage available for each group."""
    total_count = count("*")
    available_count = count_if("available")
    return calendar.groupBy(*keys).agg(
        total_count.alias("total_listings"),
        available_count.alias("available_listings"),
        rounded_percent(available_count, total_count).alias("pct_available"),
    )


def summarise_initial_availability(calendar: DataFrame, days: int = 30) -> DataFrame:
    """Return the share of listings available on each of the first `days` dates. Null dates sort first, as one group."""
    return (
        count_availability(calendar, "calendar_date")
        .orderBy(asc_nulls_first("calendar_date"))
        .limit(days)
    )


def rank_listings_by_occupancy(calendar: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the listings with the highest occupancy rate. Nights with null availability count only in the total."""
    booked_count = count_if(~col("available"))
    total_count = count("*")
    return (
        calendar.groupBy("listing_id")
        .agg(
            booked_count.alias("booked_days"),
            total_count.alias("total_days"),
            rounded_percent(booked_count, total_count).alias("occupancy_rate"),
        )
        .orderBy(desc("occupancy_rate"), asc_nulls_last("listing_id"))
        .limit(top_n)
    )


def daily_availability(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the share of listings available on each of the first 30 calendar dates."""
    availability = summarise_initial_availability(
        open_market(spark, data_dir).latest(CALENDAR)
    )
    return ResultStore(spark, root).save("daily_availability", availability)


def occupancy_rate_estimation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the 100 listings with the highest share of unavailable nights."""
    ranking = rank_listings_by_occupancy(open_market(spark, data_dir).latest(CALENDAR))
    return ResultStore(spark, root).save("occupancy_rate_estimation", ranking)
