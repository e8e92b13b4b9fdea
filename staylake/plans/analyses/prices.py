"""Standard analyses of prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    month,
    percentile_approx,
    when,
)

from staylake.datasets import CALENDAR, LISTINGS, SNAPSHOT_KEYS
from staylake.functions.money import (
    merge_sums_and_counts,
    rounded_mean,
    rounded_mean_from_totals,
    sum_and_count,
)
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore


def rank_areas_by_nightly_price(
    listings: DataFrame, calendar: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the most expensive room type and neighbourhood pairs, by the mean of their positive calendar prices.

    Nights are joined to listings within the same city and snapshot. The calendar is pre-aggregated to one row
    per listing before the join, to avoid a full shuffle of the largest table.
    """
    area_keys = ["room_type", "neighbourhood_cleansed"]
    listing_keys = [*SNAPSHOT_KEYS, "id"]
    valid_price = when(col("price") > 0, col("price"))
    price_totals = (
        calendar.withColumnRenamed("listing_id", "id")
        .groupBy(*listing_keys)
        .agg(sum_and_count(valid_price).alias("nights"))
        .filter(col("nights.count") > 0)
    )
    return (
        listings.dropna(subset=area_keys)
        .join(price_totals, listing_keys)
        .groupBy(*area_keys)
        .agg(
            rounded_mean_from_totals(merge_sums_and_counts(col("nights"))).alias(
                "avg_price"
            ),
            count_distinct("id").alias("total_listings"),
        )
        .orderBy(desc("avg_price"), *area_keys)
        .limit(top_n)
    )


def mean_open_price_by_month(calendar: DataFrame) -> DataFrame:
    """Return the mean price of available nights per city and month of the year. Null dates form a null month."""
    return (
        calendar.filter(col("available"))
        .groupBy("city", month("calendar_date").alias("month"))
        .agg(rounded_mean(col("price")).alias("average_price"))
        .dropna(subset=["average_price"])
        .orderBy("city", "month")
    )


def describe_property_types(
    listings: DataFrame, top_n: int = 20, accuracy: int = 20_000
) -> DataFrame:
    """Return the listing count, mean price and approximate median price of the most common property types.

    The median is an observed price from the group. Its rank error is at most the group size divided by `accuracy`.
    """
    return (
        listings.dropna(subset=["price"])
        .groupBy("property_type")
        .agg(
            count("*").alias("listing_count"),
            rounded_mean(col("price")).alias("avg_price"),
            F.round(percentile_approx("price", 0.5, accuracy), 2).alias("median_price"),
        )
        .orderBy(desc("listing_count"), asc_nulls_last("property_type"))
        .limit(top_n)
    )


def summarise_prices(listings: DataFrame, *keys: str) -> DataFrame:
    """Return the count, mean, minimum and maximum of the non-null prices in each group."""
    return listings.groupBy(*keys).agg(
        count("price").alias("total_listings"),
        rounded_mean(col("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def rank_neighbourhoods_by_price(listings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most expensive neighbourhoods by mean listed price. Identical names are grouped across cities."""
    return (
        summarise_prices(listings, "neighbourhood_cleansed")
        .filter(col("total_listings") > 0)
        .orderBy(desc("avg_price"), asc_nulls_last("neighbourhood_cleansed"))
        .limit(top_n)
    )


def price_by_room_type_neighbourhood(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the 50 most expensive combinations of room type and neighbourhood by mean nightly price."""
    market = open_market(spark, data_dir).current()
    ranking = rank_areas_by_nightly_price(
        market.rows(LISTINGS), market.rows(CALENDAR, matching=LISTINGS)
    )
    return ResultStore(spark, root).save("price_by_room_type_neighbourhood", ranking)


def price_seasonality_analysis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the mean price of available nights per city and month of the year."""
    monthly_prices = mean_open_price_by_month(
        open_market(spark, data_dir).latest(CALENDAR)
    )
    return ResultStore(spark, root).save_sorted(
        "price_seasonality_analysis", monthly_prices
    )


def price_distribution_by_property_type(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the listing count, mean price and median price of the 20 most common property types."""
    price_stats = describe_property_types(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save(
        "price_distribution_by_property_type", price_stats
    )


def top_neighborhoods_by_price(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the 20 most expensive neighbourhoods by mean listed price."""
    ranking = rank_neighbourhoods_by_price(
        open_market(spark, data_dir).latest(LISTINGS)
    )
    return ResultStore(spark, root).save("top_neighborhoods_by_price", ranking)
