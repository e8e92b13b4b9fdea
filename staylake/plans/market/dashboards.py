"""Summary tables for dashboards. The calendar is pre-aggregated per listing before it is joined to listings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEYS
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.operators.collapse import min_per_key
from staylake.operators.ranking import exact_median
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore
from staylake.storage import materialise

# Maps each dimension to the bit it sets in `rollup_level` when it is rolled up.
_CUBE_DIMENSIONS = {"city": 4, "room_type": 2, "host_is_superhost": 1}


def score_neighbourhoods(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, since: date
) -> DataFrame:
    """Compute supply, exact median price, occupancy and reviews on or after `since`, per city and neighbourhood.

    All three inputs must contain the same single snapshot of each city.
    """
    listing_keys = ["listing_id", "city"]
    unique_listings = min_per_key(
        listings.withColumnRenamed("id", "listing_id"),
        listing_keys,
        ["neighbourhood_cleansed", "host_id", "price"],
    )
    # A struct join key keeps the joins null-safe when the neighbourhood is missing.
    unique_listings = materialise(unique_listings).withColumn(
        "area", struct("city", "neighbourhood_cleansed")
    )
    night_counts = calendar.groupBy(*listing_keys).agg(
        count("*").alias("nights"), count_if(~col("available")).alias("booked")
    )
    supply = (
        unique_listings.join(night_counts, listing_keys, "left")
        .groupBy("area")
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            (F.sum("booked") / F.sum("nights")).alias("occupancy"),
        )
    )
    # A review id can appear under two listings, so count distinct ids per area rather than per listing.
    demand = (
        reviews.filter(col("review_date") >= since)
        .select(*listing_keys, "id")
        .distinct()
        .join(unique_listings, listing_keys)
        .groupBy("area")
        .agg(count_distinct("id").alias("recent_reviews"))
    )
    return (
        supply.join(
            exact_median(unique_listings, ["area"], "price", "median_price"),
            "area",
            "left",
        )
        .join(demand, "area", "left")
        .fillna({"recent_reviews": 0})
        .select(
            "area.*", "listings", "hosts", "median_price", "occupancy", "recent_reviews"
        )
    )


def kpis_by_stay_month(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute occupancy, average daily rate and revenue per offered night by snapshot, room type and stay month.

    Only nights with a date, known availability and a positive price are included. Nights with no matching
    listing have a null room type.
    """
    listing_keys = ["listing_id", *SNAPSHOT_KEYS]
    room_types = min_per_key(
        listings.withColumnRenamed("id", "listing_id"), listing_keys, ["room_type"]
    )
    valid_price = when(col("available").isNotNull() & (col("price") > 0), col("price"))
    booked_price = when(~col("available"), valid_price)
    listing_totals = (
        calendar.groupBy(
            *listing_keys, trunc("calendar_date", "month").alias("stay_month")
        )
        .agg(
            count(when(col("calendar_date").isNotNull(), valid_price)).alias("nights"),
            count(booked_price).alias("booked"),
            zeroifnull(F.sum(booked_price)).alias("revenue"),
        )
        .filter(col("nights") > 0)
    )
    total_nights = F.sum("nights")
    booked_nights = F.sum("booked")
    revenue = F.sum("revenue")
    return (
        listing_totals.join(room_types, listing_keys, "left")
        .groupBy(*SNAPSHOT_KEYS, "room_type", "stay_month")
        .agg(
            total_nights.alias("nights"),
            (booked_nights / total_nights).alias("occupancy"),
            try_divide(revenue, booked_nights).alias("avg_daily_rate"),
            (revenue / total_nights).alias("revenue_per_night"),
        )
    )


def build_market_cube(listings: DataFrame) -> DataFrame:
    """Cube exact listing and host counts and mean price by city, room type and superhost flag, per snapshot month.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for city, 2 for room type and 1 for the superhost
    flag. It distinguishes subtotals from null dimension values.

    `cube` with two distinct counts would shuffle 24 rows per input row. Instead, listings and hosts are
    counted by the set of base cells they occur in, and only these few sets are rolled up. Even for the largest
    host, the set size is bounded by the number of cells in the cube.
    """
    month = substring("snapshot_date", 1, len("yyyy-MM")).alias("snapshot_month")
    base_cell = struct(*_CUBE_DIMENSIONS)

    def count_by_cell_set(key_col: str, output_col: str) -> DataFrame:
        cells = sort_array(collect_set(base_cell)).alias("cells")
        cells_per_key = (
            listings.dropna(subset=key_col).groupBy(key_col, month).agg(cells)
        )
        return cells_per_key.groupBy("snapshot_month", "cells").agg(
            count("*").alias(output_col)
        )

    def roll_up_cell(cell: Column) -> Column:
        group_flags = {
            name: col("rollup_level").bitwiseAND(bit) == 0
            for name, bit in _CUBE_DIMENSIONS.items()
        }
        return struct(
            *(
                when(is_grouped, cell[name]).alias(name)
                for name, is_grouped in group_flags.items()
            )
        )

    return (
        listings.groupBy(month, array(base_cell).alias("cells"))
        .agg(F.sum("price").alias("price_total"), count("price").alias("priced"))
        .unionByName(count_by_cell_set("id", "listings"), allowMissingColumns=True)
        .unionByName(count_by_cell_set("host_id", "hosts"), allowMissingColumns=True)
        .withColumn(
            "rollup_level", explode(lit(list(range(2 ** len(_CUBE_DIMENSIONS)))))
        )
        .select("*", inline(array_distinct(transform("cells", roll_up_cell))))
        .groupBy("snapshot_month", "rollup_level", *_CUBE_DIMENSIONS)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("listings", "hosts")),
            try_divide(F.sum("price_total"), F.sum("priced")).alias("avg_price"),
        )
    )


def neighbourhood_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORTING_DATE
) -> DataFrame:
    """Return one row per neighbourhood with its current supply, price, occupancy and trailing-year review count."""
    market = open_market(spark, data_dir).current()
    calendar, reviews = (
        market.rows(dataset, matching=LISTINGS) for dataset in (CALENDAR, REVIEWS)
    )
    return score_neighbourhoods(
        market.rows(LISTINGS), calendar, reviews, as_of - timedelta(days=365)
    )


def monthly_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard hotel KPIs (occupancy, ADR and RevPAR) by city, snapshot, room type and stay month."""
    market = open_market(spark, data_dir)
    return kpis_by_stay_month(market.history(LISTINGS), market.history(CALENDAR))


def market_cube(
    spark: SparkSession, data_dir: str, results_root: str | None = None
) -> DataFrame:
    """Build and save the cube of listings, hosts and prices by city, room type and superhost flag."""
    cube = build_market_cube(open_market(spark, data_dir).history(LISTINGS))
    return ResultStore(spark, results_root).save("market_cube", cube)
