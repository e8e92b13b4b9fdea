"""Standard analyses of listing supply."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    trunc,
)

from staylake.datasets import LISTINGS
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.functions.money import (
    merge_sums_and_counts,
    rounded_mean_from_totals,
    sum_and_count,
)
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore


def rank_listings_by_reviews(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the listings with the most reviews. Duplicate rows are ranked separately."""
    tie_breakers = map(asc_nulls_last, ("id", "city", "price", "name"))
    projected = listings.select("id", "name", "number_of_reviews", "price", "city")
    return projected.orderBy(desc_nulls_last("number_of_reviews"), *tie_breakers).limit(
        top_n
    )


def find_stale_listings(
    listings: DataFrame, as_of: date, days: int = 365, top_n: int = 100
) -> DataFrame:
    """Return up to `top_n` listings last reviewed more than `days` days before `as_of`, oldest review first.

    Listings that have never been reviewed are excluded.
    """
    sort_cols = map(
        asc_nulls_last, ("last_review_date", "id", "number_of_reviews", "name")
    )
    return (
        listings.filter(col("last_review") < as_of - timedelta(days=days))
        .select(
            "id",
            "name",
            col("last_review").alias("last_review_date"),
            "number_of_reviews",
        )
        .orderBy(*sort_cols)
        .limit(top_n)
    )


def count_by_first_review_month(listings: DataFrame) -> DataFrame:
    """Count rows by the month of the first review, a proxy for the month the listing went live."""
    reviewed = listings.filter(col("first_review").isNotNull())
    month = trunc("first_review", "month").alias("first_review_month")
    return reviewed.groupBy(month).count().orderBy("first_review_month")


def market_overview(listings: DataFrame) -> DataFrame:
    """Return a one-row market summary with price statistics and exact distinct counts.

    Spark expands each row once per distinct count, so prices and the low-cardinality columns are aggregated
    separately from the ids.
    """
    category_stats = listings.groupBy("room_type", "neighbourhood_cleansed").agg(
        sum_and_count(col("price")).alias("prices"),
        F.min("price").alias("least"),
        F.max("price").alias("greatest"),
    )
    id_counts = listings.agg(
        count_distinct("id").alias("ids"), count_distinct("host_id").alias("hosts")
    )
    return category_stats.unionByName(id_counts, allowMissingColumns=True).agg(
        F.max("ids").alias("total_listings"),
        rounded_mean_from_totals(merge_sums_and_counts(col("prices"))).alias(
            "avg_price"
        ),
        F.min("least").alias("min_price"),
        F.max("greatest").alias("max_price"),
        count_distinct("room_type").alias("unique_room_types"),
        count_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        F.max("hosts").alias("unique_hosts"),
    )


def top_listings_by_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the ten listings with the most reviews."""
    ranking = rank_listings_by_reviews(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save("top_listings_by_reviews", ranking)


def listings_without_recent_reviews(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = DEFAULT_REPORTING_DATE,
) -> DataFrame:
    """Save the 100 least recently reviewed listings whose last review is more than a year old."""
    stale_listings = find_stale_listings(
        open_market(spark, data_dir).latest(LISTINGS), as_of
    )
    return ResultStore(spark, root).save(
        "listings_without_recent_reviews", stale_listings
    )


def new_listings_trend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the number of listings by the month of their first review."""
    counts = count_by_first_review_month(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save_sorted("new_listings_trend", counts)


def general_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the one-row market overview."""
    overview = market_overview(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save("general_metrics", overview)
