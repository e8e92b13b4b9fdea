"""Price premiums and rankings relative to comparable listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    log,
    try_divide,
    when,
)

from staylake.datasets import LISTINGS, SNAPSHOT_KEYS
from staylake.functions.parsing import parse_badge, parse_names
from staylake.operators.collapse import min_per_key
from staylake.operators.ranking import compute_cumulative_counts
from staylake.sources.folders import open_market
from staylake.storage import materialise


def compute_stratified_superhost_premium(listings: DataFrame) -> DataFrame:
    """Compute the superhost to non-superhost price ratio per city, stratified by neighbourhood and room type.

    Only strata containing both groups are included, each weighted by its superhost row count.
    """
    stratum_keys = ["city", "neighbourhood_cleansed", "room_type"]
    is_superhost = col("badge")
    price = col("price")
    strata = (
        listings.withColumn("badge", parse_badge(col("host_is_superhost")))
        .dropna(subset=[*stratum_keys, "badge"])
        .filter(price > 0)
        .groupBy(*stratum_keys)
        .agg(
            count_if(is_superhost).alias("superhost_rows"),
            count_if(~is_superhost).alias("other_rows"),
            (avg(when(is_superhost, price)) / avg(when(~is_superhost, price))).alias(
                "ratio"
            ),
        )
    )
    superhost_rows, other_rows = (
        F.sum(when(col("ratio").isNotNull(), col(name)).otherwise(0))
        for name in ("superhost_rows", "other_rows")
    )
    return strata.groupBy("city").agg(
        count("ratio").alias("strata"),
        superhost_rows.alias("superhost_rows"),
        other_rows.alias("other_rows"),
        try_divide(F.sum(col("ratio") * col("superhost_rows")), superhost_rows).alias(
            "price_ratio"
        ),
    )


def rank_listing_prices(listings: DataFrame) -> DataFrame:
    """Compute each priced listing's exact city rank, city percentile and neighbourhood percentile per snapshot."""
    city_keys = list(SNAPSHOT_KEYS)
    area_keys = [*SNAPSHOT_KEYS, "neighbourhood_cleansed"]
    priced_listings = materialise(
        min_per_key(
            listings, ["id", *city_keys], ["neighbourhood_cleansed", "price"]
        ).filter(col("price") > 0)
    )
    percentile = col("at_most") / col("total")
    city_ranks = compute_cumulative_counts(priced_listings, city_keys, "price").select(
        *city_keys,
        "price",
        (col("total") - col("at_most") + 1).alias("city_rank"),
        percentile.alias("city_percentile")
    )
    area_percentiles = compute_cumulative_counts(
        priced_listings, area_keys, "price"
    ).select(*area_keys, "price", percentile.alias("neighbourhood_percentile"))
    return (
        priced_listings.join(city_ranks, [*city_keys, "price"])
        .join(area_percentiles, [*area_keys, "price"], "left")
        .select(
            *city_keys,
            "id",
            "price",
            "city_rank",
            "city_percentile",
            "neighbourhood_percentile"
        )
    )


def measure_amenity_premiums(listings: DataFrame) -> DataFrame:
    """Compute each amenity's geometric mean price ratio against listings of the same city and room type.

    Log prices are additive, so the peer baseline is subtracted from group totals, avoiding a row-level join.
    """
    peer_keys = ["city", "room_type"]
    priced_listings = listings.filter(
        (col("price") > 0) & col("room_type").isNotNull()
    ).select(*peer_keys, "amenities", log("price").alias("log_price"))
    peer_baselines = priced_listings.groupBy(*peer_keys).agg(
        avg("log_price").alias("level")
    )
    amenity_totals = (
        priced_listings.withColumn("amenity", explode(parse_names(col("amenities"))))
        .groupBy(*peer_keys, "amenity")
        .agg(count("*").alias("listings"), F.sum("log_price").alias("log_total"))
    )
    log_premium = col("log_total") - col("listings") * col("level")
    return (
        amenity_totals.join(peer_baselines, peer_keys)
        .groupBy("amenity")
        .agg(
            F.sum("listings").alias("listings"),
            exp(F.sum(log_premium) / F.sum("listings")).alias("price_factor"),
        )
    )


def superhost_premium_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current superhost price premium per city, controlling for neighbourhood and room type."""
    return compute_stratified_superhost_premium(
        open_market(spark, data_dir).latest(LISTINGS)
    )


def listing_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each listing's price within its city and neighbourhood, for every snapshot."""
    return rank_listing_prices(open_market(spark, data_dir).history(LISTINGS))


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's price premium by comparing current listings with their peer group."""
    return measure_amenity_premiums(open_market(spark, data_dir).latest(LISTINGS))
