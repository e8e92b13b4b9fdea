"""Standard analyses of hosts. Hosts are keyed by id and name, so two spellings of a name produce two rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_last

from staylake.datasets import LISTINGS
from staylake.functions.money import rounded_mean
from staylake.sources.folders import open_market
from staylake.sources.results import ResultStore

_HOST_KEYS = ("host_id", "host_name")


def compare_superhosts(listings: DataFrame) -> DataFrame:
    """Return listing count, mean rating and mean price by superhost status, excluding null or invalid statuses."""
    return (
        listings.filter(col("host_is_superhost").isin("t", "f"))
        .groupBy("host_is_superhost")
        .agg(
            count("*").alias("total_listings"),
            rounded_mean(col("review_scores_rating")).alias("avg_rating"),
            rounded_mean(col("price")).alias("avg_price"),
        )
        .orderBy(desc("total_listings"), "host_is_superhost")
    )


def rank_hosts_by_tenure(listings: DataFrame) -> DataFrame:
    """Return all hosts with a sign-up date, earliest first. `first_listing_date` is the earliest `host_since`."""
    return (
        listings.filter(col("host_since").isNotNull())
        .groupBy(*_HOST_KEYS)
        .agg(
            count("*").alias("total_listings"),
            F.min("host_since").alias("first_listing_date"),
        )
        .orderBy("first_listing_date", *_HOST_KEYS)
    )


def rank_hosts_by_reviews(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the hosts whose listings have the most reviews."""
    return (
        listings.groupBy(*_HOST_KEYS)
        .agg(
            F.sum("number_of_reviews").alias("total_reviews"),
            count("*").alias("total_listings"),
        )
        .orderBy(desc_nulls_last("total_reviews"), *map(asc_nulls_last, _HOST_KEYS))
        .limit(top_n)
    )


def superhost_impact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the count, mean rating and mean price of superhost and non-superhost listings."""
    comparison = compare_superhosts(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save_sorted("superhost_impact", comparison)


def veteran_hosts_analysis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save all hosts with their sign-up date and listing count, longest tenure first."""
    hosts = rank_hosts_by_tenure(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save_sorted("veteran_hosts_analysis", hosts)


def most_reviewed_hosts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the ten hosts with the most reviews, along with their listing counts."""
    ranking = rank_hosts_by_reviews(open_market(spark, data_dir).latest(LISTINGS))
    return ResultStore(spark, root).save("most_reviewed_hosts", ranking)
