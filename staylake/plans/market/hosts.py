"""Host analysis: market concentration, top hosts by revenue, and multi-account operator networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from staylake.datasets import CALENDAR, LISTINGS, SNAPSHOT_KEYS
from staylake.functions.money import positive_or_null, exact_sum
from staylake.functions.parsing import parse_permit_number
from staylake.operators.collapse import min_per_key
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup_join
from staylake.operators.nights import get_listing_nights
from staylake.operators.ranking import top_per_group
from staylake.sources.folders import open_market
from staylake.storage import materialise

_TOP_HOST_COUNT = 10


def _get_listing_hosts(listings: DataFrame) -> DataFrame:
    """Return one host per listing and snapshot, taking the lowest host id when duplicates conflict."""
    return min_per_key(
        listings.filter(col("host_id").isNotNull()), [*SNAPSHOT_KEYS, "id"], ["host_id"]
    )


def measure_concentration(listings: DataFrame) -> DataFrame:
    """Compute the market share of multi-listing and top-ten hosts, and the Herfindahl index, per city snapshot.

    All three derive from a histogram of host portfolio sizes. With n listings there are fewer than
    sqrt(2n) distinct sizes, so the window partition is small for any city.
    """
    portfolio_size = col("size")
    host_count = col("hosts")
    size_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy(portfolio_size.desc())
    remaining_top_slots = _TOP_HOST_COUNT - (
        F.sum(host_count).over(size_window) - host_count
    )
    total = F.sum(portfolio_size * host_count)
    return (
        _get_listing_hosts(listings)
        .groupBy(*SNAPSHOT_KEYS, "host_id")
        .agg(count("*").alias("size"))
        .groupBy(*SNAPSHOT_KEYS, "size")
        .agg(count("*").alias("hosts"))
        .withColumn(
            "among_largest", greatest(lit(0), least(host_count, remaining_top_slots))
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            total.alias("listings"),
            F.sum(host_count).alias("hosts"),
            (
                F.sum(
                    when(portfolio_size > 1, portfolio_size * host_count).otherwise(0)
                )
                / total
            ).alias("multi_listing_share"),
            (F.sum(portfolio_size * col("among_largest")) / total).alias("top10_share"),
            (F.sum(F.pow(portfolio_size, 2) * host_count) / F.pow(total, 2)).alias(
                "hhi"
            ),
        )
    )


def rank_hosts_by_revenue(
    listings: DataFrame, calendar: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's `top_n` hosts by booked revenue. Expects one snapshot per city."""
    listing_keys = ["city", "id"]
    listing_revenue = (
        get_listing_nights(calendar, rate=positive_or_null("price"))
        .filter(col("booked"))
        .withColumnRenamed("listing_id", "id")
        .groupBy(*listing_keys)
        .agg(exact_sum(col("rate")).alias("earned"))
    )
    host_revenue = (
        _get_listing_hosts(listings)
        .join(listing_revenue, listing_keys, "left")
        .groupBy("city", "host_id")
        .agg(
            count("*").alias("listings"),
            F.round(zeroifnull(exact_sum(col("earned"))), 2).alias("revenue"),
        )
    )
    ranked = top_per_group(
        host_revenue, ["city"], [desc("revenue"), "host_id"], top_n, "host_rank"
    )
    return ranked.select("city", "host_id", "host_rank", "listings", "revenue")


def build_operator_networks(listings: DataFrame) -> DataFrame:
    """Assign each host to a network: a connected component of hosts linked by shared listings or licences.

    The network id is its lowest host id. Hosts sharing a listing or licence are linked to the lowest id among
    them rather than pairwise, so the edge count is linear in the number of hosts instead of quadratic.
    """
    host_listings = (
        listings.filter(col("host_id").isNotNull())
        .select("host_id", "id", "license")
        .distinct()
    )
    host_records = materialise(
        host_listings.withColumn("license", parse_permit_number(col("license")))
    )

    def build_edges(key_col: str) -> DataFrame:
        shared_keys = (
            host_records.groupBy(key_col)
            .agg(F.min("host_id").alias("target"), F.max("host_id").alias("greatest"))
            .filter(col(key_col).isNotNull() & (col("target") < col("greatest")))
        )
        return lookup_join(host_records, shared_keys, [key_col]).select(
            col("host_id").alias("source"), "target"
        )

    components = connected_components(build_edges("id").union(build_edges("license")))
    members = materialise(
        lookup_join(
            host_records,
            components.withColumnRenamed("node", "host_id"),
            ["host_id"],
            "left",
        ).select("host_id", "id", coalesce("component", "host_id").alias("component"))
    )
    networks = members.groupBy("component").agg(
        F.min("host_id").alias("network_id"),
        count_distinct("host_id").alias("network_hosts"),
        count_distinct("id").alias("network_listings"),
    )
    return lookup_join(
        members.select("host_id", "component").distinct(), networks, ["component"]
    ).drop("component")


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration among professional hosts in each city over time."""
    return measure_concentration(open_market(spark, data_dir).history(LISTINGS))


def top_hosts_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hosts with the highest estimated booked revenue in each city."""
    market = open_market(spark, data_dir).current()
    return rank_hosts_by_revenue(
        market.rows(LISTINGS), market.rows(CALENDAR, matching=LISTINGS)
    )


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into operators based on shared licences and transferred listings."""
    return build_operator_networks(open_market(spark, data_dir).history(LISTINGS))
