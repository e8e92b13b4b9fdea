"""Listing similarity based on shared guests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    stack,
    struct,
)

from staylake.datasets import REVIEWS
from staylake.operators.joins import lookup_join
from staylake.operators.ranking import top_per_group
from staylake.sources.folders import open_market
from staylake.storage import materialise

# A reviewer id with more listings than this is treated as a shared account. All closed accounts share one id.
MAX_LISTINGS_PER_GUEST = 50


def build_guest_histories(
    reviews: DataFrame, max_listings: int = MAX_LISTINGS_PER_GUEST
) -> DataFrame:
    """Collect the distinct `listings` each guest reviewed, ordered by latest review date, then by id.

    Shared accounts are excluded. Collecting at most `max_listings + 1` listings per reviewer is enough to detect them.
    """
    visits = (
        reviews.dropna(subset=["reviewer_id", "listing_id"])
        .groupBy("reviewer_id", "listing_id")
        .agg(F.max("review_date").alias("day"))
    )
    return (
        top_per_group(visits, ["reviewer_id"], ["listing_id"], max_listings + 1)
        .groupBy("reviewer_id")
        .agg(
            sort_array(collect_list(struct("day", "listing_id")))["listing_id"].alias(
                "listings"
            )
        )
        .filter(size("listings") <= max_listings)
    )


def count_guests(histories: DataFrame) -> DataFrame:
    """Count the `guests` per `listing_id`."""
    visits = histories.select(explode("listings").alias("listing_id"))
    return visits.groupBy("listing_id").agg(count("*").alias("guests"))


def count_shared_guests(histories: DataFrame, min_shared_guests: int = 1) -> DataFrame:
    """Return each listing pair in both directions, with its `shared_guests`, `guests` and `other_guests` counts.

    Pairs are generated from each guest's bounded history, which avoids fan-out on popular listings.
    """
    guest_counts = count_guests(histories)
    pairs = (
        histories.select("listings", explode("listings").alias("listing_id"))
        .select("listing_id", explode("listings").alias("other_listing_id"))
        .filter(col("listing_id") < col("other_listing_id"))
        .groupBy("listing_id", "other_listing_id")
        .agg(count("*").alias("shared_guests"))
        .filter(col("shared_guests") >= min_shared_guests)
    )
    left = ("listing_id", "guests")
    right = ("other_listing_id", "other_guests")
    pairs = lookup_join(
        lookup_join(pairs, guest_counts, ["listing_id"]),
        guest_counts.toDF(*right),
        ["other_listing_id"],
    )
    return pairs.select(
        "shared_guests",
        stack(lit(2), *left, *right, *right, *left).alias(*left, *right),
    )


def find_competitors_by_guest_overlap(
    reviews: DataFrame, top_n: int = 5, min_shared_guests: int = 2
) -> DataFrame:
    """Return each listing's `top_n` most similar listings, ranked by the Jaccard index of their guests."""
    shared_guests = col("shared_guests")
    pairs = count_shared_guests(
        materialise(build_guest_histories(reviews)), min_shared_guests
    ).withColumn(
        "jaccard", shared_guests / (col("guests") + col("other_guests") - shared_guests)
    )
    ranked = top_per_group(
        pairs,
        ["listing_id"],
        [desc("jaccard"), "other_listing_id"],
        top_n,
        "similarity_rank",
    )
    return ranked.select(
        "listing_id", "similarity_rank", "other_listing_id", "shared_guests", "jaccard"
    )


def co_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's closest competitors by the guests they share."""
    return find_competitors_by_guest_overlap(
        open_market(spark, data_dir).history(REVIEWS)
    )
