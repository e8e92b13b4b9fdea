"""Recommend listings with item-based collaborative filtering on shared guests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    element_at,
    explode,
    sqrt,
    when,
)

from staylake.datasets import REVIEWS
from staylake.operators.joins import lookup_join
from staylake.operators.ranking import top_per_group
from staylake.plans.guests.shared_guests import (
    MAX_LISTINGS_PER_GUEST,
    count_shared_guests,
    build_guest_histories,
)
from staylake.sources.folders import open_market
from staylake.storage import materialise

# Added to each listing's guest count, so that one shared guest out of two scores lower than ten out of twenty.
_SHRINKAGE = 5.0


def hold_out_latest_stay(histories: DataFrame, min_listings: int = 3) -> DataFrame:
    """Move the latest listing from `listings` to `hidden` for each guest with at least `min_listings` listings."""
    size = F.size("listings")
    is_eligible = size >= min_listings
    return histories.select(
        "reviewer_id",
        when(is_eligible, F.slice("listings", 1, size - 1))
        .otherwise(col("listings"))
        .alias("listings"),
        when(is_eligible, element_at("listings", -1)).alias("hidden"),
    )


def recommend(histories: DataFrame, guests: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend to each of `guests` the `top_k` listings they have not reviewed, based on all `histories`.

    A candidate's score is its maximum cosine similarity, by shared guests, to any listing in the guest's history.
    For a guest with n listings, only the `top_k` + n nearest neighbours of each can be recommended, so pruning
    the rest does not change the result, however popular a listing is.
    """
    guest_count_product = (col("guests") + _SHRINKAGE) * (
        col("other_guests") + _SHRINKAGE
    )
    similarity = col("shared_guests") / sqrt(guest_count_product)
    sort_order = [desc("score"), "other_listing_id"]
    neighbours = top_per_group(
        count_shared_guests(histories).select(
            "listing_id", "other_listing_id", similarity.alias("score")
        ),
        ["listing_id"],
        sort_order,
        top_k + MAX_LISTINGS_PER_GUEST,
    )
    candidates = (
        lookup_join(
            guests.withColumn("listing_id", explode("listings")),
            neighbours,
            ["listing_id"],
        )
        .filter(
            (col("rank") <= top_k + F.size("listings"))
            & ~array_contains("listings", col("other_listing_id"))
        )
        .groupBy("reviewer_id", "other_listing_id")
        .agg(F.max("score").alias("score"))
    )
    return top_per_group(
        candidates, ["reviewer_id"], sort_order, top_k, "recommendation_rank"
    ).select(
        "reviewer_id",
        "recommendation_rank",
        col("other_listing_id").alias("listing_id"),
        "score",
    )


def guest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten listings to each returning guest, holding out their latest stay for evaluation."""
    dated_reviews = (
        open_market(spark, data_dir)
        .history(REVIEWS)
        .filter(col("review_date").isNotNull())
    )
    histories = materialise(hold_out_latest_stay(build_guest_histories(dated_reviews)))
    return recommend(histories, histories.filter(col("hidden").isNotNull()))
