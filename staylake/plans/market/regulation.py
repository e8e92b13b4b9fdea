"""Compliance with short-term rental regulations: permit requirements and annual night limits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    trim,
    when,
    zeroifnull,
)

from staylake.datasets import LISTINGS, REVIEWS, SNAPSHOT_KEYS
from staylake.functions.money import positive_or_null
from staylake.functions.parsing import parse_permit_number
from staylake.operators.collapse import min_per_key
from staylake.operators.small_tables import broadcast_if_small
from staylake.sources.folders import open_market

_DAYS_PER_YEAR = 365
# Match exemptions and pending applications in licence text with no permit number, in the markets' main languages.
_EXEMPT_PATTERN = "(?iu)exempt|exent|esent|isent|befreit|not required|not needed"
_PENDING_PATTERN = "(?iu)pending|applied|in progress|en trámite|en cours|beantragt"
_LICENCE_STATUSES = ("licensed", "exempt", "pending", "other_text", "unlicensed")


def count_listings_by_licence_status(
    listings: DataFrame, long_stay_min_nights: int = 30
) -> DataFrame:
    """Count listings per city snapshot by licence status, using the highest-priority status among their rows.

    In priority order: `licensed` (has a permit number), `exempt`, `pending`, `other_text` and `unlicensed` (blank).
    `unlicensed_short_stays` counts unlicensed listings bookable for fewer than `long_stay_min_nights` nights.
    `shared_permits` counts licensed listings whose permit number is also used by another host.
    """
    text = col("license")
    permit = parse_permit_number(text)
    conditions = (
        permit.isNotNull(),
        text.rlike(_EXEMPT_PATTERN),
        text.rlike(_PENDING_PATTERN),
        trim(text) != "",
        lit(True),
    )
    status_rank = coalesce(
        *(when(condition, rank) for rank, condition in enumerate(conditions))
    )
    classified = listings.withColumns({"permit": permit, "standing": status_rank})
    permit_counts = (
        min_per_key(
            classified,
            ["id", *SNAPSHOT_KEYS],
            ["permit", "standing", "host_id", "minimum_nights"],
        )
        .groupBy(*SNAPSHOT_KEYS, "standing", "permit")
        .agg(
            count("*").alias("size"),
            count_if(col("minimum_nights") < long_stay_min_nights).alias("short_stays"),
            when(F.min("host_id") < F.max("host_id"), count("*")).alias("shared"),
        )
    )

    def sum_for_status(count_col: str, status: str) -> Column:
        return zeroifnull(
            F.sum(
                when(col("standing") == _LICENCE_STATUSES.index(status), col(count_col))
            )
        )

    return permit_counts.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("size").alias("listings"),
        *(sum_for_status("size", status).alias(status) for status in _LICENCE_STATUSES),
        sum_for_status("short_stays", "unlicensed").alias("unlicensed_short_stays"),
        sum_for_status("shared", "licensed").alias("shared_permits"),
    )


def estimate_occupied_nights(
    listings: DataFrame,
    reviews: DataFrame,
    stays_per_review: int = 2,
    avg_stay_nights: int = 3,
    annual_limit: int = 90,
) -> DataFrame:
    """Estimate each listing's occupied nights and revenue from its reviews in the year up to `reviews_snapshot`.

    Calendars do not distinguish booked nights from host-blocked ones, whereas a review confirms a stay. Each
    review represents `stays_per_review` stays of `avg_stay_nights` nights, or of the minimum stay if that is longer.
    Each input must contain a single snapshot per city. All metrics are null for cities with no reviews.
    """
    reviewed_cities = broadcast_if_small(
        reviews.groupBy("city").agg(F.max("snapshot_date").alias("reviews_snapshot"))
    )
    city_has_reviews = col("reviews_snapshot").isNotNull()
    listing_keys = ["city", "id"]
    review_age_days = datediff(col("snapshot_date").try_cast("date"), "review_date")
    recent_review_counts = (
        reviews.filter(review_age_days.between(0, _DAYS_PER_YEAR - 1))
        .groupBy("city", "listing_id")
        .agg(count_distinct("id").alias("recent_reviews"))
        .withColumnRenamed("listing_id", "id")
    )
    stay_nights = greatest("minimum_nights", lit(avg_stay_nights))
    nights = when(
        city_has_reviews,
        least(
            col("recent_reviews") * stays_per_review * stay_nights, lit(_DAYS_PER_YEAR)
        ),
    )
    return (
        min_per_key(
            listings.withColumn("price", positive_or_null("price")),
            listing_keys,
            ["minimum_nights", "price"],
        )
        .join(recent_review_counts, listing_keys, "left")
        .join(reviewed_cities, "city", "left")
        .withColumn(
            "recent_reviews", when(city_has_reviews, zeroifnull("recent_reviews"))
        )
        .select(
            *listing_keys,
            "reviews_snapshot",
            "recent_reviews",
            nights.alias("estimated_nights"),
            (nights * col("price")).alias("estimated_revenue"),
            (nights > annual_limit).alias("over_limit"),
        )
    )


def licence_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track listing counts by licence status, including shared permits, for each city over time."""
    return count_listings_by_licence_status(
        open_market(spark, data_dir).history(LISTINGS)
    )


def review_based_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current listing's occupied nights from its reviews, and flag those above 90 nights a year."""
    market = open_market(spark, data_dir).current()
    return estimate_occupied_nights(market.rows(LISTINGS), market.rows(REVIEWS))
