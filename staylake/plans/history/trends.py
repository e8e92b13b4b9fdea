"""Time series per city, with one point per snapshot.

Windows partitioned by city run last in each plan, after aggregating to one row per snapshot.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count_distinct,
    count_if,
    exp,
    lag,
    log,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEYS
from staylake.functions.money import positive_or_null
from staylake.operators.nights import pack_with_next_snapshot, unpack_nights
from staylake.operators.ranking import exact_median
from staylake.operators.snapshots import build_snapshot_sequence
from staylake.sources.folders import open_market


def _snapshot_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def compute_snapshot_metrics(listings: DataFrame) -> DataFrame:
    """Compute listing, host and neighbourhood counts, mean and exact median price, and the change in listings."""
    metrics = listings.groupBy(*SNAPSHOT_KEYS).agg(
        count_distinct("id").alias("total_listings"),
        count_distinct("host_id").alias("unique_hosts"),
        count_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        avg("price").alias("avg_price"),
    )
    medians = exact_median(listings, SNAPSHOT_KEYS, "price", "median_price")
    listings_change = col("total_listings") - lag("total_listings").over(
        _snapshot_window("city")
    )
    return metrics.join(medians, list(SNAPSHOT_KEYS), "left").withColumn(
        "listings_change", listings_change
    )


def count_churn(listings: DataFrame) -> DataFrame:
    """Count listings `kept` from the previous snapshot, newly `added`, `returned` after a gap, and `removed`."""
    last_seen = col("last_seen")
    previous_snapshot = col("previous_snapshot")
    return (
        listings.select("id", *SNAPSHOT_KEYS)
        .dropna()
        .distinct()
        .withColumn(
            "last_seen", lag("snapshot_date").over(_snapshot_window("id", "city"))
        )
        .join(build_snapshot_sequence(listings), list(SNAPSHOT_KEYS))
        .groupBy(*SNAPSHOT_KEYS, previous_snapshot)
        .agg(
            F.count("*").alias("present"),
            count_if(last_seen == previous_snapshot).alias("kept"),
            count_if(last_seen.isNull()).alias("added"),
            count_if(last_seen < previous_snapshot).alias("returned"),
        )
        .withColumn(
            "removed", lag("present").over(_snapshot_window("city")) - col("kept")
        )
        .filter(previous_snapshot.isNotNull())
        .drop("present")
    )


def count_pickup(calendar: DataFrame) -> DataFrame:
    """Count nights booked or reopened since the previous snapshot, valuing new bookings at their prior price."""
    was_booked = col("booked")
    is_booked = col("booked_next")
    newly_booked = ~was_booked & is_booked
    return (
        unpack_nights(pack_with_next_snapshot(calendar, price=col("price")))
        .filter(was_booked.isNotNull() & is_booked.isNotNull())
        .groupBy("city", col("next_snapshot").alias("snapshot_date"))
        .agg(
            F.count("*").alias("compared_nights"),
            count_if(newly_booked).alias("newly_booked"),
            count_if(was_booked & ~is_booked).alias("reopened"),
            zeroifnull(F.sum(when(newly_booked, col("price")))).alias("pickup_revenue"),
        )
    )


def measure_repricing(calendar: DataFrame) -> DataFrame:
    """Count `raised` and `lowered` prices among nights available and priced in two consecutive snapshots.

    `repricing_listings` counts listings with at least one change. `price_change` is the geometric mean of the
    new-to-old price ratio, including unchanged nights.
    """
    old, new = col("price"), col("price_next")
    counts = {
        "compared_nights": F.count("*"),
        "raised": count_if(new > old),
        "lowered": count_if(new < old),
    }
    return (
        unpack_nights(
            pack_with_next_snapshot(calendar, price=positive_or_null("price"))
        )
        .filter(
            ~col("booked") & ~col("booked_next") & old.isNotNull() & new.isNotNull()
        )
        .groupBy("city", "listing_id", col("next_snapshot").alias("snapshot_date"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum(log(new) - log(old)).alias("log_change"),
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("listings"),
            count_if(col("raised") + col("lowered") > 0).alias("repricing_listings"),
            *(F.sum(name).alias(name) for name in counts),
            exp(F.sum("log_change") / F.sum("compared_nights")).alias("price_change"),
        )
    )


def count_review_changes(reviews: DataFrame) -> DataFrame:
    """Count reviews per snapshot that first `appeared`, `returned` after a gap, were `edited` or `vanished`.

    `backdated` counts late-arriving reviews: new ones dated before the previous snapshot.
    Comments are compared by hash to avoid shuffling text. A change to any conflicting duplicate counts as an edit.
    """
    review_window = _snapshot_window("id", "city")
    last_seen = col("last_seen")
    previous_snapshot = col("previous_snapshot")
    retained_count = col("reviews") - col("appeared") - col("returned")
    return (
        reviews.dropna(subset="id")
        .groupBy("id", *SNAPSHOT_KEYS, xxhash64("comments").alias("text"))
        .agg(F.min("review_date").alias("review_date"))
        .groupBy("id", *SNAPSHOT_KEYS)
        .agg(bit_xor("text").alias("texts"), F.min("review_date").alias("review_date"))
        .join(build_snapshot_sequence(reviews), list(SNAPSHOT_KEYS))
        .withColumn("last_seen", lag("snapshot_date").over(review_window))
        .withColumn("differs", lag("texts").over(review_window) != col("texts"))
        .groupBy(*SNAPSHOT_KEYS, "previous_snapshot")
        .agg(
            F.count("*").alias("reviews"),
            count_if(last_seen.isNull()).alias("appeared"),
            count_if(
                last_seen.isNull() & (col("review_date") < to_date(previous_snapshot))
            ).alias("backdated"),
            count_if(last_seen < previous_snapshot).alias("returned"),
            count_if((last_seen == previous_snapshot) & col("differs")).alias("edited"),
        )
        .withColumn(
            "vanished", lag("reviews").over(_snapshot_window("city")) - retained_count
        )
        .dropna(subset="previous_snapshot")
    )


def compute_chained_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100). Each `link` uses only listings priced in both of its snapshots."""
    listing_window = _snapshot_window("id", "city")
    log_ratio = when(
        lag("snapshot_date").over(listing_window) == col("previous_snapshot"),
        col("log_price") - lag("log_price").over(listing_window),
    )
    return (
        listings.dropna(subset="id")
        .groupBy("id", *SNAPSHOT_KEYS)
        .agg(log(F.min(positive_or_null("price"))).alias("log_price"))
        .join(build_snapshot_sequence(listings), list(SNAPSHOT_KEYS))
        .withColumn("log_ratio", log_ratio)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("log_ratio").alias("matched_listings"),
            zeroifnull(avg("log_ratio")).alias("log_link"),
        )
        .withColumns(
            {
                "link": exp("log_link"),
                "price_index": 100
                * exp(F.sum("log_link").over(_snapshot_window("city"))),
            }
        )
        .drop("log_link")
    )


def market_metrics_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market overview metrics for every city and snapshot."""
    return compute_snapshot_metrics(open_market(spark, data_dir).history(LISTINGS))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings retained, added, returned and removed between a city's consecutive snapshots."""
    return count_churn(open_market(spark, data_dir).history(LISTINGS))


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer new bookings and cancellations by comparing the same nights in consecutive calendar snapshots."""
    return count_pickup(open_market(spark, data_dir).history(CALENDAR))


def repricing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings reprice available nights between calendar snapshots, and in which direction."""
    return measure_repricing(open_market(spark, data_dir).history(CALENDAR))


def review_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, edited and deleted reviews, which change previously reported figures."""
    return count_review_changes(open_market(spark, data_dir).history(REVIEWS))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per city from matched listings, so that new supply does not affect it."""
    return compute_chained_price_index(open_market(spark, data_dir).history(LISTINGS))
