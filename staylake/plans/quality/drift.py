"""Consistency checks on individually valid values: price drift and label variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    first,
    lag,
    log,
    lower,
    sqrt,
    trim,
    try_divide,
    var_pop,
    when,
)

from staylake.datasets import CALENDAR, LISTINGS, SNAPSHOT_KEYS
from staylake.operators.snapshots import build_snapshot_sequence
from staylake.sources.folders import open_market
from staylake.storage import materialise

# Minimum price change factor for each status, in either direction, after allowing for the margin of error.
_DRIFT_THRESHOLD = 1.1
_SEVERE_DRIFT_THRESHOLD = 1.5
# Assumed standard deviation of a single listing's log price. It widens the margin of error for small samples.
_LISTING_PRICE_SPREAD = 0.2


def measure_price_drift(calendar: DataFrame) -> DataFrame:
    """Measure the drift in each snapshot's positive nightly prices since the city's previous priced snapshot.

    Only listings priced in both snapshots (`matched_listings`) are compared, with equal weight. `level_change` is
    the geometric mean of their price ratios, and `uncertainty` is two standard errors expressed as a factor.
    The change beyond that margin determines `status`: `stable`, `moved` or `broken` (e.g. after a currency change).
    Snapshots with no matched listings are `unmatched`.
    """
    price_levels = materialise(
        calendar.groupBy("listing_id", *SNAPSHOT_KEYS)
        .agg(avg(log("price")).alias("level"))
        .dropna()
    )
    listing_window = Window.partitionBy("listing_id", "city").orderBy("snapshot_date")
    in_previous_snapshot = lag("snapshot_date").over(listing_window) == col(
        "previous_snapshot"
    )
    matched_count = count("change")
    mean_change = avg("change")
    margin = try_divide(
        2 * sqrt(var_pop("change") * matched_count + _LISTING_PRICE_SPREAD**2),
        matched_count,
    )
    drift_lower_bound = exp(F.abs(mean_change) - margin)
    status = when(matched_count == 0, "unmatched").when(
        drift_lower_bound >= _SEVERE_DRIFT_THRESHOLD, "broken"
    )
    return (
        price_levels.join(build_snapshot_sequence(price_levels), list(SNAPSHOT_KEYS))
        .withColumn(
            "change",
            when(
                in_previous_snapshot, col("level") - lag("level").over(listing_window)
            ),
        )
        .dropna(subset="previous_snapshot")
        .groupBy(*SNAPSHOT_KEYS, "previous_snapshot")
        .agg(
            matched_count.alias("matched_listings"),
            exp(mean_change).alias("level_change"),
            exp(margin).alias("uncertainty"),
            status.when(drift_lower_bound >= _DRIFT_THRESHOLD, "moved")
            .otherwise("stable")
            .alias("status"),
        )
    )


def find_label_variants(
    listings: DataFrame,
    columns: Sequence[str] = ("room_type", "property_type", "neighbourhood_cleansed"),
) -> DataFrame:
    """Find labels that differ from the most frequent spelling (`usual_label`) only in case or surrounding spaces.

    Frequency ties are broken by choosing the first spelling in code point order.
    """
    label_window = Window.partitionBy("column_name", lower(trim("label"))).orderBy(
        desc("row_count"), "label"
    )
    return (
        listings.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "usual_label": first("label").over(label_window),
                "usual_rows": first("row_count").over(label_window),
            }
        )
        .filter(col("label") != col("usual_label"))
    )


def price_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calendars whose overall price level has shifted since the city's previous snapshot."""
    return measure_price_drift(open_market(spark, data_dir).history(CALENDAR))


def label_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split a room type, property type or neighbourhood in the rankings."""
    return find_label_variants(open_market(spark, data_dir).history(LISTINGS))
