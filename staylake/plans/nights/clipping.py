"""Outlier-robust mean nightly prices using sigma clipping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, nanvl, sqrt

from staylake.datasets import CALENDAR, SNAPSHOT_KEYS
from staylake.operators.small_tables import broadcast_if_small
from staylake.sources.folders import open_market
from staylake.storage import materialise

# A half-cent tolerance prevents rounding errors from clipping nearly identical prices.
_TOLERANCE = 0.005


def sigma_clip_prices(
    calendar: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean positive price per city snapshot after iteratively removing outliers.

    The calendar is scanned once and aggregated into counts per price. The retained prices always form an
    interval, so each iteration needs only those counts and two bounds per snapshot. `rounds` is the number
    of iterations that removed at least one price.
    """
    price_counts = materialise(
        calendar.groupBy(*SNAPSHOT_KEYS, "price").count()
    ).filter(col("price") > 0)
    initial_counts = price_counts.withColumns(
        {"rounds": lit(0), "all_rows": lit(0), "lowest": lit(0.0)}
    )
    stats = _compute_clipping_stats(initial_counts, num_stddevs)
    for _ in range(max_iterations):
        if stats.filter(col("has_outliers")).isEmpty():
            break
        inlier_counts = (
            price_counts.join(stats, list(SNAPSHOT_KEYS))
            .filter(col("price").between(col("lowest"), col("highest")))
            .withColumn("rounds", col("rounds") + col("has_outliers").cast("int"))
        )
        stats = _compute_clipping_stats(inlier_counts, num_stddevs)
    dropped_rows = (col("all_rows") - col("kept_rows")).alias("dropped_rows")
    return stats.select(
        *SNAPSHOT_KEYS, "kept_rows", dropped_rows, "rounds", "clipped_mean"
    )


def _compute_clipping_stats(price_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each snapshot's mean price and the `lowest` and `highest` bounds for the next iteration."""
    price, count = col("price"), col("count")
    row_count = F.sum(count)
    mean = F.sum(price * count) / row_count
    # Shift prices by the lower bound to avoid catastrophic cancellation in the variance.
    shifted = price - col("lowest")
    variance = F.sum(shifted * shifted * count) / row_count - F.pow(
        F.sum(shifted * count) / row_count, 2
    )
    margin = nanvl(
        num_stddevs * sqrt(greatest(variance, lit(0.0))) + _TOLERANCE, lit(float("inf"))
    )
    return broadcast_if_small(
        price_counts.groupBy(*SNAPSHOT_KEYS).agg(
            F.max("rounds").alias("rounds"),
            greatest(F.max("all_rows"), row_count).alias("all_rows"),
            row_count.alias("kept_rows"),
            mean.alias("clipped_mean"),
            greatest(F.min(price), mean - margin).alias("lowest"),
            least(F.max(price), mean + margin).alias("highest"),
            ((F.min(price) < mean - margin) | (F.max(price) > mean + margin)).alias(
                "has_outliers"
            ),
        )
    )


def clipped_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean nightly price for every city and snapshot."""
    return sigma_clip_prices(open_market(spark, data_dir).history(CALENDAR))
