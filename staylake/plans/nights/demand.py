"""City-level demand by lead time and calendar date. Calendar rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from staylake.datasets import CALENDAR
from staylake.functions.money import positive_or_null
from staylake.sources.folders import open_market


def compute_booking_curve(calendar: DataFrame) -> DataFrame:
    """Compute the booked share and mean price of available nights per city and lead time in whole weeks.

    `discounted_nights` counts the available nights whose adjusted price is below their price.
    """
    is_available = col("available")
    lead_days = datediff("calendar_date", col("snapshot_date").try_cast("date"))
    return (
        calendar.filter(is_available.isNotNull() & (lead_days >= 0))
        .groupBy("city", floor(lead_days / 7).cast("int").alias("weeks_ahead"))
        .agg(
            count("*").alias("nights"),
            (count_if(~is_available) / count("*")).alias("booked_share"),
            avg(when(is_available, positive_or_null("price"))).alias("avg_open_price"),
            count_if(
                is_available & (positive_or_null("adjusted_price") < col("price"))
            ).alias("discounted_nights"),
        )
    )


def find_peak_nights(
    calendar: DataFrame, weeks_each_side: int = 3, z_threshold: float = 3.0
) -> DataFrame:
    """Flag peak nights by comparing each night's booked share with the same weekday in surrounding weeks.

    Expects one snapshot per city. `surprise` is the z-score of the difference, so noise in a small city is not
    flagged as a peak. It is null when the baseline weeks are missing, fully available or fully booked.
    """
    radius_days = 7 * weeks_each_side
    weekday_window = Window.partitionBy("city", weekday("calendar_date")).orderBy(
        unix_date("calendar_date")
    )

    def sum_baseline_weeks(column_name: str) -> Column:
        return F.sum(column_name).over(
            weekday_window.rangeBetween(-radius_days, radius_days)
        ) - col(column_name)

    booked_share = col("booked_share")
    baseline_share = col("usual_share")
    variance = (
        baseline_share
        * (1 - baseline_share)
        * (1 / col("nights") + try_divide(lit(1), "usual_nights"))
    )
    return (
        calendar.groupBy("city", "calendar_date")
        .agg(
            count("available").alias("nights"),
            count_if(~col("available")).alias("booked"),
        )
        .filter(col("calendar_date").isNotNull() & (col("nights") > 0))
        .withColumns(
            {
                "booked_share": col("booked") / col("nights"),
                "usual_nights": sum_baseline_weeks("nights"),
                "usual_share": try_divide(
                    sum_baseline_weeks("booked"), sum_baseline_weeks("nights")
                ),
            }
        )
        .withColumn(
            "surprise", try_divide(booked_share - baseline_share, sqrt(variance))
        )
        .withColumn("is_peak", zeroifnull("surprise") >= z_threshold)
        .drop("booked", "usual_nights")
    )


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's occupancy and prices by lead time."""
    return compute_booking_curve(open_market(spark, data_dir).history(CALENDAR))


def peak_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag upcoming nights with unusually high occupancy in a city, such as during a fair or holiday."""
    return find_peak_nights(open_market(spark, data_dir).latest(CALENDAR))
