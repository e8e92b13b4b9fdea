"""Weekly and seasonal price patterns, normalised by each listing's price level."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log, weekday, when

from staylake.datasets import CALENDAR
from staylake.sources.folders import open_market

_MONTHS = range(1, 13)


def _valid_price() -> Column:
    """Return the price if it is positive and the row has a calendar date, otherwise null."""
    return when(col("calendar_date").isNotNull() & (col("price") > 0), col("price"))


def profile_weekdays(calendar: DataFrame) -> DataFrame:
    """Compute availability, mean price and price relative to the listing mean per city and weekday (Monday = 1)."""
    price = _valid_price()
    listing_window = Window.partitionBy("listing_id", "city")
    total_nights = F.sum("nights")
    return (
        calendar.dropna(subset="listing_id")
        .groupBy("city", "listing_id", (weekday("calendar_date") + 1).alias("weekday"))
        .agg(
            F.count(price).alias("nights"),
            F.count(when(col("available"), price)).alias("open_nights"),
            F.sum(price).alias("total"),
        )
        .where(col("nights") > 0)
        .withColumn(
            "own_mean",
            F.sum("total").over(listing_window) / total_nights.over(listing_window),
        )
        .groupBy("city", "weekday")
        .agg(
            total_nights.alias("nights"),
            (F.sum("open_nights") / total_nights).alias("open_share"),
            (F.sum("total") / total_nights).alias("avg_price"),
            (F.sum(col("total") / col("own_mean")) / total_nights).alias(
                "relative_price"
            ),
        )
    )


def fit_month_factors(calendar: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit a price factor for available nights per city and month, controlling for each listing's price level.

    Log prices are decomposed into listing and month fixed effects by backfitting. Substituting the listing
    update into the month update leaves only the twelve month effects to solve for: a month's effect is its
    mean deviation from the listing means, plus a weighted mean of the effects of the months in which the same
    listings are available. The deviations and weights take a single scan of the calendar, and the iterations
    then update just twelve values per city.
    """
    log_price = log(when(col("available"), _valid_price()))
    listing_months = (
        calendar.dropna(subset="listing_id")
        .groupBy("city", "listing_id", F.month("calendar_date").alias("month"))
        .agg(F.count(log_price).alias("nights"), F.sum(log_price).alias("total"))
        .where(col("nights") > 0)
    )
    nights = col("nights")
    window = Window.partitionBy("listing_id", "city")
    listing_nights = F.sum(nights).over(window)
    nights_by_month = [
        F.sum(when(col("month") == month, nights).otherwise(0)).over(window)
        for month in _MONTHS
    ]
    monthly_stats = (
        listing_months.withColumns(
            {
                "deviation": col("total")
                - nights * F.sum("total").over(window) / listing_nights,
                "mix": array(*(count / listing_nights for count in nights_by_month)),
            }
        )
        .groupBy("city", "month")
        .agg(
            F.sum(nights).alias("nights"),
            (F.sum("deviation") / F.sum(nights)).alias("deviation"),
            array(
                *(
                    F.sum(nights * col("mix")[month - 1]) / F.sum(nights)
                    for month in _MONTHS
                )
            ).alias("weights"),
        )
    )

    def fit_city(city_pdf: pd.DataFrame) -> pd.DataFrame:
        weights = np.stack(city_pdf["weights"])[:, city_pdf["month"] - 1]
        effects = np.zeros(len(city_pdf))
        for _ in range(iterations):
            effects = city_pdf["deviation"].to_numpy() + weights @ effects
        return city_pdf[["city", "month", "nights"]].assign(
            price_factor=np.exp(effects - effects.mean())
        )

    return monthly_stats.groupBy("city").applyInPandas(
        fit_city, "city string, month int, nights bigint, price_factor double"
    )


def weekday_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current availability and prices by weekday, including prices relative to each listing's mean."""
    return profile_weekdays(open_market(spark, data_dir).latest(CALENDAR))


def mix_adjusted_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly price factors per city, adjusted for the mix of listings available in each month."""
    return fit_month_factors(open_market(spark, data_dir).latest(CALENDAR))
