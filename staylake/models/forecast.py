"""Forecast review volume from its trend and seasonality."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    cos,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    months_between,
    sin,
)

from staylake.datasets import REVIEWS
from staylake.operators.regression import fit_per_group
from staylake.plans.guests.demand import count_monthly_reviews
from staylake.sources.folders import open_market


def _trend_and_seasonality_features(month: Column) -> dict[str, Column]:
    angle = 2 * math.pi * F.month(month) / 12
    return {
        "trend": months_between(month, "open_month"),
        "sine": sin(angle),
        "cosine": cos(angle),
    }


def forecast_reviews(
    reviews: DataFrame, horizon: int = 12, min_months: int = 24
) -> DataFrame:
    """Forecast each city's review count for each of the next `horizon` months.

    ln(1 + reviews) is modelled as a linear trend plus one annual harmonic. A city's latest month is incomplete, so
    it is excluded from training and forecast instead. Cities with fewer than `min_months` complete months are omitted.
    """
    features = _trend_and_seasonality_features(col("review_month"))
    series = (
        count_monthly_reviews(reviews)
        .withColumn(
            "open_month", F.max("review_month").over(Window.partitionBy("city"))
        )
        .filter(col("review_month") < col("open_month"))
        .withColumns({**features, "y": log1p("reviews")})
    )
    future_features = _trend_and_seasonality_features(col("forecast_month"))
    log_forecast = col("intercept") + sum(
        col(coef_col) * value for coef_col, value in future_features.items()
    )
    return (
        fit_per_group(series, ["city", "open_month"], list(features), "y")
        .filter(col("training_rows") >= min_months)
        .withColumn(
            "forecast_month",
            explode(array(*(add_months("open_month", n) for n in range(horizon)))),
        )
        .select(
            "city",
            "forecast_month",
            greatest(expm1(log_forecast), lit(0.0)).alias("forecast_reviews"),
            col("training_rows").cast("int").alias("training_months"),
        )
    )


def review_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's monthly review volume for the next year."""
    return forecast_reviews(open_market(spark, data_dir).history(REVIEWS))
