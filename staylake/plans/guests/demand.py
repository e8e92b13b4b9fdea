"""Review volume and guest retention. Snapshots are cumulative, so repeated reviews are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    sequence,
    trunc,
    when,
    year,
)

from staylake.datasets import REVIEWS
from staylake.sources.folders import open_market


def count_monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Count reviews per city and `review_month`, zero-filling gaps between each city's first and last month.

    Reviews are deduplicated by id, using the earliest review date across snapshots.
    """
    month = col("month")
    monthly_counts = (
        reviews.dropna(subset="id")
        .groupBy("city", "id")
        .agg(trunc(F.min("review_date"), "month").alias("month"))
        .filter(month.isNotNull())
        .groupBy("city", "month")
        .count()
    )
    gap_end_month = add_months(
        lead(month).over(Window.partitionBy("city").orderBy(month)), -1
    )
    return (
        monthly_counts.withColumn("until", coalesce(gap_end_month, month))
        .withColumn(
            "review_month",
            explode(sequence(month, col("until"), expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "city",
            "review_month",
            when(col("review_month") == month, col("count"))
            .otherwise(0)
            .alias("reviews"),
        )
    )


def compute_review_trend(reviews: DataFrame) -> DataFrame:
    """Return monthly review counts per city, with the trailing 12-month total and the count a year earlier."""
    month_window = Window.partitionBy("city").orderBy("review_month")
    return count_monthly_reviews(reviews).withColumns(
        {
            "trailing_12m": F.sum("reviews").over(
                month_window.rowsBetween(-11, Window.currentRow)
            ),
            "year_ago": lag("reviews", 12).over(month_window),
        }
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute yearly guest retention per city and cohort (the year of a guest's first review in that city)."""
    cohort_window = Window.partitionBy("city", "cohort_year")
    return (
        reviews.filter(col("reviewer_id").isNotNull())
        .groupBy("reviewer_id", "city")
        .agg(collect_set(year("review_date")).alias("years"))
        .select(
            "city",
            array_min("years").alias("cohort_year"),
            explode("years").alias("year"),
        )
        .groupBy(
            "city",
            "cohort_year",
            (col("year") - col("cohort_year")).alias("years_later"),
        )
        .agg(count("*").alias("guests"))
        .withColumn("retention", col("guests") / F.max("guests").over(cohort_window))
    )


def review_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly review volume per city as a demand signal, with trailing-year and year-ago figures."""
    return compute_review_trend(open_market(spark, data_dir).history(REVIEWS))


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many guests return to a city in the years after their first review there."""
    return compute_cohort_retention(open_market(spark, data_dir).history(REVIEWS))
