"""Booked and bookable nights per listing. The transformations expect one calendar snapshot per city."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from staylake.datasets import CALENDAR
from staylake.functions.money import positive_or_null, eval_as_decimal
from staylake.functions.parsing import parse_whole_number
from staylake.operators.nights import get_listing_nights
from staylake.sources.folders import open_market

_LISTING_KEYS = ("city", "listing_id")
_MAX_STAY_NIGHTS = 90


def _listing_date_window() -> WindowSpec:
    """Return a per-listing window ordered by date. Rows are deduplicated upstream to at most one per day."""
    return Window.partitionBy("listing_id", "city").orderBy("calendar_date")


def estimate_revenue(calendar: DataFrame) -> DataFrame:
    """Estimate occupancy and booked revenue per listing, using the adjusted price when present."""
    is_booked = col("booked")
    nightly_revenue = when(is_booked, coalesce("adjusted_price", "price"))
    return (
        get_listing_nights(
            calendar,
            adjusted_price=positive_or_null("adjusted_price"),
            price=positive_or_null("price"),
        )
        .groupBy(*_LISTING_KEYS)
        .agg(
            count("*").alias("nights"),
            count_if(is_booked).alias("booked_nights"),
            (count_if(is_booked) / count("*")).alias("occupancy"),
            zeroifnull(F.sum(nightly_revenue)).alias("revenue"),
            avg(nightly_revenue).alias("avg_booked_rate"),
        )
    )


def find_booked_stretches(calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive booked nights. An available, unknown or missing night ends a run."""
    # Gaps and islands: the date minus the row number is constant within a run, so it identifies the run.
    run_id = unix_date("calendar_date") - row_number().over(_listing_date_window())
    return (
        get_listing_nights(calendar, price=col("price"))
        .filter(col("booked"))
        .withColumn("run", run_id)
        .groupBy(*_LISTING_KEYS, "run")
        .agg(
            F.min("calendar_date").alias("first_night"),
            F.max("calendar_date").alias("last_night"),
            count("*").cast("int").alias("nights"),
            F.sum("price").alias("price_sum"),
        )
        .drop("run")
    )


def find_bookable_stays(calendar: DataFrame, length: int = 7) -> DataFrame:
    """Count the bookable stays of `length` nights per listing and find the cheapest one.

    Every night of a stay must be available and have a positive price, and `length` must satisfy the minimum
    and maximum nights of the check-in date. Price ties are broken by the earliest check-in.
    """
    if not 1 <= length <= _MAX_STAY_NIGHTS:
        raise ValueError(
            f"A stay lasts from 1 to {_MAX_STAY_NIGHTS} nights, not {length}."
        )
    # Both flags are non-decreasing in their limit, so a night's minimum flag corresponds to its minimum limit.
    limit_flags = {
        "below_minimum": parse_whole_number(col("minimum_nights")) > length,
        "within_maximum": parse_whole_number(col("maximum_nights")) >= length,
    }
    is_valid_length = ~coalesce("below_minimum", lit(False)) & coalesce(
        "within_maximum", lit(True)
    )
    prices = {
        f"price_{offset}": lead("price", offset).over(_listing_date_window())
        for offset in range(length)
    }
    total_price = F.round(
        eval_as_decimal(lambda *amounts: sum(amounts), *map(col, prices)), 2
    )
    candidate_stay = struct(
        total_price.alias("cheapest_total"), col("calendar_date").alias("check_in")
    )
    return (
        get_listing_nights(calendar, price=col("price"), **limit_flags)
        .filter(~col("booked") & (col("price") > 0))
        .withColumns(
            {
                **prices,
                "last_night": lead("calendar_date", length - 1).over(
                    _listing_date_window()
                ),
            }
        )
        .filter(
            is_valid_length & (datediff("last_night", "calendar_date") == length - 1)
        )
        .groupBy("listing_id", "city")
        .agg(count("*").alias("stays"), F.min(candidate_stay).alias("cheapest"))
        .select(*_LISTING_KEYS, "stays", "cheapest.*")
    )


def listing_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy and booked revenue for every listing in the current calendars."""
    return estimate_revenue(open_market(spark, data_dir).latest(CALENDAR))


def booked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currently booked nights into consecutive runs to distinguish short stays from long blocks."""
    return find_booked_stretches(open_market(spark, data_dir).latest(CALENDAR))


def bookable_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listing's bookable seven-night stays and find the cheapest one."""
    return find_bookable_stays(open_market(spark, data_dir).latest(CALENDAR))
