"""Validate calendar rows before they are stored, and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, every, lit, struct, when

from staylake import storage
from staylake.datasets import CALENDAR, LISTINGS, SNAPSHOT_KEYS
from staylake.functions.money import positive_or_null
from staylake.operators.cleaning import clean
from staylake.sources.file_layout import (
    is_clustered,
    rebalance_partitions,
    unsorted_writes,
)
from staylake.sources.raw_history import RawHistory
from staylake.sources.replacing import ReplaceableFolder

_LISTING_KEYS = [*SNAPSHOT_KEYS, "listing_id"]
_MAX_BROADCAST_LISTINGS = 1_000_000


def _rejection_reason() -> Column:
    """Return a cleaned row's rejection reason, or null if it is valid. Expects source values in the `raw` struct."""
    raw_available = col("raw.available")
    return (
        when(col("calendar_date").isNull(), "bad_date")
        .when(
            raw_available.isNull() | ~raw_available.isin("t", "T", "f", "F"), "bad_flag"
        )
        .when(
            col("raw.price").isNotNull() & positive_or_null("price").isNull(),
            "bad_price",
        )
        .when(col("is_unknown") | col("listing_id").isNull(), "unknown_listing")
    )


def find_unmatched_listings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Find the listing ids in each snapshot that have calendar rows but no listing row.

    Uses an aggregation because Spark would push an anti join below a `distinct` and shuffle every calendar row.
    """
    calendar_ids = calendar.select(*_LISTING_KEYS, lit(True).alias("is_unknown"))
    all_ids = calendar_ids.union(listings.select(*SNAPSHOT_KEYS, "id", lit(False)))
    return (
        all_ids.groupBy(*_LISTING_KEYS)
        .agg(every("is_unknown").alias("is_unknown"))
        .filter(col("is_unknown"))
    )


def validate_and_write_calendar(
    raw_calendar: DataFrame,
    listings: DataFrame,
    root: str,
    max_broadcast_rows: int = _MAX_BROADCAST_LISTINGS,
) -> DataFrame:
    """Clean the calendar once and write it to `screened/calendar` under `root`, partitioned by outcome and snapshot.

    Valid rows go to `outcome=accepted` with parsed types. Invalid rows go to `outcome=quarantine` with their source
    values in the `raw` struct. Both partitions replace the previous run's output together. Returns the quarantined
    rows with the first matching `reason`: `bad_date`, `bad_flag`, `bad_price` or `unknown_listing`.

    Unmatched listings are computed first because they are far fewer than the matched ones. If there are at most
    `max_broadcast_rows` of them, they are broadcast to avoid shuffling the calendar.
    """
    unmatched_df = storage.materialise(find_unmatched_listings(raw_calendar, listings))
    can_broadcast = unmatched_df.count() <= max_broadcast_rows
    lookup_df = broadcast(unmatched_df) if can_broadcast else unmatched_df
    cleaned_df = clean(raw_calendar.withColumn("raw", struct("*")), CALENDAR)
    validated_df = cleaned_df.join(lookup_df, _LISTING_KEYS, "left").select(
        *cleaned_df.columns, _rejection_reason().alias("reason")
    )

    is_rejected = col("reason").isNotNull()
    outcome = when(is_rejected, "quarantine").otherwise("accepted")
    validated_df = validated_df.withColumns(
        {"raw": when(is_rejected, col("raw")), "outcome": outcome}
    )
    if not (can_broadcast and is_clustered(raw_calendar, SNAPSHOT_KEYS)):
        validated_df = rebalance_partitions(validated_df, SNAPSHOT_KEYS)

    output_folder = ReplaceableFolder(
        validated_df.sparkSession, root, "screened/calendar"
    )
    with output_folder.replacement() as staging_path, unsorted_writes(
        validated_df.sparkSession
    ):
        validated_df.write.partitionBy("outcome", *SNAPSHOT_KEYS).parquet(staging_path)
    stored_df = validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_folder.path
    )
    return stored_df.filter(col("outcome") == "quarantine").select("raw.*", "reason")


def quarantine_calendar_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the raw calendar into accepted and quarantined rows, and return the latter with their reasons."""
    history = RawHistory(spark, data_dir)
    rejected_df = validate_and_write_calendar(
        history.raw(CALENDAR),
        history.raw(LISTINGS),
        storage.resolve_output_root(spark, root),
    )
    return rejected_df.select(
        "listing_id", "date", "available", "price", *SNAPSHOT_KEYS, "reason"
    )
