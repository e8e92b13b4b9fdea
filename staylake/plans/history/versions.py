"""Change history of listings and hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lag,
    max_by,
    struct,
    when,
)

from staylake.datasets import LISTINGS, SNAPSHOT_KEYS
from staylake.functions.parsing import parse_badge
from staylake.operators.collapse import min_per_key
from staylake.operators.snapshots import build_snapshot_sequence
from staylake.sources.folders import open_market
from staylake.sources.warehouse import Warehouse


def build_listing_versions(
    listings: DataFrame, tracked_cols: Sequence[str] = ("price", "room_type", "host_id")
) -> DataFrame:
    """Build an SCD Type 2 listing history, with one row per run of consecutive snapshots with equal tracked values.

    `valid_from` is the version's first snapshot and `valid_to` is the city's first snapshot after it ends, if any.
    A version is closed when the listing is missing from a snapshot, even if it reappears with the same values.
    """
    listing_window = Window.partitionBy("id", "city").orderBy("snapshot_date")
    tracked_values = struct(*tracked_cols)
    is_same_version = (
        lag("snapshot_date").over(listing_window) == col("previous_snapshot")
    ) & (lag(tracked_values).over(listing_window) == tracked_values)
    return (
        min_per_key(listings, ["id", *SNAPSHOT_KEYS], tracked_cols)
        .join(build_snapshot_sequence(listings), list(SNAPSHOT_KEYS))
        .withColumn(
            "start", when(is_same_version, None).otherwise(col("snapshot_date"))
        )
        .withColumn("valid_from", F.max("start").over(listing_window))
        .groupBy("id", "city", "valid_from", *tracked_cols)
        .agg(max_by("next_snapshot", "snapshot_date").alias("valid_to"))
        .select("city", "id", "valid_from", "valid_to", *tracked_cols)
    )


def find_superhost_changes(listings: DataFrame) -> DataFrame:
    """Find the snapshots in which a host's superhost status in a city differs from its last known value.

    A host is a superhost if any of their listings is flagged. Missing or unparseable flags are ignored.
    """
    host_window = Window.partitionBy("host_id", "city").orderBy("snapshot_date")
    return (
        listings.withColumn("badge", parse_badge(col("host_is_superhost")))
        .dropna(subset=["host_id", "badge"])
        .groupBy("host_id", *SNAPSHOT_KEYS)
        .agg(bool_or("badge").alias("badge"), count_distinct("id").alias("listings"))
        .withColumns(
            {
                "had_badge": lag("badge").over(host_window),
                "previous_snapshot": lag("snapshot_date").over(host_window),
            }
        )
        .filter(col("badge") != col("had_badge"))
        .withColumn("transition", when(col("badge"), "gained").otherwise("lost"))
        .select(
            "city",
            "host_id",
            "snapshot_date",
            "previous_snapshot",
            "transition",
            "listings",
        )
    )


def listing_version_history(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 table of each listing's price, room type and host."""
    versions = build_listing_versions(open_market(spark, data_dir).history(LISTINGS))
    table = Warehouse(spark, warehouse_root).table("listing_versions", ["city"])
    table.overwrite_partitions(versions)
    return table.read().select(*versions.columns)


def superhost_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when hosts gained or lost the superhost badge."""
    return find_superhost_changes(open_market(spark, data_dir).history(LISTINGS))
