"""Deduplicated listing, review and night tables, upserted incrementally from batches of snapshots.

The latest snapshot takes precedence regardless of arrival order, so batches can be merged out of order or replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_or,
    bitwise_not,
    coalesce,
    collect_set,
    desc,
    flatten,
    lit,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    unix_date,
    year,
    zeroifnull,
)

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS
from staylake.functions.text import clean_text
from staylake.operators.cleaning import apply_types
from staylake.operators.nights import (
    MAX_DAYS_PER_BLOCK,
    is_booked,
    pack_nights,
    unpack_nights,
)
from staylake.operators.small_tables import broadcast_if_small
from staylake.operators.snapshots import split_into_snapshot_batches
from staylake.sources.file_layout import rebalance_partitions
from staylake.sources.folders import open_market
from staylake.sources.merge import merge_into
from staylake.sources.raw_history import RawHistory
from staylake.sources.tables import PartitionedTable
from staylake.sources.warehouse import Warehouse

BACKFILL_BATCHES = 3
NIGHT_PARTITIONS = ("city", "stay_year")


def _to_epoch_days(snapshot: str) -> Column:
    return unix_date(F.col(snapshot).cast("date"))


def _with_stay_year(rows: DataFrame, day: str) -> DataFrame:
    return rows.withColumn("stay_year", year(day).cast("string"))


def _ascending_nulls_last(*cols: Column) -> Column:
    """Build a struct sort key that orders by the given columns ascending, with nulls last."""
    return struct(*(field for col in cols for field in (col.isNull(), col)))


def merge_listing_batch(table: PartitionedTable, listings: DataFrame) -> None:
    """Upsert typed listings into a city-partitioned table with one row per city and id.

    Ties within the latest snapshot are broken by latest scrape date, then lowest price, host id and room type.
    Distinct snapshot dates are stored so that a replayed snapshot is not counted twice.
    """
    merge_keys = ["id", "city"]
    value_cols = ["host_id", "room_type", "price", "last_scraped"]
    sort_key = _ascending_nulls_last(
        -_to_epoch_days("last_snapshot"),
        -unix_date("last_scraped"),
        *map(F.col, ("price", "host_id", "room_type"))
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(*merge_keys).agg(
            min_by(struct(*value_cols, "last_snapshot"), sort_key).alias("winner"),
            sort_array(array_distinct(flatten(collect_set("snapshots")))).alias(
                "snapshots"
            ),
        )
        return merged.select(*merge_keys, "winner.*", "snapshots")

    snapshot_cols = F.col("snapshot_date").alias("last_snapshot"), array(
        "snapshot_date"
    ).alias("snapshots")
    merge_into(
        table,
        listings.dropna(subset=merge_keys).select(
            *merge_keys, *value_cols, *snapshot_cols
        ),
        merge_keys,
        deduplicate,
    )


def read_master_listings(table: PartitionedTable) -> DataFrame:
    """Read the merged listings, flagging those in their city's latest snapshot as `active`."""
    listings = table.read()
    snapshots = listings.select("city", "last_snapshot").distinct()
    latest_snapshots = snapshots.groupBy("city").agg(
        F.max("last_snapshot").alias("newest")
    )
    return listings.join(broadcast_if_small(latest_snapshots), "city").select(
        "city",
        "id",
        "host_id",
        "room_type",
        "price",
        "last_scraped",
        array_min("snapshots").alias("first_snapshot"),
        "last_snapshot",
        size("snapshots").cast("bigint").alias("snapshots_seen"),
        (F.col("last_snapshot") == F.col("newest")).alias("active"),
    )


def merge_review_batch(table: PartitionedTable, raw_reviews: DataFrame) -> None:
    """Upsert raw reviews into a city-partitioned table with one cleaned row per review id.

    Ties within the latest snapshot are broken by raw comment, date, reviewer, listing and city, all descending.
    `delivered_comments` stores the raw text wherever cleaning changed it, for tie-breaking in later merges.
    """
    raw_comments = coalesce("delivered_comments", "comments").alias("text")
    version = struct(
        "last_snapshot",
        raw_comments,
        "review_date",
        "reviewer_id",
        "listing_id",
        "city",
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("id")
            .agg(
                F.max(version).alias("winner"),
                F.min("first_snapshot").alias("first_snapshot"),
            )
            .select(
                "id",
                "first_snapshot",
                "winner.*",
                clean_text(F.col("winner.text")).alias("comments"),
            )
            .withColumn("delivered_comments", nullif("text", "comments"))
            .drop("text")
        )

    updates = apply_types(raw_reviews, REVIEWS).select(
        "id",
        "listing_id",
        "city",
        "review_date",
        "reviewer_id",
        lit(None).cast("string").alias("comments"),
        F.col("comments").alias("delivered_comments"),
        F.col("snapshot_date").alias("first_snapshot"),
        F.col("snapshot_date").alias("last_snapshot"),
    )
    merge_into(table, updates.dropna(subset="id"), ["id"], deduplicate)


def merge_calendar_batch(table: PartitionedTable, calendar: DataFrame) -> None:
    """Upsert a typed calendar into a table with one row per listing and non-null calendar date.

    Ties within a night's latest snapshot prefer available over booked, then the lowest price. The table is
    partitioned by `NIGHT_PARTITIONS`, so a batch does not rewrite the years before its snapshots.
    """
    merge_keys = [*NIGHT_PARTITIONS, "listing_id", "calendar_date"]
    recency_window = Window.partitionBy("city", "listing_id", "block").orderBy(
        desc("last_snapshot")
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        blocks = pack_nights(
            rows,
            ["city", "listing_id", "last_snapshot"],
            MAX_DAYS_PER_BLOCK,
            booked=is_booked(),
            price=F.col("price"),
        )
        # One shuffle serves both the window and the write, and spreads a large city over many tasks.
        rebalanced = rebalance_partitions(
            blocks, ["city"], split_by=["listing_id", "block"]
        )
        superseded_mask = zeroifnull(
            bit_or("days").over(
                recency_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        latest = rebalanced.withColumn(
            "days", F.col("days").bitwiseAND(bitwise_not(superseded_mask))
        )
        nights = _with_stay_year(
            unpack_nights(latest.filter(F.col("days") != 0), MAX_DAYS_PER_BLOCK),
            "calendar_date",
        )
        return nights.select(
            *merge_keys, (~F.col("booked")).alias("available"), "price", "last_snapshot"
        )

    updates = _with_stay_year(calendar, "calendar_date").withColumnRenamed(
        "snapshot_date", "last_snapshot"
    )
    merge_into(
        table,
        updates.select(*merge_keys, "available", "price", "last_snapshot"),
        merge_keys,
        deduplicate,
        clustered=True,
    )


def upsert_current_listings(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge all snapshots into a master listings table, retaining delisted listings as inactive."""
    table = Warehouse(spark, root).table("master_listings", ["city"])
    for batch in split_into_snapshot_batches(
        open_market(spark, data_dir).history(LISTINGS), batches
    ):
        merge_listing_batch(table, batch)
    return read_master_listings(table)


def merge_reviews(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge the cumulative review snapshots into a table with the latest version of each review."""
    table = Warehouse(spark, root).table("merged_reviews", ["city"])
    for batch in split_into_snapshot_batches(
        RawHistory(spark, data_dir).raw(REVIEWS), batches
    ):
        merge_review_batch(table, batch)
    return table.read().select(
        "id",
        "listing_id",
        "city",
        "review_date",
        "reviewer_id",
        "comments",
        "first_snapshot",
        "last_snapshot",
    )


def merge_calendar_nights(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge the overlapping calendars into a table with the last known state of every listing night."""
    table = Warehouse(spark, root).table("merged_nights", NIGHT_PARTITIONS)
    for batch in split_into_snapshot_batches(
        open_market(spark, data_dir).history(CALENDAR), batches
    ):
        merge_calendar_batch(table, batch)
    return table.read().select(
        "city", "listing_id", "calendar_date", "available", "price", "last_snapshot"
    )
