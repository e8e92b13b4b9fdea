"""Checks for key uniqueness within a file and referential integrity across the files of a snapshot."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    when,
    xxhash64,
)

from staylake.datasets import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    REVIEWS,
    SNAPSHOT_KEYS,
    Dataset,
    ColumnKind,
)
from staylake.operators.snapshots import build_snapshot_filter
from staylake.sources.folders import open_market
from staylake.sources.raw_history import RawHistory
from staylake.storage import materialise

# Raw columns that should uniquely identify a row within its file: an id, plus a date for the calendar.
_ROW_KEYS = {LISTINGS: ("id",), CALENDAR: ("listing_id", "date"), REVIEWS: ("id",)}


def find_duplicate_keys(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Find duplicate keys within each file, with their total (`copies`) and distinct (`versions`) row counts.

    The first pass shuffles only a hash of each key. Full rows are then compared for the few duplicate hashes,
    with free text replaced by its SHA-256 digest so that the text is never shuffled.
    """
    id_column, *date_column = _ROW_KEYS[dataset]
    key_columns = [*SNAPSHOT_KEYS, id_column, *date_column]
    digests = {
        name: sha2(name, 256)
        for name in raw_df.columns
        if dataset.columns.get(name) is ColumnKind.FREE_TEXT
    }
    hashed_df = raw_df.withColumns({"key_hash": xxhash64(*key_columns), **digests})
    duplicate_hashes = materialise(
        hashed_df.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        hashed_df.join(duplicate_hashes, "key_hash")
        .groupBy(*raw_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .select(
            lit(dataset.name).alias("dataset"),
            *SNAPSHOT_KEYS,
            col(id_column).alias("key_id"),
            (col(*date_column) if date_column else lit(None).cast("string")).alias(
                "key_date"
            ),
            "copies",
            "versions",
        )
    )


def find_orphans(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Find listing ids with no listing row or no calendar rows in a snapshot, with row counts per table."""
    tables = {
        "listing_rows": listings.withColumnRenamed("id", "listing_id"),
        "calendar_rows": calendar,
        "review_rows": reviews,
    }
    key_columns = [*SNAPSHOT_KEYS, "listing_id"]
    tagged_dfs = [
        df.select(*key_columns, lit(name).alias("source"))
        for name, df in tables.items()
    ]
    problem = when(col("listing_rows") == 0, "no_listing").when(
        col("calendar_rows") == 0, "no_calendar"
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*key_columns)
        .agg(*(count_if(col("source") == name).alias(name) for name in tables))
        .select(*key_columns, problem.alias("problem"), *tables)
        .dropna(subset=["problem"])
    )


def reconcile_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find listings whose reported review count is null or differs from their number of distinct reviews.

    Snapshots with no reviews are skipped, as that indicates a missing file rather than a per-listing mismatch.
    """
    join_keys = [*SNAPSHOT_KEYS, "id"]
    reported_counts = (
        listings.transform(build_snapshot_filter(reviews))
        .dropna(subset="id")
        .groupBy(*join_keys)
        .agg(F.max("number_of_reviews").alias("stated_reviews"))
    )
    actual_counts = reviews.groupBy(*SNAPSHOT_KEYS, "listing_id").agg(
        count_distinct("id").alias("found_reviews")
    )
    return (
        reported_counts.join(
            actual_counts.withColumnRenamed("listing_id", "id"), join_keys, "left"
        )
        .fillna({"found_reviews": 0})
        .filter(~col("stated_reviews").eqNullSafe(col("found_reviews")))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each raw file, distinguishing exact duplicates from conflicting rows."""
    history = RawHistory(spark, data_dir)
    return reduce(
        DataFrame.union,
        (find_duplicate_keys(history.raw(dataset), dataset) for dataset in DATASETS),
    )


def orphan_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an inner join on listing id would drop: rows without a listing and listings without a calendar."""
    market = open_market(spark, data_dir)
    return find_orphans(
        market.history(LISTINGS), market.history(CALENDAR), market.history(REVIEWS)
    )


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's reported review count with the reviews in the same snapshot."""
    market = open_market(spark, data_dir)
    return reconcile_review_counts(market.history(LISTINGS), market.history(REVIEWS))
