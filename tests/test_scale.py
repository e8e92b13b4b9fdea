"""Scalability checks on query plans: scan pruning, JVM-only execution and skew handling."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, when

from staylake import CALENDAR, LISTINGS, RawHistory, Warehouse
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.jobs.analyse import get_standard_analyses
from staylake.jobs.backfill import backfill
from staylake.operators.joins import lookup_join
from staylake.operators.nights import DAYS_PER_BLOCK, pack_nights
from staylake.operators.ranking import top_per_group
from staylake.operators.small_tables import broadcast_if_small
from staylake.plans.market.dashboards import build_market_cube
from staylake.plans.nights.stays import (
    estimate_revenue,
    find_bookable_stays,
    find_booked_stretches,
)
from staylake.plans.quality.quarantine import find_unmatched_listings

COLUMNS_READ = {
    "price_by_room_type_neighbourhood": "id room_type neighbourhood_cleansed listing_id price",
    "daily_availability": "calendar_date available",
    "top_listings_by_reviews": "id name number_of_reviews price",
    "superhost_impact": "host_is_superhost review_scores_rating price",
    "occupancy_rate_estimation": "listing_id available",
    "most_reviewed_hosts": "host_id host_name number_of_reviews",
    "price_distribution_by_property_type": "property_type price",
    "listings_without_recent_reviews": "id name last_review number_of_reviews",
    "new_listings_trend": "first_review",
    "general_metrics": "id host_id room_type neighbourhood_cleansed price",
    "top_neighborhoods_by_price": "neighbourhood_cleansed price",
    "veteran_hosts_analysis": "host_id host_name host_since",
    "price_seasonality_analysis": "calendar_date available price",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been executed."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    test_warehouse = Warehouse(spark)
    backfill(
        RawHistory(spark, awkward_dir),
        test_warehouse,
        DEFAULT_REPORTING_DATE,
        [LISTINGS, CALENDAR],
    )
    return test_warehouse


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_standard_analyses_prune_partitions_and_columns_and_run_in_jvm(
    warehouse, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_physical_plan(
        get_standard_analyses(warehouse.current(), DEFAULT_REPORTING_DATE)[name]()
    )
    scans = re.findall(
        r"PartitionFilters: \[(.*?)\], PushedFilters.*ReadSchema: struct<(.*)>", plan
    )
    assert all("snapshot_date" in partition_filters for partition_filters, _ in scans)
    assert {
        column for _, schema in scans for column in re.findall(r"(\w+):", schema)
    } == set(COLUMNS_READ[name].split())
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|GlobalLimit", plan)


def test_raw_history_pushes_down_latest_snapshot_filter(spark, awkward_dir):
    assert "PushedFilters: [In(city" in get_physical_plan(
        RawHistory(spark, awkward_dir).latest(LISTINGS)
    )


@pytest.mark.parametrize(
    "report", [estimate_revenue, find_booked_stretches, find_bookable_stays]
)
def test_nights_are_not_shuffled_after_unpacking(warehouse, report):
    after_unpacking, _, before_unpacking = get_physical_plan(
        report(warehouse.latest(CALENDAR))
    ).partition("Generate")
    assert (before_unpacking.count("Exchange"), after_unpacking.count("Exchange")) == (
        2,
        0,
    )


def test_cube_and_quarantine_aggregate_before_shuffle_or_expand(warehouse):
    listings_df = warehouse.history(LISTINGS)
    calendar_df = warehouse.history(CALENDAR)
    for df in (
        build_market_cube(listings_df),
        find_unmatched_listings(calendar_df, listings_df),
    ):
        operators = re.findall(
            "Aggregate|Exchange|Expand|Generate|Join|FileScan", get_physical_plan(df)
        )
        operators_after_scans = re.findall(r"(\w+)(?: FileScan)+", " ".join(operators))
        assert set(operators_after_scans) == {"Aggregate"}


def test_duplicate_calendar_rows_do_not_add_packed_blocks(spark):
    date_col = date_from_unix_date((col("id") % (3 * DAYS_PER_BLOCK)).cast("int"))
    assert (
        pack_nights(
            spark.range(100_000).select(date_col.alias("calendar_date")), []
        ).count()
        == 3
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 5
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_join_with_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": 50,
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        total_df = joined_df.agg(F.sum(col("id") * col("count")))
        total_df.collect()
        return "skew=true" in get_physical_plan(total_df)

    assert uses_skew_join(lookup_join(skewed_df, key_counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(key_counts_df, "key"))


def test_broadcast_if_small_respects_max_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for row_count, expect_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(row_count), max_rows=10), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            expect_broadcast,
            row_count,
        )
