"""Tests that merges are idempotent and independent of batch order. All data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, input_file_name, lit, when

from staylake import CALENDAR, LISTINGS, REVIEWS, RawHistory, Warehouse
from staylake.operators.nights import pack_nights
from staylake.plans.history import merged_tables as merged
from staylake.sources.tables import PartitionedTable
from staylake.specs import get_specification_sql
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import make_listing, make_calendar_row, make_review, write_history
from tests.test_file_layout import get_last_write_plan

MERGES = {
    merged.upsert_current_listings: (
        RawHistory.history,
        LISTINGS,
        merged.merge_listing_batch,
    ),
    merged.merge_reviews: (RawHistory.raw, REVIEWS, merged.merge_review_batch),
    merged.merge_calendar_nights: (
        RawHistory.history,
        CALENDAR,
        merged.merge_calendar_batch,
    ),
}


@pytest.mark.parametrize("query", MERGES, ids=lambda query: query.__name__)
def test_late_and_replayed_batches_produce_same_result(spark, awkward_dir, query):
    read_source, dataset, merge_batch = MERGES[query]
    source_df = read_source(RawHistory(spark, awkward_dir), dataset)
    table = Warehouse(spark).table(
        "merged", merged.NIGHT_PARTITIONS if dataset is CALENDAR else ["city"]
    )
    is_old = col("snapshot_date") < "2025-01-10"

    for batch_filter in (~is_old, is_old, is_old, ~is_old):
        merge_batch(table, source_df.filter(batch_filter))

    expected = run_sql(get_specification_sql(query), awkward_dir)
    read_table = (
        merged.read_master_listings if dataset is LISTINGS else PartitionedTable.read
    )
    assert_same_rows(read_table(table).select(*expected.column_names), expected)


def test_merge_rewrites_only_affected_city_partitions(spark, tmp_path):
    rows = [
        make_listing(1, city="alder"),
        make_listing(2, city="birch"),
        make_listing(2, city="birch", snapshot_date="2025-04-01"),
    ]
    listings_df = RawHistory(spark, write_history(tmp_path, rows)).history(LISTINGS)
    table = Warehouse(spark, str(tmp_path)).table("merged", ["city"])
    merged.merge_listing_batch(table, listings_df.filter("snapshot_date < '2025-04'"))
    files_before = set(tmp_path.rglob("city=*/*.parquet"))

    merged.merge_listing_batch(table, listings_df.filter("snapshot_date > '2025-04'"))

    assert {file.parent.name for file in files_before if file.exists()} == {
        "city=alder"
    }


def test_reviews_are_deduplicated_across_cities(spark, tmp_path):
    rows = [
        make_review(1, city="alder", snapshot_date="2025-01-01"),
        make_review(1, city="birch", snapshot_date="2025-02-01"),
    ]
    reviews_df = merged.merge_reviews(spark, write_history(tmp_path, reviews=rows))
    assert collect_sorted_rows(reviews_df, "id", "city", "first_snapshot") == [
        (1, "birch", "2025-01-01")
    ]


def test_nights_are_merged_in_month_sized_blocks(spark, tmp_path, monkeypatch):
    def pack_nights_spy(*args, **kwargs):
        blocks_df = pack_nights(*args, **kwargs)
        block_counts.append(blocks_df.count())
        return blocks_df

    block_counts = []
    monkeypatch.setattr(merged, "pack_nights", pack_nights_spy)
    rows = [
        make_calendar_row(1, str(date(2025, 3, 1) + timedelta(offset)))
        for offset in range(365)
    ]
    assert (
        merged.merge_calendar_nights(
            spark, write_history(tmp_path, calendar=rows)
        ).count()
        == 365
    )
    assert block_counts in ([12], [13])


def test_block_size_exceeding_bitmask_width_is_rejected(spark):
    with pytest.raises(ValueError, match="1 to 32 days"):
        pack_nights(spark.range(1), [], 33)


def test_each_day_in_block_uses_its_latest_snapshot(spark, tmp_path):
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(140)]
    old_rows = [
        make_calendar_row(
            1, str(day), "t", price=f"${day.day}", snapshot_date="2025-01-01"
        )
        for day in days
    ]
    new_rows = [
        make_calendar_row(1, str(day), "f", snapshot_date="2025-02-01")
        for day in days[::3]
    ]

    nights_df = merged.merge_calendar_nights(
        spark, write_history(tmp_path, calendar=old_rows + new_rows)
    )

    assert collect_sorted_rows(
        nights_df, "calendar_date", "available", "price", "last_snapshot"
    ) == [
        (
            (day, False, None, "2025-02-01")
            if day in days[::3]
            else (day, True, day.day, "2025-01-01")
        )
        for day in days
    ]


def test_calendar_merge_drops_null_keys_and_deduplicates(spark, tmp_path):
    rows = [
        make_calendar_row(1, "2025-03-02", "f", price="$5"),
        make_calendar_row(1, "2025-03-02", "T", price="$7"),
        make_calendar_row(1, "2025-03-02", None),
        make_calendar_row(1, "2025-03-03", None, price=""),
        make_calendar_row(1, "2025-03-03", "t", price="$1", snapshot_date="2025-02-01"),
        make_calendar_row(1, None),
        make_calendar_row(1, "2025-3-4"),
        make_calendar_row(None, "2025-03-05"),
        make_calendar_row(1, "2025-03-06", city=None),
    ]
    nights_df = merged.merge_calendar_nights(
        spark, write_history(tmp_path, calendar=rows * 2)
    )
    assert collect_sorted_rows(nights_df) == [
        ("alder", 1, date(2025, 3, 2), True, 5.0, "2025-03-01"),
        ("alder", 1, date(2025, 3, 3), None, None, "2025-03-01"),
    ]


def test_calendar_batch_shuffles_once_to_pack_and_once_to_merge_and_write(
    spark, tmp_path
):
    rows = [
        make_calendar_row(1, "2025-03-02", snapshot_date=snapshot)
        for snapshot in ("2025-02-01", "2025-03-01")
    ]
    merged.merge_calendar_nights(spark, write_history(tmp_path, calendar=rows))
    assert (
        get_last_write_plan(spark).partition("== Initial Plan ==")[0].count("Exchange")
        == 2
    )


def test_merge_splits_skewed_city_across_tasks_and_limits_small_files(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 10,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    listing_id = col("id") % 4_000
    is_newer = col("id") >= 4_000
    calendar_df = spark.range(8_000).select(
        when(listing_id % 2 == 0, "large")
        .otherwise((listing_id % 40).cast("string"))
        .alias("city"),
        listing_id.alias("listing_id"),
        date_add(lit(date(2025, 3, 2)), (listing_id % 90).cast("int")).alias(
            "calendar_date"
        ),
        is_newer.alias("available"),
        lit(80.0).alias("price"),
        when(is_newer, "2025-03-01").otherwise("2025-02-01").alias("snapshot_date"),
    )
    table = Warehouse(spark).table("merged", merged.NIGHT_PARTITIONS)

    merged.merge_calendar_batch(table, calendar_df)

    rows_per_file = [
        count
        for (count,) in collect_sorted_rows(
            table.read().groupBy(input_file_name()).count(), "count"
        )
    ]
    assert max(rows_per_file) < 800
    assert len(rows_per_file) < 21 + 10
    assert collect_sorted_rows(table.read(), "listing_id", "available") == [
        (id, True) for id in range(4_000)
    ]
