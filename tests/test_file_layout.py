"""Tests that partitioned writes avoid unnecessary sorts and shuffles."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from staylake import CALENDAR, RawHistory, Warehouse
from staylake.defaults import DEFAULT_REPORTING_DATE
from staylake.jobs.backfill import backfill
from staylake.sources.file_layout import is_clustered, unsorted_writes
from tests.comparison import collect_sorted_rows

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def numbers_by_city(spark, num_cities: int):
    return spark.range(0, 600, numPartitions=1).withColumn(
        "city", (col("id") % num_cities).cast("string")
    )


def get_last_write_plan(spark) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_rewrite_does_not_sort(spark):
    table = Warehouse(spark).table("things", ["city"])
    df = numbers_by_city(spark, 3)
    table.overwrite_partitions(df)
    table.rewrite(table.read())
    assert "Sort" not in get_last_write_plan(spark)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_unsorted_writes_restores_config_on_outermost_exit_even_on_error(spark):
    with pytest.raises(OSError, match="disk full"), unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(MAX_WRITERS_KEY)) > 0
        raise OSError("disk full")
    assert spark.conf.get(MAX_WRITERS_KEY, None) is None


def test_unsorted_writes_does_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_KEY, 0)
    with unsorted_writes(session):
        assert session.conf.get(MAX_WRITERS_KEY) == "0"
    assert session.conf.get(MAX_WRITERS_KEY, None) == "0"


@pytest.mark.parametrize(("clustered", "cities"), [(True, 3), (False, 3), (True, 140)])
def test_overwrite_partitions_avoids_full_sort(spark, clustered, cities):
    table = Warehouse(spark).table("things", ["city"])
    df = numbers_by_city(spark, cities)
    table.overwrite_partitions(df, clustered=clustered)
    assert "Sort" not in get_last_write_plan(spark)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


@pytest.mark.parametrize("mixed", [False, True])
def test_sorted_rows_in_many_small_files_need_no_shuffle(spark, tmp_path, mixed):
    for index in range(400):
        cities = range(100) if mixed else [index // 4] * 100
        # Vary file sizes so that each task reads non-consecutive files.
        padding = {"padding": "x" * 100 * (index % 4)}
        pq.write_table(
            pa.table({"city": cities}, metadata=padding),
            tmp_path / f"{index:03d}.parquet",
        )
    assert is_clustered(spark.read.parquet(str(tmp_path)), ["city"]) is not mixed


def test_backfill_does_not_shuffle_history_batched_by_listing(spark, tmp_path):
    calendar_df = spark.range(0, 100_000, numPartitions=2).select(
        col("id").alias("listing_id"),
        (col("id") % 40).cast("string").alias("city"),
        lit("2025-03-01").alias("snapshot_date"),
    )
    calendar_df.write.parquet(str(tmp_path / "raw_calendar.parquet"))
    warehouse = Warehouse(spark)

    backfill(
        RawHistory(spark, str(tmp_path)), warehouse, DEFAULT_REPORTING_DATE, [CALENDAR]
    )

    assert "Exchange" not in get_last_write_plan(spark)
    assert collect_sorted_rows(
        warehouse.history(CALENDAR), *calendar_df.columns
    ) == collect_sorted_rows(calendar_df)


def test_shuffle_is_needed_when_partitions_exceed_max_open_writers(spark):
    df = spark.range(0, 1_000_000, numPartitions=2)
    assert not is_clustered(df.withColumn("city", col("id") % 200), ["city"])
