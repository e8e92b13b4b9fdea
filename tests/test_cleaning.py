"""Tests for row cleaning during the initial load and reprocessing. All texts and URLs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from staylake import CALENDAR, LISTINGS, REVIEWS, RawHistory, Warehouse
from staylake.datasets import DATASETS
from staylake.jobs.backfill import backfill
from staylake.jobs.inventory import control_totals
from staylake.jobs.retransform import retransform
from staylake.operators.cleaning import apply_types, clean, reapply_cleaning
from staylake.operators.small_tables import create_local_table
from staylake.specs import with_views
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)


def test_clean_skips_missing_columns_and_passes_through_unknown_columns(spark):
    raw_df = create_local_table(
        spark, [("$5", '"x"\n', "3.7")], "price string, motto string, beds string"
    )
    assert clean(raw_df, LISTINGS).first().asDict() == {
        "price": 5.0,
        "motto": '"x"\n',
        "beds": 3,
    }
    assert clean(raw_df.select("motto"), CALENDAR).first().asDict() == {
        "motto": '"x"\n'
    }


def test_inferred_types_are_widened_without_floating_point_error(spark):
    inferred_df = create_local_table(
        spark,
        [(7, 4.87, float("nan"))],
        "id int, review_scores_rating float, price double",
    )
    typed_df = apply_types(inferred_df, LISTINGS)
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
    ]
    assert collect_sorted_rows(typed_df) == [(7, 4.87, None)]


def test_reapply_cleaning_only_replaces_line_breaks_in_comments(spark):
    stored_df = create_local_table(
        spark, [('see\r\n"www.a.example"',)], "comments string"
    )
    assert collect_sorted_rows(reapply_cleaning(stored_df, REVIEWS)) == [
        ('see  "www.a.example"',)
    ]


def test_retransform_preserves_values_and_updates_processed_date(spark, awkward_dir):
    warehouse = Warehouse(spark)
    backfill(RawHistory(spark, awkward_dir), warehouse, APRIL)
    before = {
        dataset: warehouse.history(dataset).drop("processed_date").toArrow()
        for dataset in DATASETS
    }

    retransform(warehouse, MAY)

    for dataset in DATASETS:
        assert warehouse.history(dataset).columns == dataset.table_columns
        assert_same_rows(
            warehouse.history(dataset).drop("processed_date"), before[dataset]
        )
    expected_sql = "SELECT *, CASE WHEN dataset = 'listings' THEN '2025-05-01' END AS processed_date FROM control_totals"
    assert_same_rows(
        control_totals(warehouse), run_sql(with_views(expected_sql), awkward_dir)
    )


def test_retransform_applies_types_to_table_stored_as_strings(spark, awkward_dir):
    history = RawHistory(spark, awkward_dir)
    warehouse = Warehouse(spark)
    warehouse.table("calendar").overwrite_partitions(history.raw(CALENDAR))

    retransform(warehouse, MAY, [CALENDAR])

    assert_same_rows(warehouse.history(CALENDAR), history.history(CALENDAR).toArrow())


@pytest.mark.parametrize("new_type", ["string", "bigint"])
def test_failed_rewrite_preserves_existing_rows(spark, new_type):
    rows = [("1", "alder", "2025-01-01"), ("2", "birch", "2025-01-01")]
    table = Warehouse(spark).table("things")
    table.overwrite_partitions(
        create_local_table(spark, rows, "id string, city string, snapshot_date string")
    )
    failing_expr = (
        when(col("id") == "2", raise_error("disk full"))
        .otherwise(col("id"))
        .cast(new_type)
    )

    with pytest.raises(Exception, match="disk full"):
        table.rewrite(table.read().withColumn("id", failing_expr))

    assert collect_sorted_rows(table.read()) == rows
