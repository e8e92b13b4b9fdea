"""Check that each query with an SQL specification matches the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

import staylake
from staylake import jobs, models, plans, streaming
from staylake.reports import discover_queries
from staylake.specs import get_specification_sql
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import make_dirty_history, write_history

QUERIES = discover_queries(jobs, models, plans, streaming)
QUERIES_WITH_SPECS = sorted(
    name for name, query in QUERIES.items() if get_specification_sql(query)
)
STANDARD_ANALYSES = sorted(discover_queries(plans.analyses))
# Reports that track individual listings or reviews by ID, one per tracking approach.
ID_TRACKING_QUERIES = [
    "booked_stretches",
    "like_for_like_price_index",
    "listing_churn",
    "listing_price_rank",
    "mix_adjusted_seasonality",
    "review_count_reconciliation",
    "review_volume_trend",
    "upsert_current_listings",
    "weekday_price_profile",
]
# One representative query per category.
EMPTY_INPUT_QUERIES = [
    "booking_curve",
    "general_metrics",
    "licence_compliance",
    "nearest_comparables",
    "quarantine_calendar_rows",
    "review_changes_report",
    "review_volume_trend",
    "stream_price_alerts",
    "transform_reviews",
]


def test_every_sql_file_belongs_to_a_query():
    assert (
        sorted(path.stem for path in Path(staylake.__file__).parent.rglob("*.sql"))
        == QUERIES_WITH_SPECS
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_dirty_data(spark, awkward_dir, name):
    expected = run_sql(get_specification_sql(QUERIES[name]), awkward_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ID_TRACKING_QUERIES)
def test_null_ids_are_not_grouped_as_one_listing(spark, tmp_path, name):
    tables = make_dirty_history(seed=4, listings_per_city=6)
    null_id_tables = {
        dataset: rows + [{**row, "id": None, "listing_id": None} for row in rows]
        for dataset, rows in tables.items()
    }
    expected = run_sql(
        get_specification_sql(QUERIES[name]),
        write_history(tmp_path / "sound", **tables),
    )
    assert_same_rows(
        QUERIES[name](spark, write_history(tmp_path / "garbled", **null_id_tables)),
        expected,
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_medium_and_empty_inputs(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(get_specification_sql(QUERIES[name]), data_dir),
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_extreme_values(spark, extreme_dir, name):
    result_df = QUERIES[name](spark, extreme_dir)
    assert result_df.toArrow().column_names == result_df.columns
