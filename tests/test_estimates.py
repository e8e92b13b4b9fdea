"""Tests that compare sketch-based estimates with exact counts and ranks."""

import numpy as np
import pytest

from staylake import ResultStore
from staylake.plans.estimates.sketches import (
    approx_distinct_guests,
    approx_general_metrics,
    approx_nightly_price_quantiles,
    estimate_guests,
)
from staylake.specs import with_views
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def exact(sql: str, data_dir: str, keys: int) -> dict[tuple, tuple]:
    rows = (
        tuple(row.values()) for row in run_sql(with_views(sql), data_dir).to_pylist()
    )
    return {row[:keys]: row[keys:] for row in rows}


def assert_close(
    estimates: list[tuple], exact_counts: dict[tuple, tuple], keys: int
) -> None:
    assert {row[:keys] for row in estimates} == set(exact_counts)
    for row in estimates:
        assert row[keys:] == pytest.approx(exact_counts[row[:keys]], rel=0.05, abs=2)


def test_approx_general_metrics_are_within_tolerance(spark, data_dir):
    sql = """SELECT city, count(*), count(DISTINCT id), count(DISTINCT host_id), count(DISTINCT neighbourhood_cleansed)
        FROM listings GROUP BY ROLLUP (city)"""
    assert_close(
        collect_sorted_rows(approx_general_metrics(spark, data_dir)),
        exact(sql, data_dir, keys=2),
        keys=2,
    )


def test_distinct_guest_estimates_tolerate_duplicate_saved_sketches(
    spark, data_dir, tmp_path
):
    sql = """SELECT city, year(review_date), count(DISTINCT reviewer_id) FROM reviews
        WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL GROUP BY CUBE (city, year(review_date))"""
    exact_counts = exact(sql, data_dir, keys=2)
    assert_close(
        collect_sorted_rows(approx_distinct_guests(spark, data_dir, str(tmp_path))),
        exact_counts,
        keys=2,
    )

    sketches_df = ResultStore(spark, str(tmp_path)).load("guest_sketches")
    assert_close(
        collect_sorted_rows(estimate_guests(sketches_df.union(sketches_df))),
        exact_counts,
        keys=2,
    )


def test_approx_price_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT city, date_trunc('month', calendar_date)::DATE, list(price ORDER BY price) FROM calendar
        WHERE available AND price > 0 AND calendar_date IS NOT NULL GROUP BY ALL"""
    prices_by_group = exact(sql, data_dir, keys=2)
    quantile_rows = collect_sorted_rows(approx_nightly_price_quantiles(spark, data_dir))

    assert {row[:2] for row in quantile_rows} == set(prices_by_group)
    for city, month, night_count, *quantiles in quantile_rows:
        (prices,) = prices_by_group[city, month]
        min_ranks = np.searchsorted(prices, quantiles, "left") + 1
        max_ranks = np.searchsorted(prices, quantiles, "right")
        target_ranks = np.array([0.1, 0.5, 0.9, 0.99]) * night_count
        tolerance = night_count / 1_000 + 1
        assert night_count == len(prices)
        assert (
            (min_ranks <= max_ranks)
            & (min_ranks <= target_ranks + tolerance)
            & (max_ranks >= target_ranks - tolerance)
        ).all()
