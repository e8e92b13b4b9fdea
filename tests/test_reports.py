"""Tests for side outputs, parameters and edge cases not covered by the SQL specifications. All data is synthetic."""

from datetime import date, timedelta

import pytest

from staylake import CALENDAR, LISTINGS, RawHistory
from staylake.plans.guests.shared_guests import co_reviewed_listings
from staylake.plans.history.trends import repricing_activity, review_changes_report
from staylake.plans.market.regulation import licence_compliance, review_based_occupancy
from staylake.plans.nights.clipping import clipped_mean_prices
from staylake.plans.nights.demand import booking_curve, peak_nights
from staylake.plans.nights.stays import find_bookable_stays
from staylake.plans.quality.coverage import calendar_gaps
from staylake.plans.quality.drift import label_variant_report, price_drift_report
from staylake.plans.quality.quarantine import validate_and_write_calendar
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    CITY,
    SNAPSHOT,
    make_listing,
    make_calendar_row,
    make_review,
    write_history,
)


def day(offset: int) -> date:
    return date(2025, 3, 1) + timedelta(offset)


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_calendar_validation_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path, most_broadcast
):
    rejected_by_reason = {
        "bad_date": make_calendar_row(2, "soon", "?", price="$0", minimum_nights="x"),
        "bad_flag": make_calendar_row(2, "2025-03-02", " t", price="$0"),
        "bad_price": make_calendar_row(2, "2025-03-02", price="$0"),
        "unknown_listing": make_calendar_row(2, "2025-03-02", price="$5"),
    }
    valid_rows = [make_calendar_row(1, "2025-03-02", "F", price="$1,000")] * 2
    history = RawHistory(
        spark,
        write_history(
            tmp_path, [make_listing(1)] * 2, [*valid_rows, *rejected_by_reason.values()]
        ),
    )

    quarantined_df = validate_and_write_calendar(
        history.raw(CALENDAR), history.raw(LISTINGS), str(tmp_path), most_broadcast
    )

    columns = CALENDAR.raw_schema.names
    assert collect_sorted_rows(quarantined_df, "reason", *columns) == [
        (reason, *map(row.get, columns)) for reason, row in rejected_by_reason.items()
    ]
    accepted_df = spark.read.parquet(
        f"{tmp_path}/screened/calendar/outcome=accepted/city={CITY}/snapshot_date={SNAPSHOT}"
    )
    assert (
        collect_sorted_rows(accepted_df.drop("raw", "reason"))
        == [(1, day(1), False, 1000.0, None, None, None)] * 2
    )


def test_detects_single_day_and_multi_month_gaps(spark, tmp_path):
    nights = [make_calendar_row(1, str(day(offset))) for offset in (0, 2, 3, 3, 200)]
    gaps_df = calendar_gaps(spark, write_history(tmp_path, calendar=nights))
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end", "missing_days") == [
        (day(1), day(1), 1),
        (day(4), day(199), 196),
    ]


def test_bookable_stays_with_custom_length(spark, tmp_path):
    prices = ["$9", "$1", "$2", None, "$1", "$2", "$0.50"]
    nights = [
        make_calendar_row(1, str(day(offset)), price=price)
        for offset, price in enumerate(prices)
    ]
    nights[5]["minimum_nights"] = "3"
    calendar_df = RawHistory(spark, write_history(tmp_path, calendar=nights)).latest(
        CALENDAR
    )
    assert collect_sorted_rows(find_bookable_stays(calendar_df, length=2)) == [
        (CITY, 1, 3, 3.0, day(1))
    ]


def test_clipping_stops_after_ten_iterations(spark, tmp_path):
    prices = [1] * 50 + [100**power for power in range(1, 13)]
    data_dir = write_history(
        tmp_path,
        calendar=[make_calendar_row(1, None, price=str(price)) for price in prices],
    )
    assert collect_sorted_rows(
        clipped_mean_prices(spark, data_dir), "kept_rows", "dropped_rows", "rounds"
    ) == [(52, 10, 10)]


def test_co_reviews_exclude_reviewers_with_more_than_fifty_listings(spark, tmp_path):
    listings_by_guest = {1: range(50), 2: range(51), 3: (0, 1), 4: (2, 50)}
    reviews = [
        make_review(1, listing_id, reviewer_id=guest)
        for guest, listing_ids in listings_by_guest.items()
        for listing_id in listing_ids
    ]
    competitors_df = co_reviewed_listings(
        spark, write_history(tmp_path, reviews=reviews * 2)
    )
    assert collect_sorted_rows(competitors_df) == [(0, 1, 1, 2, 1.0), (1, 1, 0, 2, 1.0)]


def test_price_drift_flags_currency_change_as_broken(spark, tmp_path):
    rates = {"2025-01-01": 1, "2025-02-01": 1.02, "2025-03-01": 5.1}
    nights = [
        make_calendar_row(1, None, snapshot_date=snapshot, price=str(price * rate))
        for snapshot, rate in rates.items()
        for price in range(40, 240)
    ]
    drift_df = price_drift_report(spark, write_history(tmp_path, calendar=nights))
    assert collect_sorted_rows(drift_df, "level_change", "status") == [
        (pytest.approx(1.02), "stable"),
        (pytest.approx(5), "broken"),
    ]


def test_peak_nights_flags_demand_spike_but_not_weekly_seasonality(spark, tmp_path):
    def get_booked_count(offset: int) -> int:
        return 45 if offset == 24 or day(offset).weekday() == 5 else 10

    nights = [
        make_calendar_row(
            id, str(day(offset)), "f" if id < get_booked_count(offset) else "t"
        )
        for offset in range(49)
        for id in range(50)
    ]
    result_df = peak_nights(spark, write_history(tmp_path, calendar=nights))
    assert collect_sorted_rows(result_df.filter("is_peak"), "calendar_date") == [
        (day(24),)
    ]


def test_price_drift_ignores_listing_churn_in_small_city(spark, tmp_path):
    prices = {
        "2025-01-01": {1: 50, 2: 60, 3: 70},
        "2025-02-01": {1: 50, 2: 60, 4: 900, 5: 800},
        "2025-03-01": {6: 5},
    }
    nights = [
        make_calendar_row(
            id, str(day(offset)), snapshot_date=snapshot, price=str(price)
        )
        for snapshot, price_by_listing in prices.items()
        for id, price in price_by_listing.items()
        for offset in range(30)
    ]
    drift_df = price_drift_report(spark, write_history(tmp_path, calendar=nights))
    assert collect_sorted_rows(
        drift_df, "matched_listings", "level_change", "status"
    ) == [(0, None, "unmatched"), (2, 1, "stable")]


def test_exempt_licence_status_requires_exemption_keyword(spark, tmp_path):
    licences = [
        "A-1",
        "a-1 ",
        "B-2",
        "Exempt",
        "exempt ",
        "Pending",
        "ask me",
        " ",
        None,
    ]
    rows = [
        make_listing(id, host_id=id, license=text, minimum_nights=str(id * 4))
        for id, text in enumerate(licences)
    ]
    (counts,) = (
        licence_compliance(spark, write_history(tmp_path, rows))
        .drop("city", "snapshot_date")
        .collect()
    )
    assert counts.asDict() == {
        "listings": 9,
        "licensed": 3,
        "exempt": 2,
        "pending": 1,
        "other_text": 1,
        "unlicensed": 2,
        "unlicensed_short_stays": 1,
        "shared_permits": 2,
    }


def test_occupancy_is_null_not_zero_when_reviews_file_is_missing(spark, tmp_path):
    listings = [
        make_listing(1, price="$10"),
        make_listing(2, price="$10"),
        make_listing(3, city="birch", price="$10"),
    ]
    reviews = [
        make_review(id, date="2024-02-10", snapshot_date="2025-02-01")
        for id in range(16)
    ]
    assert collect_sorted_rows(
        review_based_occupancy(
            spark, write_history(tmp_path, listings, reviews=reviews)
        )
    ) == [
        (CITY, 1, "2025-02-01", 16, 96, 960.0, True),
        (CITY, 2, "2025-02-01", 0, 0, 0.0, False),
        ("birch", 3, None, None, None, None, None),
    ]


def test_reappearing_review_is_not_counted_as_backdated(spark, tmp_path):
    ids_by_snapshot = {
        "2025-01-10": (1, 2),
        "2025-02-01": (1,),
        "2025-03-01": (1, 2, 3),
    }
    reviews = [
        make_review(id, snapshot_date=snapshot)
        for snapshot, ids in ids_by_snapshot.items()
        for id in ids
    ]
    changes_df = review_changes_report(
        spark,
        write_history(tmp_path, reviews=[*reviews, make_review(4, date="2025-02-20")]),
    )
    assert collect_sorted_rows(
        changes_df, "reviews", "appeared", "backdated", "returned", "vanished"
    ) == [
        (1, 0, 0, 0, 1),
        (4, 2, 1, 1, 0),
    ]


def test_booking_curve_counts_weeks_from_snapshot_date(spark, tmp_path):
    nights = [
        make_calendar_row(1, str(day(-1)), "f"),
        make_calendar_row(1, str(day(0)), "f", price="$500"),
        make_calendar_row(1, str(day(6)), price="$80", adjusted_price="$70"),
        make_calendar_row(1, str(day(7)), price="$60", adjusted_price="$60"),
        make_calendar_row(1, str(day(8)), None),
    ]
    curve_df = booking_curve(spark, write_history(tmp_path, calendar=nights))
    assert collect_sorted_rows(curve_df) == [
        (CITY, 0, 2, 0.5, 80.0, 1),
        (CITY, 1, 1, 0.0, 60.0, 0),
    ]


def test_repricing_compares_only_nights_available_in_both_snapshots(spark, tmp_path):
    night_values = [
        (1, "t", "$400"),
        (1, "t", "$50"),
        (2, "t", "$100"),
        (3, "f", "$999"),
    ]
    nights = [
        make_calendar_row(id, str(day(offset)), available, price=price)
        for offset, (id, available, price) in enumerate(night_values)
    ]
    previous_nights = [
        {**row, "snapshot_date": "2025-02-01", "available": "t", "price": "$100"}
        for row in nights
    ]
    activity_df = repricing_activity(
        spark, write_history(tmp_path, calendar=nights + previous_nights)
    )
    assert collect_sorted_rows(activity_df) == [
        (CITY, SNAPSHOT, 2, 1, 3, 1, 1, pytest.approx(2 ** (1 / 3)))
    ]


def test_label_variants_map_to_most_frequent_spelling(spark, tmp_path):
    rows = [
        make_listing(id, room_type=label)
        for id, label in enumerate(["loft", "loft", "Loft", "loft ", "Hut", None])
    ]
    assert collect_sorted_rows(
        label_variant_report(spark, write_history(tmp_path, rows))
    ) == [
        ("room_type", "Loft", 1, "loft", 2),
        ("room_type", "loft ", 1, "loft", 2),
    ]
