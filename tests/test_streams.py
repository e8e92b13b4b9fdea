"""Streaming tests for restarts, crash recovery and late-arriving data. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from staylake import CALENDAR, RawHistory
from staylake.sources.tables import PartitionedTable
from staylake.streaming.calendar import CalendarIngest, DailyAvailability
from staylake.streaming.prices import NeighbourhoodPrices, PriceAlerts
from staylake.streaming.replay import replay
from staylake.streaming.reviews import NewReviews, stream_new_reviews
from staylake.streaming.stream import StreamingJob
from tests.comparison import collect_sorted_rows, run_on_typed_views
from tests.made_up import make_listing, make_calendar_row, make_review, write_raw


def ingest_batch(stream: StreamingJob, *rows: dict) -> None:
    """Write the rows to a new inbox file and process it with a fresh instance of the streaming job."""
    inbox = Path(stream.inbox)
    write_raw(inbox / f"{len(list(inbox.glob('*')))}.parquet", stream.dataset, rows)
    type(stream)(stream.spark, stream.root).catch_up()


def ingest_batch_with_crash(stream: StreamingJob, *rows: dict) -> None:
    """Ingest a batch, fail between the table write and the batch commit, then resume the stream."""
    original_overwrite = PartitionedTable.overwrite_partitions

    def overwrite_and_fail(*args, **kwargs):
        original_overwrite(*args, **kwargs)
        raise ConnectionError("cluster lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="cluster lost"
    ):
        patch.setattr(PartitionedTable, "overwrite_partitions", overwrite_and_fail)
        ingest_batch(stream, *rows)
    stream.catch_up()


def test_review_feed_deduplicates_to_one_source_version_per_review(spark, awkward_dir):
    sql = "SELECT id, listing_id, review_date, comments FROM reviews WHERE review_date IS NOT NULL"
    source_pdf = run_on_typed_views(sql, awkward_dir).astype(object)
    review_versions = set(
        source_pdf.where(source_pdf.notna(), None).itertuples(index=False, name=None)
    )

    feed_rows = collect_sorted_rows(stream_new_reviews(spark, awkward_dir))

    assert [row[:3] for row in feed_rows] == sorted(
        {row[:3] for row in review_versions}
    )
    assert set(feed_rows) <= review_versions


def test_reviews_are_emitted_exactly_once_including_late_arrivals(spark):
    conf_before = spark.conf.getAll
    stream = NewReviews(spark)
    ingest_batch(stream, *[make_review(1, comments="first")] * 50)
    ingest_batch(
        stream,
        make_review(1, comments="edited"),
        make_review(2, date="2016-01-01", comments='"late"'),
        make_review(3, date="?"),
    )

    assert collect_sorted_rows(stream.result(), "id", "comments") == [
        (1, "first"),
        (2, "late"),
    ]
    assert spark.conf.getAll == conf_before


def test_daily_availability_is_idempotent_on_batch_retry(spark):
    stream = DailyAvailability(spark)
    ingest_batch(
        stream,
        make_calendar_row(1, "2025-03-02"),
        make_calendar_row(1, "2025-03-03", "f"),
    )
    ingest_batch_with_crash(
        stream,
        make_calendar_row(2, "2025-03-02", "f"),
        make_calendar_row(3, "2025-03-02", None),
    )
    assert collect_sorted_rows(stream.result().drop("city", "snapshot_date")) == [
        (date(2025, 3, 2), 3, 1, 33.33),
        (date(2025, 3, 3), 1, 0, 0.0),
    ]


def test_batch_retry_does_not_drop_or_duplicate_price_alerts(spark):
    def make_snapshot(snapshot_date: str, *prices: str | None) -> list[dict]:
        return [
            make_listing(id, snapshot_date=snapshot_date, price=price)
            for id, price in enumerate(prices, 1)
        ]

    stream = PriceAlerts(spark)
    ingest_batch(stream, *make_snapshot("2025-01-01", "$100.00", "$80.08", "$100.00"))
    ingest_batch_with_crash(
        stream, *make_snapshot("2025-02-01", "$125.01", "$100.10", None)
    )
    ingest_batch(stream, *make_snapshot("2025-03-01", "$125.01", "$100.10", "$74.99"))

    assert collect_sorted_rows(stream.result().drop("city")) == [
        (1, "2025-02-01", "2025-01-01", 100.0, 125.01),
        (3, "2025-03-01", "2025-01-01", 100.0, 74.99),
    ]


def test_neighbourhood_prices_use_latest_snapshot_regardless_of_arrival_order(spark):
    stream = NeighbourhoodPrices(spark)
    ingest_batch(
        stream, make_listing(1, price="$10"), make_listing(2, city="birch", price="$70")
    )
    ingest_batch(
        stream,
        make_listing(3, price="$20.01"),
        make_listing(1, snapshot_date="2025-01-01", price="$999"),
        make_listing(2, city="birch", snapshot_date="2025-04-01", price=None),
    )
    assert collect_sorted_rows(stream.result()) == [
        ("alder", None, "2025-03-01", 2, 15.01, 10.0, 20.01)
    ]


def test_replay_reads_multi_file_history_in_place_and_rejects_rerun(spark, tmp_path):
    for id in range(6):
        write_raw(
            tmp_path / "raw_calendar.parquet" / f"{id}.parquet",
            CALENDAR,
            [make_calendar_row(id, "2025-03-02")] * 2,
        )
    history = RawHistory(spark, str(tmp_path))
    root = tmp_path / "root"

    result_df = replay(CalendarIngest, history, str(root))

    assert collect_sorted_rows(result_df, "listing_id") == [
        (id,) for id in range(6) for _ in range(2)
    ]
    assert len(list(root.glob("streams/calendar/checkpoint/commits/[0-9]*"))) == 3
    assert not list(root.glob("streams/calendar/inbox"))
    with pytest.raises(FileExistsError):
        replay(CalendarIngest, history, str(root))


def test_price_alerts_recompute_split_snapshot_and_quarantine_late_snapshot(spark):
    def make_snapshot(snapshot_date: str, prices: dict[int, int]) -> list[dict]:
        return [
            make_listing(id, snapshot_date=snapshot_date, price=str(price))
            for id, price in prices.items()
        ]

    stream = PriceAlerts(spark)
    ingest_batch(
        stream,
        *make_snapshot("2025-02-01", {1: 100, 2: 100}),
        *make_snapshot("2025-03-01", {1: 200, 2: 100}),
    )
    ingest_batch(
        stream,
        *make_snapshot("2025-03-01", {1: 100, 2: 50}),
        *make_snapshot("2025-01-01", {1: 5}),
    )
    ingest_batch(stream, *make_snapshot("2025-04-01", {1: 100, 2: 50}))

    assert collect_sorted_rows(stream.result().drop("city")) == [
        (2, "2025-03-01", "2025-02-01", 100.0, 50.0)
    ]
    assert collect_sorted_rows(stream.late_prices().drop("city")) == [
        (1, "2025-01-01", 5.0)
    ]
