"""Tests for the download and load jobs, using synthetic cities and valid or corrupt files."""

import io
from datetime import date
from functools import partial
from pathlib import Path
from urllib.error import HTTPError

import pytest

from staylake import CALENDAR, LISTINGS, REVIEWS, Warehouse
from staylake.jobs import load
from staylake.jobs.download import download_catalog
from staylake.jobs.inventory import profile_extra_columns
from staylake.jobs.load import Delivery, UnreadableFilesError, load_catalog
from staylake.jobs.preview import preview_changes
from staylake.jobs.retransform import retransform
from staylake.operators.small_tables import create_local_table
from staylake.sources import csv_files
from staylake.sources.catalog import CATALOG_SCHEMA, catalog_from_mapping, read_catalog
from staylake.sources.file_tasks import download_file
from staylake.sources.tables import PartitionedTable
from tests.comparison import collect_sorted_rows
from tests.made_up import write_gzip

DAY = date(2025, 5, 1)
MARCH = "2025-03-01"
APRIL = "2025-04-01"


def publish_calendar(
    site_dir: Path, city: str, snapshot: str, csv_text: str, **gzip_options
) -> dict:
    """Write a gzipped calendar file under `site_dir` and return its catalog entry."""
    write_gzip(
        site_dir / city / snapshot / "data" / "calendar.csv.gz",
        csv_text,
        **gzip_options,
    )
    return {
        "name": city,
        "snapshot": snapshot,
        "base_url": f"{site_dir / city}/",
        "files": ["calendar.csv.gz"],
    }


def load_calendars(warehouse: Warehouse, *entries: dict, **options) -> None:
    catalog = catalog_from_mapping(warehouse.spark, {"cities": entries})
    Delivery(catalog, datasets=[CALENDAR]).load(warehouse, DAY, **options)


def stored_ids(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.history(CALENDAR), "city", "snapshot_date", "listing_id"
    )


def data_files(root: Path) -> set[Path]:
    return set(root.rglob("*.parquet"))


def test_load_reports_every_file_and_stores_only_loaded_files(spark, tmp_path):
    site_dir = tmp_path / "site" / MARCH / "data"
    mirror_dir = tmp_path / "mirror" / MARCH / "data"
    write_gzip(
        site_dir / "reviews_of_listings.csv.gz",
        'id,price,name\n1,"$1,200.00","A ""big""\nloft"\n',
    )
    write_gzip(site_dir / "calendar.csv.gz", "listing_id\n1\n1\n")
    write_gzip(site_dir / "reviews.csv.gz", "id\n1\n", broken_off=True)
    write_gzip(site_dir / "Reviews.csv.gz", "id\n1\n2\n3\n")
    write_gzip(
        mirror_dir / "calendar.csv.gz", "date,available,listing_id\n2025-03-02,T,9\n"
    )
    files = [
        "reviews_of_listings.csv.gz",
        "calendar.csv.gz",
        "reviews.csv.gz",
        "Reviews.csv.gz",
        "",
    ]
    entries = [
        (1, MARCH, "alder", f"{tmp_path}/site//", files),
        (
            2,
            MARCH,
            "alder",
            f"{tmp_path}/mirror",
            ["calendar.csv.gz", "listings.csv.gz"],
        ),
        (3, None, "birch", f"{tmp_path}/site", ["calendar.csv.gz"]),
        (4, MARCH, "cedar", f"{tmp_path}/site", None),
    ]
    warehouse = Warehouse(spark)

    report_df = load_catalog(
        create_local_table(spark, entries, CATALOG_SCHEMA), warehouse, DAY
    )

    assert collect_sorted_rows(
        report_df, "entry_id", "file_no", "dataset", "status", "row_count"
    ) == [
        (1, 1, "listings", "loaded", 1),
        (1, 2, "calendar", "replaced", 2),
        (1, 3, "reviews", "failed", None),
        (1, 4, None, "ignored", 3),
        (1, 5, None, "invalid", None),
        (2, 1, "calendar", "loaded", 1),
        (2, 2, "listings", "failed", None),
        (3, 1, "calendar", "invalid", None),
    ]
    listings = collect_sorted_rows(
        warehouse.history(LISTINGS), "id", "price", "name", "beds", "processed_date"
    )
    assert listings == [(1, 1200.0, "A big loft", None, "2025-05-01")]
    assert collect_sorted_rows(warehouse.history(CALENDAR)) == [
        (9, date(2025, 3, 2), True, None, None, None, None, "alder", MARCH)
    ]
    assert warehouse.history(REVIEWS).columns == REVIEWS.table_columns
    assert warehouse.history(REVIEWS).isEmpty()


def test_load_overwrites_only_partitions_with_readable_files(spark, tmp_path):
    warehouse = Warehouse(spark)
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    cities = ("damaged", "emptied", "redelivered", "untouched")
    load_calendars(
        warehouse,
        *(publish_calendar(old_dir, city, MARCH, "listing_id\n1\n") for city in cities),
    )

    load_calendars(
        warehouse,
        publish_calendar(new_dir, "damaged", MARCH, "listing_id\n2\n", broken_off=True),
        publish_calendar(new_dir, "emptied", MARCH, "listing_id\n"),
        publish_calendar(new_dir, "redelivered", MARCH, "listing_id\n2\n"),
        publish_calendar(new_dir, "untouched", APRIL, "listing_id\n2\n"),
    )

    assert stored_ids(warehouse) == [
        ("damaged", MARCH, 1),
        ("redelivered", MARCH, 2),
        ("untouched", MARCH, 1),
        ("untouched", APRIL, 2),
    ]
    assert ("emptied", MARCH) not in collect_sorted_rows(warehouse.snapshots(CALENDAR))


def test_reopened_warehouse_keeps_empty_tables_and_skips_empty_snapshots(
    spark, tmp_path
):
    warehouse = Warehouse(spark)
    entries = [
        publish_calendar(tmp_path, "alder", MARCH, "listing_id\n1\n"),
        publish_calendar(tmp_path, "alder", APRIL, "listing_id\n"),
    ]
    Delivery(catalog_from_mapping(spark, {"cities": entries})).load(warehouse, DAY)

    reopened = Warehouse(spark, warehouse.root, database="later_session")

    assert collect_sorted_rows(
        reopened.latest(CALENDAR), "snapshot_date", "listing_id"
    ) == [(MARCH, 1)]
    assert reopened.history(REVIEWS).columns == REVIEWS.table_columns


def test_preview_counts_changes_without_writing(spark, tmp_path):
    warehouse = Warehouse(spark)
    load_calendars(
        warehouse,
        publish_calendar(
            tmp_path / "old", "alder", MARCH, "listing_id,price\n1,$5\n1,$5\n2,$5\n"
        ),
    )
    entries = [
        publish_calendar(tmp_path, city, MARCH, "price,listing_id\n$5.00,1\n,2\n")
        for city in ("alder", "birch")
    ]
    delivery = Delivery(catalog_from_mapping(spark, {"cities": entries}))

    assert collect_sorted_rows(preview_changes(delivery, warehouse)) == [
        ("calendar", "alder", MARCH, 1, 1, 2),
        ("calendar", "birch", MARCH, 0, 2, 0),
    ]
    assert len(stored_ids(warehouse)) == 3


def test_restart_loads_only_uncommitted_files(spark, tmp_path, monkeypatch):
    root = tmp_path / "root"
    cities = ("alder", "birch & co=1", "cedar")
    entries = [
        publish_calendar(tmp_path, city, MARCH, "listing_id\n1\n") for city in cities
    ]
    original_overwrite = PartitionedTable.overwrite_partitions

    def fail_on_third_file(table, df, **options):
        if len(data_files(root)) == 2:
            raise ConnectionError("cluster lost")
        original_overwrite(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_on_third_file)
        load_calendars(Warehouse(spark, str(root)), *entries, bytes_per_commit=1)
    committed_files = data_files(root)

    restarted = Warehouse(spark, str(root), database="after_restart")
    load_calendars(restarted, *entries)

    assert stored_ids(restarted) == [(city, MARCH, 1) for city in cities]
    assert len(committed_files) == 2 and committed_files < data_files(root)


def test_file_is_reloaded_only_when_changed_or_forced(spark, tmp_path):
    root = tmp_path / "root"
    warehouse = Warehouse(spark, str(root))
    entry = publish_calendar(tmp_path, "alder", MARCH, "listing_id\n1\n")
    load_calendars(warehouse, entry)
    initial_files = data_files(root)

    load_calendars(
        warehouse,
        publish_calendar(
            tmp_path / "downloaded_again", "alder", MARCH, "listing_id\n1\n"
        ),
    )
    assert data_files(root) == initial_files
    load_calendars(warehouse, entry, reload=True)
    assert data_files(root).isdisjoint(initial_files)
    load_calendars(
        warehouse, publish_calendar(tmp_path, "alder", MARCH, "listing_id\n2\n")
    )
    assert stored_ids(warehouse) == [("alder", MARCH, 2)]


def test_schema_evolution_adds_new_columns(spark, tmp_path):
    warehouse = Warehouse(spark)
    base_entry = publish_calendar(tmp_path, "alder", MARCH, "listing_id\n1\n")
    Delivery(catalog_from_mapping(spark, {"cities": [base_entry]})).load(warehouse, DAY)

    load_calendars(
        warehouse,
        publish_calendar(
            tmp_path, "birch", MARCH, "offer,listing_id,city\n007,2,x\n007,3,y\n,4,\n"
        ),
    )

    offers = collect_sorted_rows(warehouse.history(CALENDAR), "listing_id", "offer")
    assert offers == [(1, None), (2, "007"), (3, "007"), (4, None)]
    assert collect_sorted_rows(
        profile_extra_columns(warehouse).drop("dataset", "snapshot_date")
    ) == [
        ("city_", "alder", 1, 0, 0),
        ("city_", "birch", 3, 2, 2),
        ("offer", "alder", 1, 0, 0),
        ("offer", "birch", 3, 2, 1),
    ]


def test_strict_load_writes_nothing_if_any_file_is_corrupt(spark, tmp_path):
    warehouse = Warehouse(spark)
    valid_entry = publish_calendar(tmp_path, "alder", MARCH, "listing_id\n1\n")
    corrupt_entry = publish_calendar(
        tmp_path, "birch", MARCH, "listing_id\n1\n", broken_off=True
    )
    with pytest.raises(UnreadableFilesError, match="entry 2"):
        load_calendars(warehouse, valid_entry, corrupt_entry, strict=True)
    assert not warehouse.table("calendar").exists()


def test_downloads_are_atomic(spark, tmp_path):
    entry = publish_calendar(tmp_path, "alder", MARCH, "listing_id\n1\n")
    landing_dir = tmp_path / "landing"
    entry.update(
        base_url=(tmp_path / "alder").as_uri(),
        files=["calendar.csv.gz", "missing_calendar.csv.gz"],
    )
    catalog = catalog_from_mapping(spark, {"cities": [entry]})

    downloads = collect_sorted_rows(download_catalog(catalog, str(landing_dir)))

    assert [error is None for _, error in downloads] == [True, False]
    assert len(list(landing_dir.iterdir())) == 1
    assert collect_sorted_rows(
        Delivery(catalog, str(landing_dir)).outcomes, "file_no", "status"
    ) == [(1, "loaded"), (2, "failed")]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "cities.yaml",
            "snapshot: 2025-03-01\ncities:\n  - {name: alder, base_url: /site, files: [a.csv.gz]}\n",
        ),
        (
            "cities.json",
            '{"cities": [{"name": "alder", "snapshot": "2025-03-01", "base_url": "/site", "files": ["a.csv.gz"]}]}',
        ),
    ],
)
def test_reads_yaml_and_json_catalogs(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert collect_sorted_rows(read_catalog(spark, str(tmp_path / name))) == [
        (1, MARCH, "alder", "/site", ["a.csv.gz"])
    ]


def test_example_catalog_parses_and_requires_download(spark):
    catalog = read_catalog(
        spark, str(Path(__file__).parents[1] / "examples" / "cities.yaml")
    )
    assert collect_sorted_rows(catalog, "entry_id", "snapshot") == [
        (1, "2025-04-15"),
        (2, "2025-04-18"),
    ]
    with pytest.raises(ValueError, match="Download them"):
        Delivery(catalog).load(Warehouse(spark), DAY)


def test_catalog_requires_snapshot_date(spark):
    with pytest.raises(ValueError, match="no snapshot date"):
        catalog_from_mapping(spark, {"cities": [{"name": "alder"}]})


def test_preview_detects_changes_in_extra_columns(spark, tmp_path):
    warehouse = Warehouse(spark)
    load_calendars(
        warehouse,
        publish_calendar(
            tmp_path / "old",
            "alder",
            MARCH,
            "listing_id,offer,note\n1,a,\n2,a,\n3,a,x\n",
        ),
    )
    entry = publish_calendar(
        tmp_path, "alder", MARCH, "offer,listing_id,badge\na,1,\nb,2,\na,3,\n"
    )
    delivery = Delivery(catalog_from_mapping(spark, {"cities": [entry]}))
    assert collect_sorted_rows(preview_changes(delivery, warehouse)) == [
        ("calendar", "alder", MARCH, 1, 2, 2)
    ]


def shuffled_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_preview_does_not_shuffle_new_partition_rows(spark, tmp_path):
    warehouse, city = Warehouse(spark), "birch & co=1"
    load_calendars(
        warehouse, publish_calendar(tmp_path / "old", city, MARCH, "listing_id\n1\n2\n")
    )
    entries = [
        publish_calendar(tmp_path, city, MARCH, "listing_id\n2\n3\n"),
        publish_calendar(
            tmp_path,
            city,
            APRIL,
            "listing_id\n" + "".join(f"{listing_id}\n" for listing_id in range(50_000)),
        ),
    ]
    delivery = Delivery(catalog_from_mapping(spark, {"cities": entries}))
    bytes_before = shuffled_bytes(spark)

    assert collect_sorted_rows(preview_changes(delivery, warehouse)) == [
        ("calendar", city, MARCH, 1, 1, 1),
        ("calendar", city, APRIL, 0, 50_000, 0),
    ]
    assert 0 < shuffled_bytes(spark) - bytes_before < 50_000


def test_file_splits_are_deleted_once_no_commit_needs_them(
    spark, tmp_path, monkeypatch
):
    def commit_spy(*args):
        split_file_counts.append(len(list(scratch_dir.iterdir())))
        original_commit(*args)

    scratch_dir = tmp_path / "scratch"
    split_file_counts = []
    original_commit = load._commit
    scratch_dir.mkdir()
    monkeypatch.setattr(csv_files, "scratch_folder", lambda _: str(scratch_dir))
    monkeypatch.setattr(
        load, "readable_files", partial(csv_files.readable_files, bytes_per_task=500)
    )
    monkeypatch.setattr(load, "_commit", commit_spy)
    csv_text = "listing_id\n" + "".join(f"{listing_id}\n" for listing_id in range(2000))
    alder, birch = (
        publish_calendar(tmp_path, city, MARCH, csv_text) for city in ("alder", "birch")
    )
    # Cedar shares its file with birch. Alder's entry is duplicated, so the report re-reads its file.
    delivery = Delivery(
        catalog_from_mapping(
            spark, {"cities": [alder, alder, birch, {**birch, "name": "cedar"}]}
        )
    )
    warehouse = Warehouse(spark)

    delivery.load(warehouse, DAY, bytes_per_commit=1)

    assert (
        max(split_file_counts) == 2
        and min(split_file_counts) < 2
        and not list(scratch_dir.iterdir())
    )
    assert collect_sorted_rows(delivery.report(warehouse), "status", "row_count") == [
        ("loaded", 2000)
    ] * 3 + [("replaced", 2000)]


def test_loaded_files_are_not_decompressed_on_later_date_or_after_retransform(
    spark, tmp_path, monkeypatch
):
    write_gzip(tmp_path / "site" / MARCH / "data" / "listings.csv.gz", "id\n1\n")
    catalog = create_local_table(
        spark,
        [(1, MARCH, "alder", f"{tmp_path}/site", ["listings.csv.gz"])],
        CATALOG_SCHEMA,
    )
    warehouse = Warehouse(spark, str(tmp_path / "root"))
    Delivery(catalog).load(warehouse, DAY)
    retransform(warehouse, DAY, [LISTINGS])
    files_before = data_files(tmp_path / "root")

    monkeypatch.setattr(
        csv_files,
        "for_each_file",
        lambda *_: pytest.fail("A finished file was unpacked."),
    )
    report_df = load_catalog(catalog, warehouse, date(2025, 5, 2))

    assert collect_sorted_rows(report_df, "status", "row_count") == [("loaded", 1)]
    assert data_files(tmp_path / "root") == files_before


@pytest.mark.parametrize(
    ("answer", "error"),
    [
        (
            HTTPError("https://site.example", 404, "Not Found", {}, None),
            "HTTP Error 404: Not Found",
        ),
        (TimeoutError(), "TimeoutError"),
        (b"new", "The response broke off."),
        (b"new body", None),
    ],
)
def test_only_complete_response_overwrites_existing_download(
    tmp_path, monkeypatch, answer, error
):
    def fake_urlopen(url, timeout):
        if isinstance(answer, Exception):
            raise answer
        response = io.BytesIO(answer)
        response.headers = {"Content-Length": "8"}
        return response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    target_path = tmp_path / "file"
    target_path.write_bytes(b"old")

    assert (
        download_file("https://site.example", target_path.as_uri(), 1)["error"] == error
    )
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [
        b"old" if error else answer
    ]
