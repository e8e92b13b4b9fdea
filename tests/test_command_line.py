"""End-to-end tests that run jobs through the CLI. The source data is synthetic."""

import json
from datetime import date

import pytest

from staylake import RawHistory, ResultStore
from staylake.cli import parse_arguments
from staylake.jobs.analyse import analyse
from staylake.jobs.load import UnreadableFilesError
from staylake.plans.analyses import hosts
from staylake.sources.results import restore_saved_order
from tests.comparison import collect_sorted_rows
from tests.made_up import make_listing, write_gzip, write_history

# Expected sort order of each saved analysis, as (sort column, descending).
SAVED_ORDER = {
    "price_by_room_type_neighbourhood": ("avg_price", True),
    "daily_availability": ("calendar_date", False),
    "top_listings_by_reviews": ("number_of_reviews", True),
    "superhost_impact": ("total_listings", True),
    "occupancy_rate_estimation": ("occupancy_rate", True),
    "most_reviewed_hosts": ("total_reviews", True),
    "price_distribution_by_property_type": ("listing_count", True),
    "listings_without_recent_reviews": ("last_review_date", False),
    "new_listings_trend": ("first_review_month", False),
    "general_metrics": ("total_listings", False),
    "top_neighborhoods_by_price": ("avg_price", True),
    "veteran_hosts_analysis": ("first_listing_date", False),
    "price_seasonality_analysis": ("city", False),
}


@pytest.fixture
def staylake(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_cli(*argv) -> str:
        args = parse_arguments(list(map(str, argv)))
        args.job(spark, args)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def catalog(tmp_path):
    files = {
        "listings.csv.gz": "id,room_type,neighbourhood_cleansed,last_review\n1,Loft,Docks,2024-04-30\n",
        "calendar.csv.gz": "listing_id,date,available,price\n1,2025-03-02,t,$10\n1,2025-03-04,f,$20.01\n",
    }
    for name, text in files.items():
        write_gzip(tmp_path / "site" / "2025-03-01" / "data" / name, text)
    city = {
        "name": "alder",
        "base_url": (tmp_path / "site").as_uri(),
        "files": [*files, "reviews.csv.gz"],
    }
    path = tmp_path / "cities.json"
    path.write_text(json.dumps({"snapshot": "2025-03-01", "cities": [city]}))
    return path


def test_pipeline_runs_end_to_end(spark, staylake, catalog, tmp_path):
    root_args = ("--root", tmp_path / "root")
    source_args = ("--catalog", catalog, "--landing", tmp_path / "landing")
    store = ResultStore(spark, str(tmp_path / "root"))

    stdout = staylake(
        "run", *source_args, *root_args, "--download", "--day", "2025-05-01"
    )

    assert (
        "loaded" in stdout
        and "failed" in stdout
        and all(name in stdout for name in SAVED_ORDER)
    )
    assert collect_sorted_rows(store.load("load_report"), "status") == [
        ("failed",),
        ("loaded",),
        ("loaded",),
    ]
    assert collect_sorted_rows(store.load("price_by_room_type_neighbourhood")) == [
        ("Loft", "Docks", 15.01, 1)
    ]
    assert "2024-04-30" in staylake(
        "show", "listings_without_recent_reviews", *root_args
    )
    staylake(
        "analyse",
        *root_args,
        "--only",
        "listings_without_recent_reviews",
        "--day",
        "2025-04-30",
    )
    assert store.load("listings_without_recent_reviews").isEmpty()

    assert "2025-03-03" in staylake("report", "calendar_gaps", *root_args)
    assert store.load("calendar_gaps").count() == 1
    staylake("retransform", *root_args, "--day", "2025-06-07")
    assert "2025-06-07" in staylake("inventory", *root_args)
    assert "inferred_type" in staylake("schemas", *source_args, *root_args)
    assert "kept_rows" in staylake("preview", *source_args, *root_args)


def test_no_analysis_runs_after_failed_load(staylake, catalog, tmp_path):
    with pytest.raises(UnreadableFilesError):
        staylake("run", "--catalog", catalog, "--root", tmp_path / "root", "--strict")
    assert not (tmp_path / "root" / "results").exists()


def test_analyse_saves_sorted_results_after_backfill(
    spark, staylake, awkward_dir, tmp_path
):
    staylake("backfill", "--history", awkward_dir, "--root", tmp_path)
    staylake("analyse", "--root", tmp_path, "--day", "2025-05-01")

    assert {directory.name for directory in (tmp_path / "results").iterdir()} == set(
        SAVED_ORDER
    )
    for name, (column, descending) in SAVED_ORDER.items():
        saved_rows = restore_saved_order(
            ResultStore(spark, str(tmp_path)).load(name)
        ).collect()
        values = [row[column] for row in saved_rows if row[column] is not None]
        assert values and values == sorted(values, reverse=descending), name


def test_analyse_fails_fast_on_first_error(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        hosts, "compare_superhosts", lambda listings: listings.select("no_such_column")
    )
    market = RawHistory(spark, sample_dir).current()
    store = ResultStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown analyses"):
        analyse(market, store, date(2025, 5, 1), ["general_metrics", "misspelt"])
    with pytest.raises(Exception, match="no_such_column"):
        analyse(
            market,
            store,
            date(2025, 5, 1),
            ["new_listings_trend", "superhost_impact", "general_metrics"],
        )
    assert [directory.name for directory in (tmp_path / "results").iterdir()] == [
        "new_listings_trend"
    ]


def test_stream_processes_available_files_and_terminates(staylake, tmp_path):
    inbox = write_history(tmp_path / "inbox", [make_listing(1, price="$12.34")])
    staylake("stream", "neighbourhood_prices", "--inbox", inbox, "--root", tmp_path)
    assert "12.34" in staylake("show", "live_neighbourhood_prices", "--root", tmp_path)


def test_download_requires_landing_directory(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["load", "--catalog", "cities.yaml", "--root", "/lake", "--download"]
        )
    assert "--download needs --landing" in capsys.readouterr().err


def test_summary_exceeding_display_limit_is_saved_in_full(
    spark, staylake, catalog, tmp_path
):
    header = ",".join(f"column_{index}" for index in range(150))
    write_gzip(
        tmp_path / "site" / "2025-03-01" / "data" / "reviews.csv.gz", f"{header}\n1\n"
    )
    assert "158 rows" in staylake("schemas", "--catalog", catalog, "--root", tmp_path)
    assert ResultStore(spark, str(tmp_path)).load("file_schemas").count() == 158
