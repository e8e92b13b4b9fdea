"""The command line: one subcommand per job. `python -m staylake --help` lists them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.jobs.analyse import PREVIEW_ROWS, analyse
from staylake.jobs.backfill import backfill
from staylake.jobs.download import download_catalog
from staylake.jobs.full_run import load_and_analyse
from staylake.jobs.inventory import control_totals, profile_extra_columns
from staylake.jobs.load import Delivery, load_catalog
from staylake.jobs.preview import preview_changes
from staylake.jobs.retransform import retransform
from staylake.reports import available_reports
from staylake.session import build_session
from staylake.sources.catalog import read_catalog
from staylake.sources.raw_history import RawHistory
from staylake.sources.results import ResultStore, restore_saved_order
from staylake.sources.schema_inference import infer_schemas
from staylake.sources.warehouse import Warehouse
from staylake.streaming.calendar import CalendarIngest, DailyAvailability
from staylake.streaming.prices import NeighbourhoodPrices, PriceAlerts
from staylake.streaming.reviews import NewReviews, ReviewWindows

_STREAMS = {
    stream.name: stream
    for stream in (
        CalendarIngest,
        DailyAvailability,
        NewReviews,
        ReviewWindows,
        PriceAlerts,
        NeighbourhoodPrices,
    )
}
_MAX_SUMMARY_ROWS = 100
_LOAD_REPORT = "load_report"

_OPTIONS = {
    "--catalog": {
        "required": True,
        "help": "the city catalog: a YAML or JSON file, or a Parquet table",
    },
    "--root": {
        "required": True,
        "help": "the storage root of tables, results and streams",
    },
    "--database": {
        "help": "the database's name in the catalog (default: derived from the root)"
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the day of processing and reporting (default: today)",
    },
    "--landing": {
        "help": "the folder of downloaded files (default: read the catalog's URLs in place)"
    },
    "--download": {
        "action": "store_true",
        "help": "first download the files into the landing folder",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop before writing if any file cannot be read",
    },
    "--reload": {
        "action": "store_true",
        "help": "also load the files that the tables hold already",
    },
}
_TABLE_OPTIONS = ("--root", "--database", "--day")
_LOAD_OPTIONS = (
    "--catalog",
    *_TABLE_OPTIONS,
    "--landing",
    "--download",
    "--strict",
    "--reload",
)


def _publish(args: argparse.Namespace, name: str, summary: DataFrame) -> None:
    """Save a whole summary, and print where it lies and how it begins."""
    store = ResultStore(summary.sparkSession, args.root)
    saved = store.save_sorted(name, summary.orderBy(*summary.columns))
    print(f"{name}: {saved.count()} rows, saved in {store.path(name)}")
    saved.show(_MAX_SUMMARY_ROWS, truncate=False)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.database)


def _prepare_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalog = read_catalog(spark, args.catalog)
    if args.download:
        _publish(args, "download_report", download_catalog(catalog, args.landing))
    return catalog


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the catalog's files into the tables and report the outcome of each."""
    options = {
        "landing_root": args.landing,
        "strict": args.strict,
        "reload": args.reload,
    }
    report = load_catalog(
        _prepare_catalog(spark, args), _get_warehouse(spark, args), args.day, **options
    )
    _publish(args, _LOAD_REPORT, report)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the catalog's files, then run the standard analyses."""
    options = {
        "landing_root": args.landing,
        "strict": args.strict,
        "reload": args.reload,
    }
    warehouse = _get_warehouse(spark, args)
    run = load_and_analyse(
        _prepare_catalog(spark, args), warehouse, args.day, **options
    )
    _publish(args, _LOAD_REPORT, run.delivery.report(warehouse))


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the rows that a load would keep, add and remove, without loading."""
    delivery = Delivery(_prepare_catalog(spark, args), args.landing)
    _publish(
        args, "load_preview", preview_changes(delivery, _get_warehouse(spark, args))
    )


def _schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Infer the column types of the catalog's files, without loading them."""
    delivery = Delivery(_prepare_catalog(spark, args), args.landing)
    _publish(args, "file_schemas", infer_schemas(spark, delivery.readable_by_url()))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw history and store it in the tables."""
    backfill(RawHistory(spark, args.history), _get_warehouse(spark, args), args.day)


def _retransform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the cleaning rules to the stored tables again."""
    retransform(_get_warehouse(spark, args), args.day, afresh=args.afresh)


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show control totals and extra columns of the stored tables."""
    warehouse = _get_warehouse(spark, args)
    _publish(args, "control_totals", control_totals(warehouse))
    _publish(args, "extra_columns", profile_extra_columns(warehouse))


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the standard analyses on the stored tables."""
    market = _get_warehouse(spark, args).current(
        args.cities, args.until and args.until.isoformat()
    )
    analyse(market, ResultStore(spark, args.root), args.day, args.only)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report or model, and store its rows below the root."""
    report = available_reports()[args.name]
    offered = {"root": args.root, "as_of": args.day}
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(report).parameters
    }
    rows = report(spark, args.data or args.root, **taken)
    if "root" not in taken:
        rows = ResultStore(spark, args.root).save(args.name, rows)
    rows.show(PREVIEW_ROWS, truncate=False)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a saved result."""
    restore_saved_order(ResultStore(spark, args.root).load(args.name)).show(
        args.rows, truncate=False
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a folder of arriving raw rows."""
    _STREAMS[args.name](spark, args.root, args.inbox).start(
        args.every, args.max_files
    ).awaitTermination()


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse a command line. The result's `job` takes a session and the result itself."""
    parser = argparse.ArgumentParser(
        prog="staylake", description="Short-term-rental snapshots on Apache Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="register tables in the Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        added.set_defaults(job=job, day=date.today())
        return added

    command(_run, *_LOAD_OPTIONS)
    command(_load, *_LOAD_OPTIONS)
    command(_preview, "--catalog", "--root", "--database", "--landing", "--download")
    command(_schemas, "--catalog", "--root", "--landing", "--download")
    command(_backfill, *_TABLE_OPTIONS).add_argument(
        "--history", required=True, help="a folder of raw tables"
    )
    command(_inventory, "--root", "--database")

    rerun = command(_retransform, *_TABLE_OPTIONS)
    rerun.add_argument(
        "--afresh",
        action="store_true",
        help="do not go on from where a stopped run ended",
    )

    analyses = command(_analyse, *_TABLE_OPTIONS)
    analyses.add_argument(
        "--only", nargs="+", metavar="NAME", help="the analyses to run (default: all)"
    )
    analyses.add_argument(
        "--cities",
        nargs="+",
        metavar="CITY",
        help="the cities to look at (default: all)",
    )
    analyses.add_argument(
        "--until", type=date.fromisoformat, help="ignore snapshots after this date"
    )

    report = command(_report, "--root", "--day")
    report.add_argument(
        "name",
        choices=sorted(available_reports()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    report.add_argument(
        "--data",
        help="a folder of raw tables, or another root, to read (default: the root)",
    )

    show = command(_show, "--root")
    show.add_argument("name", help="the result's name")
    show.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to show"
    )

    stream = command(_stream, "--root")
    stream.add_argument("name", choices=sorted(_STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")

    args = parser.parse_args(argv)
    if getattr(args, "download", False) and not args.landing:
        parser.error("--download needs --landing")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a session of its own."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)
    with build_session(hive=args.hive) as spark:
        args.job(spark, args)
