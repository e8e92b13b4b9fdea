"""Synthetic rows and files for the tests. All names, texts, URLs and permit numbers are fictitious."""

import csv
import gzip
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS, Dataset, ColumnKind

CITY, SNAPSHOT = "alder", "2025-03-01"


def make_listing(id: int, **values) -> dict:
    """Build a raw listing row. Unspecified columns are null."""
    return {"id": id, "city": CITY, "snapshot_date": SNAPSHOT, **values}


def make_calendar_row(
    listing_id: int, date: str | None, available: str | None = "t", **values
) -> dict:
    """Build a raw calendar row."""
    return make_listing(
        0, listing_id=listing_id, date=date, available=available, **values
    )


def make_review(
    id: int, listing_id: int = 1, date: str | None = "2025-01-06", **values
) -> dict:
    """Build a raw review row."""
    return make_listing(id, listing_id=listing_id, date=date, **values)


def write_raw(path: Path, dataset: Dataset, rows: Iterable[Mapping]) -> None:
    """Write raw rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(dataset.raw_schema)), path
    )


def write_history(
    directory: Path,
    listings: Iterable = (),
    calendar: Iterable = (),
    reviews: Iterable = (),
) -> str:
    """Write a raw history as one Parquet file per dataset and return its directory."""
    for dataset, rows in (
        (LISTINGS, listings),
        (CALENDAR, calendar),
        (REVIEWS, reviews),
    ):
        write_raw(directory / f"raw_{dataset.name}.parquet", dataset, rows)
    return str(directory)


def csv_text(*records: Sequence, line_end: str = "\n") -> str:
    """Serialize records to CSV, quoting all non-numeric fields."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end)
    writer.writerows(records)
    return buffer.getvalue()


def write_gzip(path: Path, text: str, *, broken_off: bool = False) -> str:
    """Write a gzip file and return its path. Truncate the file if `broken_off` is set."""
    data = gzip.compress(text.encode())
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data[:-10] if broken_off else data)
    return str(path)


# Deliberately malformed and edge-case values, grouped by column kind.
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "NaN",
    "Infinity",
    "3.7",
    "-2",
    " 4 ",
    "1e2",
    "5d",
    "0x10",
    "99999999999",
    "٣",
)
_EDGE_CASE_PRICES = (
    None,
    "",
    "$",
    "N/A",
    "$0.00",
    "-$20.00",
    " $75.50 ",
    "$9,999,999.99",
    "1e2",
    "$1,0,0",
    "€80",
    "NaN",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-3-9",
    "2025-03-09 ",
    "2025-03-09T10:00",
    "0000-01-01",
    "1969-12-30",
)
_EDGE_CASE_FLAGS = (None, "", "T", "F", " t", "true", "?")
_EDGE_CASE_TEXTS = (
    None,
    "",
    'A "fine" flat\r\nsee www.a.example now',
    'w"ww.a b',
    "http://",
    "😀\tx\\",
    "HTTP://X.example",
)
_EDGE_CASE_AMENITIES = (
    None,
    "[]",
    "Wifi",
    '["Wifi"',
    '["Wifi", null, "Wifi"]',
    '["Caf\\u00e9", "TV 40\\""]',
    '{"a": "b"}',
)
_SNAPSHOTS = {
    "alder": ("2024-12-01", "2025-01-01", "2025-01-20", "2025-02-03"),
    "são/joão =50%+": ("2024-12-05", "2025-01-05", "2025-01-20"),
    "007": ("2025-02-10",),
}


def make_dirty_history(seed: int, listings_per_city: int = 36) -> dict[str, list[dict]]:
    """Generate a small random history with about 10% edge-case values and duplicate, conflicting and missing keys."""
    rng = random.Random(seed)
    tables = {"listings": [], "calendar": [], "reviews": []}

    def sample(typical: Sequence, edge_cases: Sequence = (None,)):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical)

    def sample_price() -> str | None:
        return sample(
            ("$50.00", "$62.50", "$80.00", "$80.01", "$100.00", "$100.10", "$1,250.35"),
            _EDGE_CASE_PRICES,
        )

    def sample_date(start: str, offsets: Sequence[int]) -> str | None:
        return sample(
            [str(date.fromisoformat(start) + timedelta(rng.choice(offsets)))],
            _EDGE_CASE_DATES,
        )

    def make_listing_values(index: int) -> dict:
        count_columns = (
            "accommodates",
            "beds",
            "bedrooms",
            "bathrooms",
            "minimum_nights",
            "number_of_reviews",
        )
        return {
            "host_id": sample([index // 2 if index % 3 else 7], (None, index + 100)),
            "host_name": sample(["Ash"], (None, "ash", "Ash ")),
            "host_is_superhost": sample("tf", _EDGE_CASE_FLAGS),
            "neighbourhood_cleansed": sample(
                ["Docks", "Old Town"][index % 2 :][:1], (None, "docks", "Docks ", "")
            ),
            "room_type": sample(
                ["Entire home/apt"] * 3 + ["Private room"], (None, "private room")
            ),
            "property_type": sample(("Loft", "Boat", "Tent")),
            "latitude": sample(
                [str(10 + index % 5 / 200)], (*_EDGE_CASE_NUMBERS, "91")
            ),
            "longitude": sample([str(index % 2 / 300 - 0.001)], _EDGE_CASE_NUMBERS),
            "amenities": sample(('["Wifi", "Pool"]', '["Wifi"]'), _EDGE_CASE_AMENITIES),
            "license": sample(
                [f"P-{index}", None], ("Exempt", " ", f" p-{index + 1} ")
            ),
            "review_scores_rating": sample(
                ("4.87", "4.5", "3.335"), _EDGE_CASE_NUMBERS
            ),
            "reviews_per_month": sample(("0.5", "2.25"), _EDGE_CASE_NUMBERS),
            "price": sample_price(),
            **{name: sample("1234", _EDGE_CASE_NUMBERS) for name in count_columns},
            **{
                name: sample(["Quiet flat"], _EDGE_CASE_TEXTS)
                for name in ("name", "description", "host_about")
            },
            **{
                name: sample_date("2024-04-29", range(5))
                for name in (
                    "last_scraped",
                    "host_since",
                    "first_review",
                    "last_review",
                )
            },
        }

    def make_calendar_values(snapshot: str, offset: int) -> dict:
        calendar_date = str(date.fromisoformat(snapshot) + timedelta(offset))
        return {
            "date": calendar_date if offset % 11 else sample_date(snapshot, [offset]),
            "available": sample("tttf" if offset > 12 else "t", _EDGE_CASE_FLAGS),
            "price": sample_price(),
            "adjusted_price": sample([None], ("$45.00", "$0.00")),
            "minimum_nights": sample("1278", _EDGE_CASE_NUMBERS),
            "maximum_nights": sample(("6", "7", "30"), _EDGE_CASE_NUMBERS),
        }

    def make_review_values(review_id: int) -> dict:
        return {
            "id": review_id,
            "date": sample_date("2022-01-01", [review_id * 37 % 1_100]),
            "reviewer_id": sample([review_id * 7 % 29 if review_id % 4 else 0]),
            "comments": sample(
                ("The bed was soft.", "The host was not helpful!"), _EDGE_CASE_TEXTS
            ),
        }

    def add_rows(table: str, key: dict, make_values, *args) -> None:
        rows = [{**key, **make_values(*args)} for _ in range(sample([1], (0, 2, 3)))]
        tables[table] += rows * sample([1], [2])

    for city_index, (city, snapshots) in enumerate(_SNAPSHOTS.items()):
        # ID ranges of consecutive cities overlap slightly, and all IDs exceed the precision of a double.
        start_index = city_index * (listings_per_city - 3)
        for snapshot in snapshots:
            for index in range(start_index, start_index + listings_per_city):
                key = {
                    "id": 2**60 + index,
                    "listing_id": 2**60 + index,
                    "city": city,
                    "snapshot_date": snapshot,
                }
                add_rows("listings", key, make_listing_values, index)
                for offset in range(
                    0 if snapshot == "2025-02-03" else sample([40], (0, 1))
                ):
                    add_rows("calendar", key, make_calendar_values, snapshot, offset)
                for review_id in range(
                    index * 5, index * 5 + (0 if snapshot == "2025-01-05" else 6)
                ):
                    add_rows("reviews", key, make_review_values, review_id)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_boundary_value_history() -> dict[str, list[dict]]:
    """Generate a dirty history in which every seventh row holds values at the boundaries of what can be parsed."""
    tables = make_dirty_history(seed=3, listings_per_city=12)
    boundaries = {
        ColumnKind.ID: (-(2**63), 2**63 - 1),
        ColumnKind.WHOLE_NUMBER: ("-2147483648", "2147483647"),
        ColumnKind.NUMBER: ("-1e308", "1e308", "5e-324"),
        ColumnKind.PRICE: ("-1e308", "1e308", "5e-324", "99999999999.999999"),
        ColumnKind.DATE: ("0001-01-01", "9999-12-31", "1582-10-10"),
    }
    rng = random.Random(3)
    for dataset in (LISTINGS, CALENDAR, REVIEWS):
        for row in tables[dataset.name][::7]:
            row.update(
                {
                    name: rng.choice(boundaries[kind])
                    for name, kind in dataset.columns.items()
                    if kind in boundaries
                }
            )
    return tables
