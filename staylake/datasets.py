"""Source columns and logical types of the three datasets in a snapshot."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql.types import LongType, StringType, StructField, StructType

SNAPSHOT_KEYS = ("city", "snapshot_date")
PROCESSED_DATE = "processed_date"


class ColumnKind(Enum):
    """The logical type that determines how a raw string column is parsed."""

    ID = auto()
    WHOLE_NUMBER = auto()
    NUMBER = auto()
    PRICE = auto()
    DATE = auto()
    FLAG = auto()
    FREE_TEXT = auto()
    VERBATIM = auto()


@dataclass(frozen=True, eq=False)
class Dataset:
    """A type of source file and its target table.

    Attributes:
        name: the table name. A file belongs to the dataset if its filename contains this name.
        columns: the logical type of each known column, keyed by source column name.
        listing_key: the listing id column.
        dated_by: the target column that holds the record date.
        renames: source-to-target name mapping for renamed columns.
        stamped: whether the table has a `processed_date` audit column.
        single_line: text columns whose line breaks are replaced with spaces during reprocessing.
    """

    name: str
    columns: Mapping[str, ColumnKind]
    listing_key: str
    dated_by: str
    renames: Mapping[str, str] = field(default_factory=dict)
    stamped: bool = False
    single_line: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, ColumnKind]:
        """The logical type of each known column, keyed by target column name."""
        return {
            self.renames.get(name, name): kind for name, kind in self.columns.items()
        }

    @property
    def table_columns(self) -> list[str]:
        """The columns that are always present in the target table."""
        return [
            *self.stored_columns,
            *([PROCESSED_DATE] if self.stamped else []),
            *SNAPSHOT_KEYS,
        ]

    @property
    def raw_schema(self) -> StructType:
        """The raw history schema: ids are longs and all other columns are strings."""
        types = {
            name: LongType() if kind is ColumnKind.ID else StringType()
            for name, kind in self.columns.items()
        }
        types.update(dict.fromkeys(SNAPSHOT_KEYS, StringType()))
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


LISTINGS = Dataset(
    name="listings",
    columns={
        "id": ColumnKind.ID,
        "last_scraped": ColumnKind.DATE,
        "name": ColumnKind.FREE_TEXT,
        "description": ColumnKind.FREE_TEXT,
        "neighborhood_overview": ColumnKind.FREE_TEXT,
        "host_id": ColumnKind.ID,
        "host_name": ColumnKind.VERBATIM,
        "host_since": ColumnKind.DATE,
        "host_about": ColumnKind.FREE_TEXT,
        "host_is_superhost": ColumnKind.VERBATIM,
        "neighbourhood_cleansed": ColumnKind.VERBATIM,
        "latitude": ColumnKind.VERBATIM,
        "longitude": ColumnKind.VERBATIM,
        "property_type": ColumnKind.VERBATIM,
        "room_type": ColumnKind.VERBATIM,
        "accommodates": ColumnKind.WHOLE_NUMBER,
        "bathrooms": ColumnKind.NUMBER,
        "bedrooms": ColumnKind.NUMBER,
        "beds": ColumnKind.WHOLE_NUMBER,
        "amenities": ColumnKind.VERBATIM,
        "price": ColumnKind.PRICE,
        "minimum_nights": ColumnKind.WHOLE_NUMBER,
        "maximum_nights": ColumnKind.WHOLE_NUMBER,
        "number_of_reviews": ColumnKind.WHOLE_NUMBER,
        "first_review": ColumnKind.DATE,
        "last_review": ColumnKind.DATE,
        "review_scores_rating": ColumnKind.NUMBER,
        "license": ColumnKind.VERBATIM,
        "reviews_per_month": ColumnKind.NUMBER,
    },
    listing_key="id",
    dated_by="last_scraped",
    stamped=True,
)

CALENDAR = Dataset(
    name="calendar",
    columns={
        "listing_id": ColumnKind.ID,
        "date": ColumnKind.DATE,
        "available": ColumnKind.FLAG,
        "price": ColumnKind.PRICE,
        "adjusted_price": ColumnKind.PRICE,
        "minimum_nights": ColumnKind.VERBATIM,
        "maximum_nights": ColumnKind.VERBATIM,
    },
    listing_key="listing_id",
    dated_by="calendar_date",
    renames={"date": "calendar_date"},
)

REVIEWS = Dataset(
    name="reviews",
    columns={
        "listing_id": ColumnKind.ID,
        "id": ColumnKind.ID,
        "date": ColumnKind.DATE,
        "reviewer_id": ColumnKind.ID,
        "reviewer_name": ColumnKind.VERBATIM,
        "comments": ColumnKind.FREE_TEXT,
    },
    listing_key="listing_id",
    dated_by="review_date",
    renames={"date": "review_date"},
    single_line=("comments",),
)

# Filenames are matched in this order, so `reviews_of_listings.csv.gz` is classified as listings.
DATASETS = (LISTINGS, CALENDAR, REVIEWS)
