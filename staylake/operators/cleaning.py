"""Type casting and cleaning rules shared by the load, reprocessing and streaming jobs.

Every function here is a projection: no rows are dropped, rules for missing columns are skipped, and
unknown columns pass through.
"""

from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staylake.datasets import PROCESSED_DATE, Dataset, ColumnKind
from staylake.functions import parsing
from staylake.functions.text import clean_text, flatten_lines

PARSERS = {
    ColumnKind.ID: parsing.parse_id,
    ColumnKind.WHOLE_NUMBER: parsing.parse_whole_number,
    ColumnKind.NUMBER: parsing.parse_number,
    ColumnKind.PRICE: parsing.parse_price,
    ColumnKind.DATE: parsing.parse_date,
    ColumnKind.FLAG: parsing.parse_flag,
}

_STORED_TYPES = {
    ColumnKind.ID: "bigint",
    ColumnKind.WHOLE_NUMBER: "int",
    ColumnKind.NUMBER: "double",
    ColumnKind.PRICE: "double",
    ColumnKind.DATE: "date",
    ColumnKind.FLAG: "boolean",
}


def _coerce_column(column: Column, current_type: str, kind: ColumnKind) -> Column:
    if current_type != _STORED_TYPES[kind]:
        return PARSERS[kind](column.cast("string"))
    # Never re-parse a typed value: a boolean casts to `true`, not `t`, which would mark every night as booked.
    return parsing.finite_or_null(column) if current_type == "double" else column


@lru_cache(maxsize=16)
def _build_cast_expressions(
    session: SparkSession, dataset: Dataset, types: tuple[tuple[str, str], ...]
) -> dict[str, Column]:
    """Build the cast expressions. Cached per session and schema, because building them takes hundreds of JVM calls."""
    kinds = dataset.stored_columns
    return {
        name: _coerce_column(col(name), dtype, kinds[name])
        for name, dtype in types
        if kinds.get(name) in PARSERS
    }


def apply_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename the columns and parse ids, numbers, prices, dates and flags. Idempotent."""
    renamed = df.withColumnsRenamed(dict(dataset.renames))
    return renamed.withColumns(
        _build_cast_expressions(df.sparkSession, dataset, tuple(renamed.dtypes))
    )


def clean(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean newly ingested rows: cast types, and strip links, line breaks and quotes from free text."""
    free_text_cols = [
        name for name in df.columns if dataset.columns.get(name) is ColumnKind.FREE_TEXT
    ]
    return apply_types(df, dataset).withColumns(
        {name: clean_text(col(name)) for name in free_text_cols}
    )


def reapply_cleaning(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the idempotent cleaning steps to stored rows: cast types and flatten comments to a single line."""
    single_line_cols = [name for name in df.columns if name in dataset.single_line]
    return apply_types(df, dataset).withColumns(
        {name: flatten_lines(col(name)) for name in single_line_cols}
    )


def stamp(df: DataFrame, dataset: Dataset, processed_date: date) -> DataFrame:
    """Add the processing date column if the dataset tracks it."""
    return (
        df.withColumn(PROCESSED_DATE, lit(processed_date.isoformat()))
        if dataset.stamped
        else df
    )
