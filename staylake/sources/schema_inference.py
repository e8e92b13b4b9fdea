"""Infer the column types of each landed file to show schema differences between cities.

The load itself uses declared types and does not rely on inference.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from staylake.functions.parsing import parse_date, parse_id, parse_number
from staylake.operators.small_tables import create_local_table
from staylake.sources.csv_files import LandedFile, scan_by_header

# One bit flag per type, narrowest first. A value's bitmask combines the flags of all compatible types.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def _compatible_type_mask(value: Column) -> Column:
    def to_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    # Check the most common formats first, and skip the casts for strings that cannot be a number or a date.
    return (
        when(value.rlike(r"\A\d{1,9}+\z"), to_mask("int", "bigint", "double"))
        .when(~value.rlike(r"\A[-+.eE0123456789]++\z"), 0)
        .when(parse_date(value).isNotNull(), to_mask("date"))
        .when(
            parse_id(value).between(-(2**31), 2**31 - 1),
            to_mask("int", "bigint", "double"),
        )
        .when(parse_id(value).isNotNull(), to_mask("bigint", "double"))
        .when(parse_number(value).isNotNull(), to_mask("double"))
        .otherwise(0)
    )


def infer_schemas(spark: SparkSession, files: Mapping[str, LandedFile]) -> DataFrame:
    """Return one row per `url` and column, with the narrowest type compatible with all its non-null values.

    All files are read in one pass. Values are not trimmed, a single incompatible value widens the type, and an
    all-null column is inferred as string.
    """
    empty_df = create_local_table(spark, [], "url string, fields array<string>")
    scans = scan_by_header(
        spark, [(file, (url,)) for url, file in files.items()], ["url"]
    )
    record_dfs = [df.select("url", array(*df.columns[:-1])) for _, df in scans]
    stats_df = (
        reduce(DataFrame.union, record_dfs, empty_df)
        .select("url", posexplode("fields").alias("index", "field"))
        .filter(col("field").isNotNull())
        .groupBy("url", (col("index") + 1).alias("position"))
        .agg(
            bit_and(_compatible_type_mask(col("field"))).alias("fits"),
            count("*").alias("filled_rows"),
        )
    )
    columns_df = create_local_table(
        spark,
        [
            (url, name, position)
            for url, file in files.items()
            for position, name in enumerate(file.header, 1)
        ],
        "url string, column_name string, position int",
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return columns_df.join(stats_df, ["url", "position"], "left").select(
        "url",
        "column_name",
        "position",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        zeroifnull("filled_rows").alias("filled_rows"),
    )
