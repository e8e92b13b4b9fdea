"""Deduplicate calendar rows to one per night without shuffling individual rows.

Duplicate nights are rare, so grouping by night would shuffle about as many rows as it reads. Rows are instead
aggregated into blocks of consecutive days, with booleans stored as bitmasks and other values as arrays. Shuffles,
joins and windows then process a sixteenth of the rows, duplicates are still combined map-side, and the blocks are
unpacked at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_get,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from staylake.datasets import SNAPSHOT_KEYS
from staylake.operators.snapshots import build_snapshot_sequence

DAYS_PER_BLOCK = 16
# Day bitmasks are 32-bit integers.
MAX_DAYS_PER_BLOCK = 32


def is_booked() -> Column:
    """Return the booked flag. Its minimum per night is false if any row is available, else true if any is booked."""
    return ~col("available")


def pack_nights(
    calendar: DataFrame,
    keys: Sequence[str],
    block_days: int = DAYS_PER_BLOCK,
    **values: Column,
) -> DataFrame:
    """Pack the calendar into one row per key and block of days, with each day's minimum non-null `values`.

    `block` is the block's first day, and bit n of `days` is set if the day at offset n has rows. A boolean becomes
    two such bitmasks: `known` for days where it is non-null and `unset` for days where it is false. Other values
    become arrays. Rows with a null date or a null key are dropped.

    Longer blocks repeat the keys less often, but each array costs one aggregate per day of the block.
    """
    if not 0 < block_days <= MAX_DAYS_PER_BLOCK:
        raise ValueError(
            f"A block holds 1 to {MAX_DAYS_PER_BLOCK} days, not {block_days}."
        )
    offset = pmod(unix_date("calendar_date"), block_days)
    df = calendar.withColumns(
        {**values, "block": date_sub("calendar_date", offset), "day_offset": offset}
    )
    dtypes = dict(df.dtypes)
    packed_cols = [
        (
            _pack_as_bitmasks(name)
            if dtypes[name] == "boolean"
            else _pack_as_array(name, block_days)
        ).alias(name)
        for name in values
    ]
    blocks = (
        df.dropna(subset=list(keys))
        .groupBy(*keys, "block")
        .agg(_day_bitmask("true").alias("days"), *packed_cols)
    )
    return blocks.filter(col("days") != 0)


def unpack_nights(blocks: DataFrame, block_days: int = DAYS_PER_BLOCK) -> DataFrame:
    """Explode blocks into one row per day set in `days`, with its `calendar_date` and unpacked values.

    `block_days` must match the block length used for packing.
    """
    offset = col("day_offset")

    def unpack_field(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, StructType):
            return when(
                bit_get(value["known"], offset) == 1,
                bit_get(value["unset"], offset) == 0,
            )
        return value[offset] if isinstance(field.dataType, ArrayType) else value

    unpacked_cols = [
        unpack_field(field).alias(field.name)
        for field in blocks.drop("block", "days").schema
    ]
    return (
        blocks.withColumn("day_offset", explode(sequence(lit(0), lit(block_days - 1))))
        .filter(bit_get("days", offset) == 1)
        .select(*unpacked_cols, date_add("block", offset).alias("calendar_date"))
    )


def get_listing_nights(calendar: DataFrame, **values: Column) -> DataFrame:
    """Return one row per listing and night, with `booked` and the minimum of each value.

    Expects one snapshot per city. The result is partitioned by city and listing, so aggregations and windows
    over a listing's nights need no further shuffle.
    """
    listing_keys = ("city", "listing_id")
    return unpack_nights(
        pack_nights(calendar, listing_keys, booked=is_booked(), **values).repartition(
            *listing_keys
        )
    )


def pack_with_next_snapshot(calendar: DataFrame, **values: Column) -> DataFrame:
    """Pack the nights of every snapshot and add their values from the city's `next_snapshot`.

    The added columns are `booked_next` and a `<name>_next` column for each entry in `values`.
    """
    snapshot_window = Window.partitionBy("listing_id", "block", "city").orderBy(
        "snapshot_date"
    )
    in_next_snapshot = lead("snapshot_date").over(snapshot_window) == col(
        "next_snapshot"
    )
    return (
        pack_nights(
            calendar, [*SNAPSHOT_KEYS, "listing_id"], booked=is_booked(), **values
        )
        .join(build_snapshot_sequence(calendar), list(SNAPSHOT_KEYS))
        .repartition("city", "listing_id")
        .withColumns(
            {
                f"{name}_next": when(in_next_snapshot, lead(name).over(snapshot_window))
                for name in ("booked", *values)
            }
        )
    )


def _day_bitmask(condition: str) -> Column:
    return expr(f"bit_or(if({condition}, shiftleft(1, day_offset), 0))")


def _pack_as_bitmasks(flag: str) -> Column:
    return struct(
        _day_bitmask(f"{flag} IS NOT NULL").alias("known"),
        _day_bitmask(f"NOT {flag}").alias("unset"),
    )


def _pack_as_array(name: str, block_days: int) -> Column:
    day_exprs = (
        f"min({name}) FILTER (WHERE day_offset = {day})" for day in range(block_days)
    )
    return expr(f"array({', '.join(day_exprs)})")
