"""Decimal arithmetic for rounding and comparing monetary amounts.

Floating-point sums are order-dependent, so a mean on a half-cent boundary could round up in one run and down
in the next. Amounts are therefore cast to decimals with scale 10 and summed with 38-digit precision, which is exact
for any number of rows. Doubles of magnitude 1e14 or more lack cent precision and are summed as doubles.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullifzero,
    signum,
    struct,
    when,
    zeroifnull,
)

_HALF_CENT = Decimal("0.005")


def _to_decimal(amount: Column) -> Column:
    return amount.try_cast("decimal(24, 10)")


def _from_half_cents(half_cents: Column) -> Column:
    """Convert an integer number of half cents to an amount, rounding away from zero to whole cents."""
    return (
        call_function("div", half_cents + signum(half_cents).cast("bigint"), lit(2))
        / 100
    )


def positive_or_null(column_name: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return when(col(column_name) > 0, col(column_name))


def sum_and_count(amount: Column) -> Column:
    """Aggregate amounts into a struct: `exact` (decimal sum), `huge` (sum of overflowing amounts) and `count`."""
    overflow = when(F.abs(amount) >= 1e14, amount)
    return struct(
        F.sum(_to_decimal(amount)).alias("exact"),
        F.sum(overflow).alias("huge"),
        F.count(amount).alias("count"),
    )


def merge_sums_and_counts(partial_totals: Column) -> Column:
    """Merge partial `sum_and_count` aggregates into a single struct."""
    return struct(
        *(
            F.sum(partial_totals[field]).alias(field)
            for field in ("exact", "huge", "count")
        )
    )


def rounded_mean_from_totals(totals: Column) -> Column:
    """Compute the mean from a `sum_and_count` struct, rounded half up to two decimals."""
    count = nullifzero(totals["count"])
    half_cents = call_function("div", zeroifnull(totals["exact"]), count * _HALF_CENT)
    return _from_half_cents(half_cents) + F.round(zeroifnull(totals["huge"]) / count, 2)


def rounded_mean(amount: Column) -> Column:
    """Aggregate non-null amounts into their mean, rounded half up to two decimals."""
    return rounded_mean_from_totals(sum_and_count(amount))


def exact_sum(amount: Column) -> Column:
    """Aggregate amounts into their decimal sum, returned as the nearest double."""
    totals = sum_and_count(amount)
    return when(
        totals["count"] > 0,
        zeroifnull(totals["exact"]).cast("double") + zeroifnull(totals["huge"]),
    )


def rounded_percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimals."""
    return _from_half_cents(
        call_function(
            "div", count.cast("bigint") * 20_000, nullifzero(total.cast("bigint"))
        )
    )


def eval_as_decimal(func: Callable[..., Column], *amounts: Column) -> Column:
    """Evaluate `func(*amounts)` with decimal arithmetic and return the nearest double.

    `func` may add, subtract and multiply by small integers.
    """
    return coalesce(func(*map(_to_decimal, amounts)).cast("double"), func(*amounts))
