"""Parse raw strings into typed values. Malformed input becomes null, with or without ANSI mode.

Spark's casts alone are too lenient: they accept `NaN`, `5d`, `0x1p3`, `2025-3-9` and dates with trailing
text. Each parser therefore validates the format first.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    from_json,
    lit,
    replace,
    translate,
    trim,
    when,
)

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"
_JSON_STRING_ARRAY_PATTERN = (
    r'\A\s*\[(?:\s*(?:null|"(?:[^"\\]++|\\.)*+")\s*,?)*+\s*\]\s*\z'
)
# Fast path that covers nearly all prices. Matches cannot overflow, so the cast alone is enough to validate them.
_SIMPLE_PRICE_PATTERN = r"\A[0123456789$,.]{1,40}+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, ignoring surrounding whitespace."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero (`3.7` becomes 3). Return null on 32-bit overflow."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a price after stripping every `$` and `,`. Zero and negative prices are accepted."""
    stripped = replace(replace(text, lit("$")), lit(","))
    return when(
        text.rlike(_SIMPLE_PRICE_PATTERN), stripped.try_cast("double")
    ).otherwise(parse_number(stripped))


def parse_id(text: Column) -> Column:
    """Parse a plain 64-bit integer. Formats that may have lost precision, such as `6.0E+17`, become null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """Parse `t` or `T` as true and any other string as false. Nulls are preserved."""
    return text.isin("t", "T")


def parse_badge(text: Column) -> Column:
    """Parse `t` as true and `f` as false (case-sensitive). Any other value becomes null."""
    return when(text.isin("t", "f"), text == "t")


def parse_permit_number(licence: Column) -> Column:
    """Trim the licence and lowercase its ASCII letters. Values with no digits, such as `Exempt`, become null."""
    normalised = translate(
        trim(licence), string.ascii_uppercase, string.ascii_lowercase
    )
    return when(licence.rlike("[0-9]"), normalised)


def parse_names(text: Column) -> Column:
    """Parse a JSON array of strings, dropping nulls and duplicates. Return null for any other input."""
    names = from_json(
        when(text.rlike(_JSON_STRING_ARRAY_PATTERN), text), "array<string>"
    )
    return array_distinct(array_compact(names))
