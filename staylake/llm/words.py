"""Column expressions for tokenisation and shingling."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def normalised_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, so that punctuation, case and spacing are ignored."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def shingle_hashes(words: Column, length: int) -> Column:
    """Return the XXH64 hash of each space-joined shingle of `length` words, preserving order and duplicates.

    An array shorter than `length` yields one shingle, and an empty array yields none. `words` is evaluated for
    each shingle, so it should be a plain column or be bound with `let`.
    """
    if length < 1:
        raise ValueError("A shingle needs at least one word.")
    num_shingles = least(size(words), greatest(size(words) - length + 1, lit(1)))
    return transform(
        F.slice(words, 1, num_shingles),
        lambda word, start: xxhash64(
            concat_ws(" ", word, *(get(words, start + i) for i in range(1, length)))
        ),
    )
