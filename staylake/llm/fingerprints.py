"""Fingerprint documents with FracMinHash sketches and use them to estimate containment between texts.

A sketch keeps every shingle hash in the lowest fraction of the hash range (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022). Sampling depends only on the hash, so a sketch
grows with its text, the sketch of a union is the union of the sketches, and a paragraph can be found in a
book, where a fixed-size sketch would miss it.

Only built-in Spark functions run on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from staylake.llm.corpus import row_key
from staylake.llm.words import let, normalised_words, shingle_hashes

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8


def fingerprint_documents(
    docs_df: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `sketch` and estimated number of distinct shingles, without a shuffle."""
    sketches_df = docs_df.select(
        "doc_id", scaled_sketch(col("text"), fraction, shingle_words).alias("sketch")
    )
    return sketches_df.withColumn("estimated_shingles", size("sketch") / fraction)


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Estimate the containment of each row's `text` in other text columns of that row, such as later revisions.

    The result has the input columns in `row`, the text's `sketch`, and an `others` struct with each compared
    column's `sketch` and the text's `containment` in it. Falls back to `exact_containment` if the text's sketch is
    empty. Null texts are treated as empty. No shuffle is required.
    """
    text_hashes, *other_hashes = (
        _text_shingle_hashes(col(name), shingle_words)
        for name in ("text", *other_columns)
    )
    hashed_df = df.select(
        struct("*").alias("row"),
        text_hashes.alias("own"),
        array(*other_hashes).alias("theirs"),
    )
    other_sketches = array(
        *(
            _sketch_from_hashes(col("theirs")[index], fraction)
            for index in range(len(other_columns))
        )
    )
    sketches_df = hashed_df.withColumns(
        {
            "sketch": _sketch_from_hashes(col("own"), fraction),
            "sketches": other_sketches,
        }
    )

    def compare_column(index: int, name: str) -> Column:
        other_sketch = col("sketches")[index]
        exact_score = _containment_from_hashes(
            col("own"), col("theirs")[index], col("row.text"), col(f"row.{name}")
        )
        score = coalesce(containment(col("sketch"), other_sketch), exact_score)
        return struct(other_sketch.alias("sketch"), score.alias("containment"))

    comparisons = (
        compare_column(index, name).alias(name)
        for index, name in enumerate(other_columns)
    )
    return sketches_df.select("row", "sketch", struct(*comparisons).alias("others"))


def build_corpus_sketch(
    docs_df: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Build the merged sketch of all texts, with one row per `hash` because it is too large for an array.

    The union of two such tables is the sketch of both corpora. Null, empty and duplicate texts add no hashes.
    """
    return docs_df.select(
        explode(scaled_sketch(col("text"), fraction, shingle_words)).alias("hash")
    ).distinct()


def containment_in_corpus(
    docs_df: DataFrame,
    corpus_sketch_df: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's `doc_id` and `containment` in a `build_corpus_sketch` result of equal or greater fraction.

    Texts with an empty sketch, including null or empty ones, score 0. Only hashes are shuffled, and a hash
    shared by many documents still joins to a single corpus row.
    """
    keyed_df = docs_df.select("doc_id", row_key().alias("key"), "text")
    hashes_df = keyed_df.select(
        "key",
        explode(scaled_sketch(col("text"), fraction, shingle_words)).alias("hash"),
    )
    corpus_hashes_df = (
        corpus_sketch_df.select("hash").distinct().withColumn("known", lit(1))
    )
    scores_df = (
        hashes_df.join(corpus_hashes_df, "hash", "left")
        .groupBy("key")
        .agg(avg(zeroifnull("known")).alias("share"))
    )
    return keyed_df.join(scores_df, "key", "left").select(
        "doc_id", zeroifnull("share").alias("containment")
    )


def scaled_sketch(
    text: Column, fraction: float = SKETCH_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's distinct shingle hashes in the lowest `fraction` of the 64-bit range, sorted ascending.

    Case, punctuation and whitespace are ignored. The sketch is empty for null or empty text, and may be for short text.
    """
    return _sketch_from_hashes(_text_shingle_hashes(text, shingle_words), fraction)


def _text_shingle_hashes(text: Column, shingle_words: int) -> Column:
    return let(
        normalised_words(coalesce(text, lit(""))),
        lambda words: shingle_hashes(words, shingle_words),
    )


def _sketch_from_hashes(hashes: Column, fraction: float) -> Column:
    return sort_array(array_distinct(downsample_sketch(hashes, fraction)))


def downsample_sketch(sketch: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller fraction. Sketches are only comparable at the same fraction."""
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    max_hash = max(int(fraction * 2**64) - 1, 0) - 2**63
    return F.filter(sketch, lambda value: value <= max_hash)


def merge_sketches(*sketches: Column) -> Column:
    """Merge several sketches into their sorted, deduplicated union."""
    return sort_array(array_distinct(concat(*sketches)))


def containment(part: Column, whole: Column) -> Column:
    """Estimate from two sketches the fraction of the first text's shingles that also occur in the second.

    Returns null if `part` is empty, which can happen for short or repetitive text. Use `exact_containment` in that case.
    """
    return try_divide(size(array_intersect(part, whole)), size(part))


def exact_containment(
    text: Column, other_text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the exact fraction of distinct shingles in `text` that also occur in `other_text`.

    A text with no words scores 1 if both texts are equal and 0 otherwise. Null texts are treated as empty.
    """
    return _containment_from_hashes(
        _text_shingle_hashes(text, shingle_words),
        _text_shingle_hashes(other_text, shingle_words),
        text,
        other_text,
    )


def _containment_from_hashes(
    hashes: Column, other_hashes: Column, text: Column, other_text: Column
) -> Column:
    is_equal = coalesce(text, lit("")) == coalesce(other_text, lit(""))
    score = let(
        array_distinct(hashes),
        lambda distinct_hashes: containment(distinct_hashes, other_hashes),
    )
    return coalesce(score, is_equal.cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
