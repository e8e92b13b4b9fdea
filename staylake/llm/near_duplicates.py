"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

If fingerprints are split into b blocks, two that differ in at most d bits match on at least b - d blocks. Each
combination of b - d blocks is used as a bucket key, and fingerprints are compared only within a bucket (Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Fingerprints are deduplicated first.
Oversized buckets are split again on the bits not yet in their key before the self-join, so no pair is missed.
"""

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    create_map,
    explode,
    format_string,
    isnull,
    lit,
    struct,
)

from staylake.llm.corpus import pack_with_row_key, read_table, row_key, text_or_empty
from staylake.llm.staging import deduplicate_by_key
from staylake.llm.words import lower_ascii, shingle_hashes, split_on_whitespace
from staylake.operators.components import connected_components
from staylake.storage import materialise

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_KEY_BLOCKS = 3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group as `component_id`."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Rows with a null id are included,
    and `component_id` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = materialise(
        clusters.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    )
    return fingerprints.join(
        clusters.join(component_ids, "component"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Keep exactly one full row per component: the one with the smallest id, even if that id is duplicated.

    Rows are selected by key alone. Texts are grouped only when a selected row has duplicates in both id and text.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_keys = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
    )
    # The canonical keys grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    canonical_rows = pack_with_row_key(docs).join(
        materialise(canonical_keys.select("key")).hint("shuffle_hash"),
        "key",
        "left_semi",
    )
    return deduplicate_by_key(canonical_rows, fingerprints).select("row.*")


def simhash(hashes: Column) -> Column:
    """Compute the 64-bit SimHash of an array of hashes. A bit is set if it is set in more than half of them."""

    @arrow_udf("long")
    def compute_majority_bits(hash_lists: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(hash_lists), 64), bool)
        for row, values in enumerate(hash_lists.to_numpy(zero_copy_only=False)):
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.int32) > len(values)
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return compute_majority_bits(hashes)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    max_bucket: int = 256
) -> DataFrame:
    """Return all pairs of `fingerprint` values within Hamming distance `max_distance`, with `source` < `target`.

    `max_bucket` limits the size of the buckets that are self-joined and does not affect the result.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance."
        )
    bucket_keys = ["mask", "bits"]
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, small_buckets = [0], []
    while masks:
        refined_masks = create_map(
            *(
                lit(item)
                for mask in masks
                for item in (mask, _refine_mask(mask, max_distance))
            )
        )
        entries = (
            pending.distinct()
            .withColumn(
                "mask",
                explode(refined_masks.cast("map<long, array<long>>")[col("mask")]),
            )
            .withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = materialise(
            entries.groupBy(bucket_keys).count().filter(col("count") > 1)
        )
        candidates = materialise(entries.join(bucket_sizes, bucket_keys))
        small_buckets.append(candidates.filter(col("count") <= max_bucket))
        pending = candidates.filter(col("count") > max_bucket).select(
            "fingerprint", "mask"
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]

    candidates = reduce(DataFrame.union, small_buckets)
    sources, targets = (
        candidates.select(*bucket_keys, col("fingerprint").alias(side))
        for side in ("source", "target")
    )
    distance = bit_count(col("source").bitwiseXOR(col("target")))
    pairs = sources.join(targets, bucket_keys).filter(
        (col("source") < col("target")) & (distance <= max_distance)
    )
    return pairs.select("source", "target").distinct()


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks extending `mask`. Near duplicates that match on `mask` match on at least one."""
    unmasked_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not mask & bit
    ]
    num_blocks = min(max_distance + _KEY_BLOCKS, len(unmasked_bits))
    blocks = [sum(unmasked_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        mask | sum(key_blocks)
        for key_blocks in combinations(blocks, num_blocks - max_distance)
    ]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    tokenised = docs.select(
        "doc_id",
        row_key().alias("key"),
        split_on_whitespace(lower_ascii(text_or_empty())).alias("words"),
    )
    fingerprint = simhash(shingle_hashes(col("words"), shingle_words))
    return materialise(
        tokenised.select("doc_id", "key", fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `component` and its `first` row by id, nulls last."""
    first_row = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key"))
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clusters = distinct.join(components, "fingerprint", "left")
    return materialise(
        clusters.withColumn("component", coalesce("component", "fingerprint"))
    )
