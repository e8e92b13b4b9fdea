"""Remove long byte substrings that occur more than once in a corpus by merging Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit in one task, so suffixes are partitioned first. Texts are split into
fragments that have the same anchor (minimizer) wherever they share a substring of the given length. Fragments
with a unique anchor cannot contain a repeat, and identical fragments are deduplicated and counted. The remaining
fragments are hashed by anchor into buckets of about a megabyte and by content into shards. One stage builds each
shard's BWT. The next merges each bucket's BWTs by refining their interleave, and derives the repeated intervals
from the common prefixes.

Fragments with a skewed anchor, such as those at the edges of boilerplate, are split again using longer anchors.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from staylake.llm import burrows_wheeler, minimizers
from staylake.llm.corpus import read_table, row_key, text_or_empty
from staylake.llm.staging import deduplicate_by_key, prompt_shuffle_cleanup
from staylake.llm.words import let
from staylake.storage import materialise, run_step

MIN_REPEAT_BYTES = 200
BUCKET_BYTES = 1 << 20

_SHARDS_PER_BUCKET = 8
_FRAGMENT_KEYS = ["anchor", "digest"]


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is repeated in the corpus, with a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` spans (`start`, `end`) and `kept` bytes.

    A byte of the UTF-8 text is removed if it belongs to a substring of `length` bytes that also occurs elsewhere,
    in the same row or another. All occurrences are removed, so duplicate rows become empty. Texts shorter than
    `length`, including null and empty ones, lose no bytes. `kept` is binary because a span may end mid-character.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte.")
    texts = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        removed_spans = run_step(_find_spans_to_remove, texts, length, bucket_bytes)
    return (
        texts.join(removed_spans, "key", "left")
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "removed",
            _bytes_outside_spans().alias("kept"),
        )
    )


def _find_spans_to_remove(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return the `key` and maximal `removed` spans of each text that contains a repeat."""
    spans = _find_repeated_spans(texts, length, math.ceil(length / 4), bucket_bytes)
    return spans.groupBy("key").agg(_merge_spans(collect_set("span")).alias("removed"))


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, bucket_bytes: int
) -> DataFrame:
    """Return a (`key`, `span`) row for each repeated span of `data`. Spans may overlap."""
    occurrences = run_step(_find_shared_fragments, texts, length, anchor_length)
    example = F.min(struct("key", "start", "length")).alias("example")
    distinct_fragments = materialise(
        occurrences.groupBy(_FRAGMENT_KEYS).agg(count("*").alias("copies"), example)
    )

    # An anchor as long as the repeat matches a single substring, so it can no longer be skewed.
    anchor_sizes = distinct_fragments.groupBy("anchor").agg(
        F.sum("example.length").alias("load")
    )
    skewed_anchors = materialise(
        anchor_sizes.filter((col("load") > bucket_bytes) & lit(anchor_length < length))
    )
    fragments = materialise(_with_fragment_bytes(distinct_fragments, texts)).join(
        skewed_anchors, "anchor", "left"
    )

    total_bytes = distinct_fragments.agg(F.sum("example.length")).first()[0] or 0
    span_dfs = [
        _find_fragment_repeats(
            fragments.filter(isnull("load")), length, total_bytes // bucket_bytes + 1
        )
    ]
    if not skewed_anchors.isEmpty():
        up_to_two_copies = explode(sequence(lit(1), least("copies", lit(2))))
        skewed_fragments = fragments.filter(isnotnull("load")).select(
            struct(*_FRAGMENT_KEYS).alias("key"), "data", up_to_two_copies
        )
        refined_spans = _find_repeated_spans(
            skewed_fragments,
            length,
            length - (length - anchor_length) // 8,
            bucket_bytes,
        )
        span_dfs.append(refined_spans.select("key.*", "span").distinct())

    absolute_span = struct(
        *(
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return occurrences.join(
        materialise(reduce(DataFrame.union, span_dfs)), _FRAGMENT_KEYS
    ).select("key", absolute_span.alias("span"))


def _find_shared_fragments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return `key`, `start`, `length`, `anchor` and content `digest` for fragments whose anchor occurs more than once."""

    def with_digests(data: Column) -> Column:
        return transform(
            "cuts",
            lambda fragment: fragment.withField(
                "digest", xxhash64(substring(data, fragment.start + 1, fragment.length))
            ),
        )

    split_texts = texts.withColumn(
        "cuts", minimizers.split_into_fragments(col("data"), length, anchor_length)
    )
    occurrences = materialise(
        split_texts.select("key", inline(let(col("data"), with_digests)))
    )
    shared_anchors = materialise(
        occurrences.groupBy("anchor")
        .agg(F.sum("sightings").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return occurrences.drop("sightings").join(shared_anchors, "anchor", "left_semi")


def _with_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each fragment's bytes from its `example` occurrence, shuffling each text once for all its fragments."""

    def extract_fragments(data: Column) -> Column:
        def attach_bytes(fragment: Column) -> Column:
            content = substring(
                data, fragment.example.start + 1, fragment.example.length
            )
            return fragment.withField("data", content).dropFields("example")

        return transform("wanted", attach_bytes)

    fragments_by_key = fragments.groupBy(col("example.key").alias("key")).agg(
        collect_list(struct("*")).alias("wanted")
    )
    distinct_texts = deduplicate_by_key(texts.select("key", "data"), texts)
    return distinct_texts.join(fragments_by_key, "key").select(
        inline(let(col("data"), extract_fragments))
    )


def _find_fragment_repeats(
    fragments: DataFrame, length: int, num_buckets: int
) -> DataFrame:
    """Return an (`anchor`, `digest`, `span`) row for each repeated span in a fragment."""

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        strings = shard["data"].to_pylist()
        preceding, starts = burrows_wheeler.transform(strings)
        members = shard.select([*_FRAGMENT_KEYS, "copies"]).append_column(
            "row", pa.array(starts)
        )
        members = members.append_column(
            "windows", pa.array([len(string) - length + 1 for string in strings])
        )
        member_lists = pa.ListArray.from_arrays(
            [0, len(strings)], members.to_struct_array().combine_chunks()
        )
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "preceding": [preceding.tobytes()],
                "members": member_lists,
            }
        )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        member_lists = bucket["members"].combine_chunks()
        shard_bwts = [
            burrows_wheeler.BurrowsWheelerTransform(
                np.frombuffer(preceding, np.uint8),
                shard_members.values.field("row").to_numpy(),
            )
            for preceding, shard_members in zip(
                bucket["preceding"].to_pylist(), member_lists, strict=True
            )
        ]
        members = pa.Table.from_struct_array(member_lists.flatten())
        member_idx, run_starts, run_stops = burrows_wheeler.find_repeated_runs(
            burrows_wheeler.merge(shard_bwts, length),
            length,
            members["windows"].to_numpy(),
            members["copies"].to_numpy(),
        )
        spans = pa.StructArray.from_arrays(
            [run_starts, run_stops + length - 1], ["start", "end"]
        )
        return (
            members.select(_FRAGMENT_KEYS).take(member_idx).append_column("span", spans)
        )

    member_type = (
        "struct<anchor: long, digest: long, copies: long, row: long, windows: long>"
    )
    return (
        fragments.withColumn("bucket", pmod(xxhash64("anchor"), num_buckets))
        .groupBy("bucket", pmod("digest", _SHARDS_PER_BUCKET))
        .applyInArrow(
            build_shard_bwt,
            f"bucket long, preceding binary, members array<{member_type}>",
        )
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_repeats,
            "anchor long, digest long, span struct<start: long, end: long>",
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans by sorting starts and ends separately and finding the gaps between them."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_bounds
    )


def _bytes_outside_spans() -> Column:
    """Return the bytes of `data` outside the `removed` spans. The casts only enable concatenation and change no bytes."""

    def extract_segments(data: Column) -> Column:
        starts = array_prepend(col("removed.end"), 0)
        ends = array_append(col("removed.start"), F.length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(col("data"), extract_segments), "").cast("binary")
