"""Tests for the Burrows-Wheeler transform (BWT), BWT merging and repeat removal against brute-force references."""

import hashlib
import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import burrows_wheeler
from staylake.llm.corpus import read_table
from staylake.llm.repeats import remove_repeats, repeated_span_removal
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, make_edge_case_documents, generate_text

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def sorted_suffixes(strings):
    return sorted(
        (string[offset:], string_id, offset)
        for string_id, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )


def reference_removal(texts, min_length):
    """Yield the removed spans and remaining bytes of each text by counting all `min_length`-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )
        yield tuple(run.span() for run in re.finditer(b"x+", repeat_mask)), kept_bytes


def assert_removal_matches_reference(docs, min_length, **options):
    ids, texts = zip(*collect_sorted_rows(docs, "doc_id", "text"), strict=True)
    result = remove_repeats(docs, min_length, **options).collect()
    actual = Counter(
        (row.doc_id, (tuple(map(tuple, row.removed)), bytes(row.kept)))
        for row in result
    )
    assert actual == Counter(
        zip(ids, reference_removal(texts, min_length), strict=True)
    )


@given(STRINGS)
@settings(deadline=None)
def test_bwt_stores_byte_preceding_each_sorted_suffix(strings):
    preceding, starts = burrows_wheeler.transform(strings)
    for row, (_, string_id, offset) in enumerate(sorted_suffixes(strings)):
        assert (
            preceding[row] == strings[string_id][offset - 1]
            if offset
            else starts[string_id] == row
        )


@pytest.mark.parametrize("key_limit", [burrows_wheeler._KEY_LIMIT, 0])
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 45))
@settings(deadline=None)
def test_bwt_merge_sorts_suffixes_and_bounds_common_prefix_lengths(
    key_limit, shards, depth
):
    prefixes = [
        suffix[:depth]
        for strings in shards
        for suffix, _, _ in sorted_suffixes(strings)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(burrows_wheeler, "_KEY_LIMIT", key_limit)
        merged = burrows_wheeler.merge(
            [burrows_wheeler.transform(strings) for strings in shards], depth
        )
    ordered = [prefixes[row] for row in merged.interleave]
    assert ordered == sorted(prefixes)
    for row, lcp_bound in enumerate(merged.common):
        exact_lcp = len(os.path.commonprefix(ordered[row : row + 2]))
        assert exact_lcp // 2 <= lcp_bound <= exact_lcp and (lcp_bound == depth) == (
            exact_lcp == depth
        )


def test_sample_repeat_removal_matches_reference(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, reference_removal(texts, 200), strict=True
        )
    ]
    assert collect_sorted_rows(repeated_span_removal(spark, sample_dir)) == expected


def test_handles_length_boundaries_overlaps_and_split_multibyte_characters(spark):
    passage = generate_text(1, 100)
    other_passage = generate_text(2, 100)
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "éè"),
        *(f"{delimiter}{other_passage[:199]}{delimiter}" for delimiter in "12"),
        *(
            "x" * 200,
            "y" * 201,
            "ab" * 40_000,
            f"{generate_text(3, 50)} | {generate_text(3, 50)}",
        ),
        *(passage[220:350], passage[350:], passage[220:]),
    ]
    assert_removal_matches_reference(documents(spark, texts), 200)


def test_splits_anchor_buckets_skewed_by_boilerplate_without_missing_repeats(spark):
    texts = [
        f"{generate_text(index, 8)} {generate_text(-1000, 12)} {generate_text(index // 2 + 500, 8)}"
        for index in range(120)
    ]
    assert_removal_matches_reference(
        documents(spark, texts + texts[:3]), 40, bucket_bytes=400
    )


def test_edge_case_repeat_removal_matches_reference(spark):
    assert_removal_matches_reference(make_edge_case_documents(spark), 200)


@pytest.mark.parametrize("texts", [[], ["short"]])
def test_corpus_without_a_full_window_is_unchanged(spark, texts):
    result = remove_repeats(documents(spark, texts))
    assert collect_sorted_rows(result, "removed", "kept") == [
        ([], text.encode()) for text in texts
    ]
