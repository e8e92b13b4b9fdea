"""Tests for SimHash near-duplicate grouping against reference fingerprints and all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from staylake.llm import staging
from staylake.llm.corpus import read_table
from staylake.llm.near_duplicates import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    edge_case_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_sample_groups_match_all_pairs_comparison(spark, medium_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            groups |= dict.fromkeys(
                groups[left_id] | groups[right_id], groups[left_id] | groups[right_id]
            )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_rows(near_duplicate_groups(spark, medium_dir)) == expected


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 8), (3, 64), (0, 1)])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    bit_masks = [1 << bit for bit in range(0, 63, 2)] + [-1 << 63]
    fingerprints = sorted(
        {
            0x1234_5678_9ABC_DEF0 ^ sum(rng.sample(bit_masks, rng.randrange(5)))
            for _ in range(300)
        }
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(
                fingerprints_df, max_distance, max_bucket=max_bucket
            )
        )
        == expected
    )


def test_normalises_only_ascii_case_and_whitespace(spark):
    texts = [
        "One  TWO\x0bthree",
        "one two three",
        "É b",
        "é b",
        "a\xa0b",
        *(text for _, text in edge_case_rows()),
    ]
    actual = collect_sorted_rows(group_near_duplicates(documents(spark, texts)))
    assert [bits % 2**64 for _, bits, _ in actual] == [
        fingerprint(text) for text in texts
    ]
    assert [component for _, _, component in actual[:8]] == [0, 0, 2, 3, 4, 5, 5, 5]


@pytest.mark.parametrize("broadcast_rows", [staging.BROADCAST_ROWS, 0])
def test_keeps_one_row_per_group_with_edge_case_ids(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated, docs)
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (-(2**63),),
        (1,),
        (5,),
        (5,),
        (2**63 - 1,),
    ]


def test_deduplication_uses_shuffled_hash_join_without_sort_or_broadcast(spark, capsys):
    deduplicated = drop_near_duplicates(
        documents(spark, ["one two three"] * 20 + ["four five six"])
    )
    deduplicated.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,), (20,)]


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
