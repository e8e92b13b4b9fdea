"""Tests for the largest differencing method and for shard and slot assignment invariants."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylake.llm.corpus import read_table
from staylake.llm.sharding import (
    balance_groups,
    balanced_shards,
    largest_differencing,
    shard_documents,
    write_shards,
)
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def compute_shard_sizes(sizes, n_shards):
    return np.bincount(largest_differencing(sizes, n_shards), sizes, n_shards).tolist()


def test_largest_differencing_matches_worked_examples():
    # Greedily assigning each item to the smaller shard would give 17 and 13.
    assert compute_shard_sizes([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_shard_sizes([8, 7, 6, 5, 4], 3) == [11, 11, 8]
    assert compute_shard_sizes([5, 5], 4) == [5, 5, 0, 0]


@given(st.lists(st.integers(1, 1000), min_size=1))
def test_two_shard_imbalance_matches_reference_differencing(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    larger, smaller = compute_shard_sizes(sizes, 2)
    assert larger - smaller == remaining[0]


@pytest.mark.parametrize("huge", [[], [900_000, 700_000], [5_000_000]])
def test_batched_balancing_handles_skewed_group_sizes(spark, huge):
    rng = random.Random(1)
    sizes = huge + [rng.randrange(1, 5000) for _ in range(4000)]
    assignments = collect_sorted_rows(
        balance_groups(
            create_local_table(spark, list(enumerate(sizes)), "group long, size long"),
            8,
            batch_groups=200,
        )
    )
    assert [group for group, _ in assignments] == list(range(len(sizes)))
    shard_sizes = sorted(np.bincount([shard for _, shard in assignments], sizes, 8))
    if max(sizes) > sum(sizes) / 8:
        assert shard_sizes.pop() == max(sizes)
    assert shard_sizes[-1] - shard_sizes[0] <= 100


def test_sample_has_balanced_shards_colocated_duplicates_and_contiguous_slots(
    spark, medium_dir
):
    assignments = (
        balanced_shards(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(assignments["size"]) == [
        len(text.encode()) + 1 for text in assignments.text
    ]
    assert list(assignments.text_crc32) == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    assert (assignments.groupby("text").shard.nunique() == 1).all()
    assert np.ptp(np.bincount(assignments.shard, assignments["size"], 8)) <= 20
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_edge_case_assignments_are_independent_of_input_partitioning(spark):
    docs = make_edge_case_documents(spark)
    sharded = shard_documents(docs)
    assert_columns_preserved(sharded.drop("shard", "slot"), docs)
    assignments = collect_sorted_rows(sharded, "shard", "slot", "doc_id", "text")
    assert assignments == collect_sorted_rows(
        shard_documents(sharded.coalesce(1)), "shard", "slot", "doc_id", "text"
    )
    assert len({row[:2] for row in assignments}) == docs.count()
    assert len({shard for shard, _, _, text in assignments if not text}) == 1
    assert shard_documents(docs.limit(0)).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, [generate_text(i, i) for i in range(60)]), 3),
        f"{tmp_path}/shards",
    )
    shard_dirs = sorted(tmp_path.glob("shards/shard=*"))
    slots = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert len(slots) == 3 and sum(map(len, slots)) == 60
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
