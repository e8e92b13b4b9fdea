"""Assign documents to shards of similar byte size using Karmarkar-Karp differencing, keeping identical texts together.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest
spread are merged, pairing the largest shard of one with the smallest of the other, until only one remains.

Each task processes a bounded batch. If the groups exceed one batch, each batch is first partitioned into a few
balanced bundles, which become the groups of the next round. One batch per round passes directly to the final
round, which then has items of all sizes to balance the bundles and any oversized group.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from staylake.llm.corpus import read_table, row_key, text_or_empty
from staylake.llm.staging import prepare_lookup_table
from staylake.storage import materialise

NUM_SHARDS = 8
GROUPS_PER_BATCH = 4096


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards. They are balanced by bytes, so a ninth would require resharding."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, columns=["doc_id", "text_crc32"]).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Add `shard` and `slot` columns to every row, replacing any existing columns with those names."""
    return assign_shards(docs.drop("shard", "slot"), num_shards).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new directory per shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_shards(
    docs: DataFrame,
    num_shards: int = NUM_SHARDS,
    *,
    columns: Sequence[str] = ("*",),
    batch_groups: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Return each row's `columns` as a `row` struct with its `size`, `shard` and `slot` (contiguous from 0 per shard).

    The size is the text's UTF-8 byte length plus one for a separator. Null and empty texts form one group. Slots
    are ordered by a hash of id and text, so row order is pseudorandom and independent of input partitioning.
    Duplicate rows get consecutive slots. With fewer groups than shards, the last shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = materialise(
        docs.select(
            struct(*columns).alias("row"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            xxhash64(text_or_empty()).alias("group"),
            xxhash64(row_key()).alias("ticket"),
            spark_partition_id().alias("salt"),
        )
    )
    # A run is a set of duplicate rows in one input partition. Salting spreads heavily duplicated rows across tasks.
    run_keys = ["group", "ticket", "salt"]
    groups = materialise(rows.groupBy("group").agg(F.sum("size").alias("size")))
    runs = (
        rows.groupBy(run_keys)
        .count()
        .join(balance_groups(groups, num_shards, batch_groups), "group")
    )
    assigned_rows = rows.join(
        materialise(_compute_slot_offsets(runs, cells=math.isqrt(rows.count()) + 1)),
        run_keys,
    )
    offset_in_run = row_number().over(Window.partitionBy(run_keys).orderBy("salt")) - 1
    return assigned_rows.select(
        "row", "size", "shard", (col("first_slot") + offset_in_run).alias("slot")
    )


def balance_groups(
    groups: DataFrame, num_shards: int, batch_groups: int = GROUPS_PER_BATCH
) -> DataFrame:
    """Assign each group to a single `shard`. Each input row needs a unique integer `group` and a `size`."""
    bundles_per_batch = 2 * num_shards
    batch_groups = max(batch_groups, 4 * bundles_per_batch)
    pending = groups.select("group", "size", lit(0).alias("round"))
    bundle_mappings = []
    final_batches = []
    while (num_pending := pending.count()) > batch_groups:
        batched = pending.withColumn(
            "batch",
            pmod(xxhash64("group", "round"), math.ceil(num_pending / batch_groups)),
        )
        final_batches.append(batched.filter(col("batch") == 0))
        partitioned = _partition_batches(
            batched.filter(col("batch") > 0), bundles_per_batch
        )
        bundle_mappings.append(
            materialise(
                partitioned.withColumn(
                    "bundle", col("batch") * bundles_per_batch + col("part")
                )
            )
        )
        pending = (
            bundle_mappings[-1]
            .groupBy(col("bundle").alias("group"))
            .agg(F.sum("size").alias("size"))
        )
        pending = pending.withColumn("round", lit(len(bundle_mappings)))

    final_batches.append(pending.withColumn("batch", lit(0).cast("long")))
    final_assignments = materialise(
        _partition_batches(reduce(DataFrame.union, final_batches), num_shards)
    )

    def get_round_assignments(round_number: int) -> DataFrame:
        return final_assignments.filter(col("round") == round_number).select(
            "group", col("part").alias("shard")
        )

    assignments = get_round_assignments(len(bundle_mappings))
    for round_number, mapping in reversed(list(enumerate(bundle_mappings))):
        inherited = mapping.join(
            assignments.withColumnRenamed("group", "bundle"), "bundle"
        ).select("group", "shard")
        assignments = inherited.union(get_round_assignments(round_number))
    return assignments


def largest_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Return each item's part index, with part 0 the largest. Partial partitions store only their non-empty parts."""
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Pair in reverse order: each side's largest parts pair with the other's empty parts, and the rest are merged.
        left_unpaired = num_parts - len(right)
        right_unpaired = num_parts - len(left)
        combined = left[:left_unpaired] + right[:right_unpaired]
        for left_part, right_part in zip(
            left[left_unpaired:], reversed(right[right_unpaired:]), strict=True
        ):
            shorter, longer = sorted((left_part[1], right_part[1]), key=len)
            longer.extend(shorter)
            combined.append((left_part[0] + right_part[0], longer))
        combined.sort(key=lambda part: -part[0])
        min_size = combined[-1][0] if len(combined) == num_parts else 0
        heapq.heappush(heap, (min_size - combined[0][0], tiebreaker, combined))

    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, items) in enumerate(heap[0][2] if heap else ()):
        assignments[items] = part
    return assignments


def _partition_batches(groups: DataFrame, num_parts: int) -> DataFrame:
    def partition_batch(batch: pa.Table) -> pa.Table:
        ordered = batch.sort_by([("round", "ascending"), ("group", "ascending")])
        return ordered.append_column(
            "part",
            pa.array(largest_differencing(ordered["size"].to_pylist(), num_parts)),
        )

    return groups.groupBy("batch").applyInArrow(
        partition_batch, "group long, size long, round int, batch long, part int"
    )


def _compute_slot_offsets(runs: DataFrame, cells: int) -> DataFrame:
    """Compute each run's `first_slot` with prefix sums within and across `cells` hash buckets, so no task sorts a shard."""

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    cell_keys = ["shard", "cell"]
    runs = materialise(runs.withColumn("cell", pmod("ticket", cells)))
    cell_counts = runs.groupBy(cell_keys).agg(F.sum("count").alias("count"))
    offsets = cell_counts.select(
        *cell_keys,
        count_preceding_rows(Window.partitionBy("shard").orderBy("cell")).alias(
            "offset"
        ),
    )
    offset_in_cell = count_preceding_rows(
        Window.partitionBy(cell_keys).orderBy("ticket", "group", "salt")
    )
    return runs.join(prepare_lookup_table(offsets), cell_keys).select(
        "group",
        "ticket",
        "salt",
        "shard",
        (col("offset") + offset_in_cell).alias("first_slot"),
    )
