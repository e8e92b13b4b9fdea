"""Build a shard's Burrows-Wheeler transform (BWT), or merge the BWTs of several shards, within a single task.

A BWT has one row per suffix of its strings, in sorted order, and stores the byte preceding each. Every string
ends in a unique terminator that sorts before all bytes, so common prefixes never cross string boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_TERMINATOR = -1
_KEY_LIMIT = 1 << 63


class BurrowsWheelerTransform(NamedTuple):
    """A shard's BWT: each row's `preceding` byte and, in `starts`, each string's first row (preceded by a terminator)."""

    preceding: np.ndarray
    starts: np.ndarray


class MergedTransform(NamedTuple):
    """The merged BWT of several shards, with rows numbered consecutively across shards.

    `interleave` lists the rows in merged order, and `common` is a lower bound on each row's longest common prefix
    (LCP) with the next, in bytes. `successor` maps a row to the row of the suffix that is one byte shorter.
    """

    interleave: np.ndarray
    common: np.ndarray
    successor: np.ndarray
    starts: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Build a shard's BWT by sorting its suffixes with prefix doubling. Each round sorts only the tied suffixes."""
    text = np.frombuffer(b"\0".join((*strings, b"")), np.uint8)
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = text.astype(np.int64) + len(strings)
    symbols[ends] = np.arange(len(strings))

    # The initial sort key packs as many symbols as fit into 63 bits alongside a position.
    symbol_bits = (len(strings) + 255).bit_length()
    depth = max((63 - len(text).bit_length()) // symbol_bits, 1)
    keys = sum(
        np.roll(symbols, -offset) << symbol_bits * (depth - 1 - offset)
        for offset in range(depth)
    )
    rank = np.empty(len(text), np.int64)
    tied_suffixes = rows = np.arange(len(text))
    while len(tied_suffixes):
        order = _argsort(keys)
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[tied_suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_suffixes = tied_suffixes[tied_indices]
        rows = rows[tied_indices]
        keys = rank[tied_suffixes] * len(text) + rank[tied_suffixes + depth]
        depth *= 2

    preceding = np.empty_like(text)
    preceding[rank] = np.roll(text, 1)
    return BurrowsWheelerTransform(
        preceding, rank[np.concatenate(([0], ends[:-1] + 1))]
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedTransform:
    """Interleave the shards' rows until they are sorted by their first `depth` bytes.

    Rows with equal prefixes form a block. Each round splits a block by the blocks of its rows' successors (Holt
    and McMillan, "Merging of multi-string BWTs", 2014), and the last round in which two adjacent rows share a block
    bounds their LCP (Egidi and Manzini, 2017). With prefix doubling, a depth of 200 bytes takes seven rounds.
    Row order within a shard is preserved, so each round only merges sorted runs.
    """
    first_bytes, successor, starts = _build_successor_links(shards)
    is_terminator = first_bytes == _TERMINATOR
    symbols = np.where(
        is_terminator,
        np.cumsum(is_terminator) - 1,
        first_bytes.astype(np.int64) + len(starts),
    )
    lcp = np.zeros(len(symbols) - 1, np.min_scalar_type(depth))
    block_ids = np.empty(len(symbols), np.int32)
    sorted_block_ids = np.zeros(len(symbols), np.int32)

    def refine_blocks(keys: np.ndarray, prefix_length: int) -> np.ndarray:
        interleave = np.argsort(keys, kind="stable")
        sorted_keys = keys.take(interleave)
        is_boundary = sorted_keys[1:] != sorted_keys[:-1]
        np.maximum(lcp, ~is_boundary * lcp.dtype.type(prefix_length), out=lcp)
        np.cumsum(is_boundary.astype(np.int32), out=sorted_block_ids[1:])
        block_ids[interleave] = sorted_block_ids
        return interleave

    prefix_length, jump_table = 1, successor.astype(np.int32)
    interleave = refine_blocks(symbols, prefix_length)
    for bit in f"{depth:b}"[1:]:
        num_blocks = int(sorted_block_ids[-1]) + 1
        keys, jump_table, prefix_length = (
            block_ids * np.int64(num_blocks) + block_ids.take(jump_table),
            jump_table.take(jump_table),
            2 * prefix_length,
        )
        if bit == "1":
            # Prepend one more byte in the same round, unless the keys would overflow 63 bits.
            key_range = num_blocks**2
            if key_range * (len(starts) + 256) >= _KEY_LIMIT:
                refine_blocks(keys, prefix_length)
                keys, key_range = block_ids, len(block_ids)
            keys, jump_table, prefix_length = (
                symbols * key_range + keys.take(successor),
                jump_table.take(successor),
                prefix_length + 1,
            )
        interleave = refine_blocks(keys, prefix_length)
    return MergedTransform(interleave, lcp, successor, starts)


def find_repeated_runs(
    merged: MergedTransform,
    length: int,
    substring_counts: np.ndarray,
    copy_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each run of offsets where a repeated substring of `length` begins.

    String i has `substring_counts[i]` substrings of that length and represents `copy_counts[i]` identical strings.
    An interval of rows sharing a prefix of that length is repeated if it represents at least two occurrences.
    """
    interval_ids = np.empty(len(merged.interleave), np.int64)
    interval_ids[merged.interleave] = np.cumsum(
        np.concatenate(([True], merged.common < length))
    )

    # Traverse all strings at once. Offsets map to consecutive slots, with a padding slot on each side of a string.
    first_slots = np.cumsum(substring_counts + 1) - substring_counts
    slot_intervals = np.zeros(first_slots[-1] + substring_counts[-1] + 1, np.int64)
    weights = np.zeros(len(slot_intervals))
    string_ids = np.arange(len(substring_counts))
    rows = merged.starts
    for offset in range(substring_counts.max()):
        is_active = substring_counts[string_ids] > offset
        string_ids = string_ids[is_active]
        rows = rows[is_active]
        slots = first_slots[string_ids] + offset
        slot_intervals[slots], weights[slots], rows = (
            interval_ids[rows],
            copy_counts[string_ids],
            merged.successor[rows],
        )

    run_starts, run_ends = (
        np.flatnonzero(
            np.diff(np.bincount(slot_intervals, weights)[slot_intervals] > 1)
        )
        .reshape(-1, 2)
        .T
        + 1
    )
    run_string_ids = np.searchsorted(first_slots, run_starts, side="right") - 1
    return (
        run_string_ids,
        run_starts - first_slots[run_string_ids],
        run_ends - first_slots[run_string_ids],
    )


def _build_successor_links(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, ...]:
    """Return each row's first byte and successor, and each string's first row. A terminator is its own successor."""
    shard_arrays, row_offset = [], 0
    for shard in shards:
        preceding = shard.preceding.astype(np.int16)
        preceding[shard.starts] = _TERMINATOR
        successor = np.argsort(preceding, kind="stable")
        first_bytes = preceding[successor]
        successor[: len(shard.starts)] = np.arange(len(shard.starts))
        shard_arrays.append(
            (first_bytes, successor + row_offset, shard.starts + row_offset)
        )
        row_offset += len(preceding)
    return tuple(map(np.concatenate, zip(*shard_arrays, strict=True)))


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort `keys`. Packing key and index together is twice as fast when both fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1
