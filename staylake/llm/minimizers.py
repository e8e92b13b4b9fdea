"""Split texts into overlapping fragments so that identical byte windows fall into fragments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its shorter substrings, which depends only on the window.
Consecutive windows usually share an anchor and form one fragment (Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004). Every window belongs to exactly one fragment.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_FIELDS = {
    "start": pa.int32(),
    "length": pa.int32(),
    "anchor": pa.int64(),
    "sightings": pa.int32(),
}
_ROW_TYPE = "array<struct<start: int, length: int, anchor: long, sightings: int>>"

# Scan texts in chunks so that positions fit in the low bits, below the hash bits that select the anchor.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_FRAGMENT_WINDOWS = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def split_into_fragments(data: Column, window_size: int, anchor_length: int) -> Column:
    """Split a binary column into fragments with `start`, `length` and `anchor`. Values shorter than a window yield none.

    `sightings` counts the positions in a fragment selected as its anchor. If it is 1, all its windows are distinct.
    """

    @arrow_udf(_ROW_TYPE)
    def split_batch(texts: pa.Array) -> pa.Array:
        fragments = [np.empty((len(_FIELDS), 0), np.int64)]
        offsets = [0]
        for text in texts:
            content = np.frombuffer(text.as_buffer(), np.uint8)
            offsets.append(offsets[-1])
            for start in range(0, len(content) - window_size + 1, _CHUNK_SIZE):
                fragments.append(
                    _fragment_chunk(
                        content[start : start + _CHUNK_SIZE + window_size - 1],
                        start,
                        window_size,
                        anchor_length,
                    )
                )
                offsets[-1] += fragments[-1].shape[1]
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(
                np.hstack(fragments), _FIELDS.values(), strict=True
            )
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(_FIELDS))
        )

    return split_batch(data)


def _fragment_chunk(
    content: np.ndarray, offset: int, window_size: int, anchor_length: int
) -> np.ndarray:
    hashes = _rolling_reduce(content.astype(np.uint64), anchor_length, _mix_hashes)
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(
        packed_keys, window_size - anchor_length + 1, np.minimum
    )
    change_points = _find_run_starts(minimizers)
    anchors = hashes[minimizers[change_points] & _POSITION_MASK]

    # In periodic text the anchor changes position but not value. Keep such a run in one fragment, up to a size limit.
    run_starts = np.zeros_like(change_points)
    run_starts[_find_run_starts(anchors)] = change_points[_find_run_starts(anchors)]
    start_indices = _find_run_starts(
        change_points
        - (change_points - np.maximum.accumulate(run_starts)) % _MAX_FRAGMENT_WINDOWS
    )
    bounds = np.append(change_points[start_indices], len(minimizers))
    anchor_counts = np.append(start_indices[1:], len(change_points)) - start_indices
    lengths = bounds[1:] - bounds[:-1] + window_size - 1
    return np.array(
        (
            bounds[:-1] + offset,
            lengths,
            anchors[start_indices].view(np.int64),
            anchor_counts,
        )
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the width that each entry covers."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> _SHIFT
    mixed += right
    return mixed


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.concatenate(([True], values[1:] != values[:-1])).nonzero()[0]
