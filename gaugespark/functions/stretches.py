"""Segmentation of sorted readings into maximal stretches whose values stay within a tolerance.

Spark sorts the rows into groups of bounded size. Each Arrow batch is then split with vectorised operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per stretch: first and last reading, min and max value, and flags for the first and last stretch of a group.
STRETCH_SCHEMA = (
    "point_id long, allowance double, first_t long, first_value double, last_t long, last_value double, "
    "low double, high double, opens boolean, closes boolean"
)

_ColumnArrays = dict[str, np.ndarray]


def split_into_stretches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Split each block into stretches whose values span at most ``tolerance`` times the record's value range.

    Rows must be sorted by ``point_id``, ``block``, ``t`` and ``value``. Duplicate timestamps keep the last row. If a
    block covers only part of a record, the record's value range must be supplied in a ``range`` column.
    """
    for columns, is_group_start in _iter_complete_groups(batches, "block"):
        keep_mask = np.append(is_group_start[1:] | (np.diff(columns["t"]) > 0), True)
        group_ids = np.cumsum(is_group_start)[keep_mask] - 1
        point_id, t, value = (
            columns[name][keep_mask] for name in ("point_id", "t", "value")
        )
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        block_range = np.maximum.reduceat(value, group_starts) - np.minimum.reduceat(
            value, group_starts
        )
        allowance = tolerance * (
            columns["range"][keep_mask]
            if "range" in columns
            else block_range[group_ids]
        )
        endpoints = {
            "first_t": t,
            "first_value": value,
            "last_t": t,
            "last_value": value,
        }
        yield _merge_adjacent_stretches(
            {
                "point_id": point_id,
                "allowance": allowance,
                **endpoints,
                "low": value,
                "high": value,
            },
            group_ids,
        )


def join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent stretches while their combined value range is within the allowance.

    Rows must be sorted by ``point_id``, ``chain`` and time.
    """
    for stretches, is_group_start in _iter_complete_groups(batches, "chain"):
        yield _merge_adjacent_stretches(stretches, np.cumsum(is_group_start) - 1)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[_ColumnArrays, np.ndarray]]:
    """Yield column arrays for one or more complete groups at a time, with a mask of each group's first row."""
    buffered = None
    for batch in batches:
        table = (
            pa.Table.from_batches([batch])
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)])
        )
        columns, is_group_start = _to_columns_with_group_starts(table, key)
        last_start = np.flatnonzero(is_group_start)[-1]
        buffered = table[last_start:].combine_chunks()
        if last_start:
            yield {
                name: values[:last_start] for name, values in columns.items()
            }, is_group_start[:last_start]
    if buffered is not None:
        yield _to_columns_with_group_starts(buffered, key)


def _to_columns_with_group_starts(
    table: pa.Table, key: str
) -> tuple[_ColumnArrays, np.ndarray]:
    columns = {name: table[name].to_numpy() for name in table.column_names}
    return columns, np.append(
        True, (np.diff(columns["point_id"]) != 0) | (np.diff(columns[key]) != 0)
    )


def _merge_adjacent_stretches(
    stretches: _ColumnArrays, group_ids: np.ndarray
) -> pa.RecordBatch:
    """Greedily merge consecutive stretches within each group, from left to right."""
    size = len(group_ids)
    group_ends = np.cumsum(np.bincount(group_ids))[group_ids]
    # Each stretch starts where the previous one ends. Pointer jumping doubles the number of known starts per iteration.
    starts, jump = np.array([0]), np.append(_reach(stretches, group_ends), size)
    while starts[-1] < size:
        starts, jump = np.append(starts, jump[starts]), jump[jump]
    starts = starts[starts < size]
    ends = np.append(starts[1:], size)
    is_group_end = ends == group_ends[starts]
    return pa.record_batch(
        {
            **{
                name: stretches[name][starts]
                for name in ("point_id", "allowance", "first_t", "first_value")
            },
            **{name: stretches[name][ends - 1] for name in ("last_t", "last_value")},
            "low": np.minimum.reduceat(stretches["low"], starts),
            "high": np.maximum.reduceat(stretches["high"], starts),
            "opens": np.roll(is_group_end, 1),
            "closes": is_group_end,
        }
    )


def _reach(stretches: _ColumnArrays, group_ends: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of the longest merged stretch that starts at each row.

    Uses a vectorised binary search over a sparse table of range minima and maxima.
    """
    low = stretches["low"]
    high = stretches["high"]
    allowance = stretches["allowance"]
    sparse_table = []
    width = 1
    lows = low
    highs = high
    while (highs - lows <= allowance[: len(lows)]).any():
        sparse_table.append((width, lows, highs))
        lows = np.minimum(lows[:-width], lows[width:])
        highs = np.maximum(highs[:-width], highs[width:])
        width *= 2

    ends = np.arange(1, len(low) + 1)
    for width, lows, highs in reversed(sparse_table):
        new_low = np.minimum(low, lows.take(ends, mode="clip"))
        new_high = np.maximum(high, highs.take(ends, mode="clip"))
        can_extend = (ends + width <= group_ends) & (new_high - new_low <= allowance)
        ends = ends + width * can_extend
        low = np.where(can_extend, new_low, low)
        high = np.where(can_extend, new_high, high)
    return ends
