"""Arrow UDFs for recurrences, in which each step depends on the previous result.

Spark groups the rows, and each call processes a bounded segment of a single series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import accumulate, batched, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, flatten, zip_with

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _apply_array_udf(
    func: Callable[[list[float]], list[float]], arrays: Column
) -> Column:
    """Apply ``func`` to each row's array of doubles."""

    def apply_batch(batch: pa.Array) -> pa.Array:
        results = [
            func(array.tolist()) for array in batch.to_numpy(zero_copy_only=False)
        ]
        return pa.array(results, pa.list_(pa.float64()))

    return arrow_udf(apply_batch, "array<double>")(arrays)


def bucket_levels(inflows: Column, capacity: float) -> Column:
    """Simulate a bucket model that starts full, returning each day's level after net inflow and before clamping."""

    def simulate_levels(net_inflows: list[float]) -> list[float]:
        levels, level = [], capacity
        for net_inflow in net_inflows:
            level = min(max(level, 0.0), capacity) + net_inflow
            levels.append(level)
        return levels

    return _apply_array_udf(simulate_levels, inflows)


def clamped_levels(initial_level: Column, floors: Column, ceilings: Column) -> Column:
    """Return the level before each step, starting at ``initial_level`` and clamping to each floor and ceiling."""

    def apply_clamps(packed: list[float]) -> list[float]:
        bound_pairs = batched(packed[1:-2], 2)
        return list(
            accumulate(
                bound_pairs,
                lambda level, bounds: max(min(level, bounds[1]), bounds[0]),
                initial=packed[0],
            )
        )

    interleaved = flatten(
        zip_with(floors, ceilings, lambda floor, ceiling: F.array(floor, ceiling))
    )
    return _apply_array_udf(apply_clamps, array_prepend(interleaved, initial_level))


def baseflow(flows: Column, alpha: float, passes: int) -> Column:
    """Separate baseflow from consecutive daily flows with alternating forward and backward Lyne-Hollick passes."""
    gain = (1 - alpha) / 2

    def apply_filter(series: list[float]) -> list[float]:
        for _ in range(passes):
            filtered = series[:1]
            for previous, current in pairwise(series):
                filtered.append(
                    min(current, alpha * filtered[-1] + gain * (current + previous))
                )
            series = filtered[::-1]
        return series[::-1] if passes % 2 else series

    return _apply_array_udf(apply_filter, flows)
