"""Theil-Sen slope estimation for a series, in bounded memory and without exploding pairs into rows.

For a short series, all pairwise slopes are computed in one small array. For a long one, the number of slopes below
``s`` equals the number of inversions in ``y - s * x``, which are counted in one pass by sorted insertion, and
bisection on ``s`` finds the median.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of slopes held in memory (4 MB).
_MAX_PAIRWISE_SLOPES = 500_000
# Convergence tolerance for bisection, at the level of floating-point error in the inputs.
_RESOLUTION = 1e-15


def theil_sen(x: Column, y: Column) -> Column:
    """Return the median pairwise ``slope`` and the Mann-Kendall ``score`` (increasing minus decreasing pairs).

    Requires at least two points, with ``x`` strictly increasing.
    """

    def compute_trends(xs: pa.Array, ys: pa.Array) -> pa.Array:
        rows = zip(
            xs.to_numpy(zero_copy_only=False),
            ys.to_numpy(zero_copy_only=False),
            strict=True,
        )
        trends = [
            (_median_slope(x - x[0], y), _count_inversions(-y) - _count_inversions(y))
            for x, y in rows
        ]
        return pa.array(
            trends, pa.struct([("slope", pa.float64()), ("score", pa.int64())])
        )

    return arrow_udf(compute_trends, "slope double, score long")(x, y)


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the later value is strictly less than the earlier one."""
    seen: list[float] = []
    count = 0
    for value in values.tolist():
        index = bisect_right(seen, value)
        count += len(seen) - index
        seen.insert(index, value)
    return count


def _median_slope(x: np.ndarray, y: np.ndarray) -> float:
    num_pairs = len(x) * (len(x) - 1) // 2
    if num_pairs <= _MAX_PAIRWISE_SLOPES:
        i, j = np.triu_indices(len(x), 1)
        return float(np.median((y[j] - y[i]) / (x[j] - x[i])))
    return float(
        np.mean(
            [
                _select_kth_slope(x, y, rank)
                for rank in {(num_pairs + 1) // 2, num_pairs // 2 + 1}
            ]
        )
    )


def _select_kth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    # The min and max slopes always occur between adjacent points. Testing zero first keeps a zero slope exact.
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    mid = min(max(0.0, low), high)
    while high - low > _RESOLUTION * max(1.0, abs(mid)):
        if _count_inversions(y - mid * x) < rank:
            low = mid
        else:
            high = mid
        mid = (low + high) / 2
    return low
