"""Approximations of the gamma and normal distributions, accurate enough for drought indices."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

from gaugespark.functions import ColumnOrName, column

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this shape, the cube root of a gamma variable is approximately normal (Wilson and Hilferty, 1931).
_LARGE_SHAPE = 100.0
_SERIES_TERMS = 300


def estimate_gamma_shape(log_mean_ratio: ColumnOrName) -> Column:
    """Estimate the maximum-likelihood shape to 0.01% from ``ln(mean) - mean(ln)`` (Greenwood and Durand, 1960)."""
    s = column(log_mean_ratio)
    small_s_approx = 0.5000876 + 0.1648852 * s - 0.0544274 * s**2
    large_s_approx = (8.898919 + 9.059950 * s + 0.9775373 * s**2) / (
        17.79728 + 11.968477 * s + s**2
    )
    return try_divide(when(s <= 0.5772, small_s_approx).otherwise(large_s_approx), s)


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile to within 0.0005, bounded by ±8 (Abramowitz and Stegun, 26.2.23)."""
    p = column(probability)
    t = sqrt(-2 * log(greatest(least(p, 1 - p), lit(1e-15))))
    tail_quantile = t - (2.515517 + t * (0.802853 + t * 0.010328)) / (
        1 + t * (1.432788 + t * (0.189269 + t * 0.001308))
    )
    return signum(p - 0.5) * greatest(tail_quantile, lit(0.0))


def gamma_cdf(shape: Column, x: Column) -> Column:
    """Evaluate the CDF of the unit-scale gamma distribution at ``x``; null if either argument is null."""

    def evaluate_batch(shapes: pa.Array, xs: pa.Array) -> pa.Array:
        probabilities = _gamma_cdf(
            shapes.to_numpy(zero_copy_only=False), xs.to_numpy(zero_copy_only=False)
        )
        return pa.array(probabilities, from_pandas=True)

    return arrow_udf(evaluate_batch, "double")(shape, x)


def _gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    z = (np.cbrt(x / shape) - 1 + 1 / (9 * shape)) * 3 * np.sqrt(shape)
    normal_approx = _normal_cdf(z)

    # Beyond ten standard deviations the CDF is effectively 1, and the series would need ever more terms to converge.
    capped_shape = np.minimum(shape, _LARGE_SHAPE)
    capped_x = np.minimum(x, capped_shape + 10 * np.sqrt(capped_shape) + 20)
    with np.errstate(divide="ignore"):
        term = total = np.exp(
            capped_shape * np.log(capped_x) - capped_x - _log_gamma(capped_shape + 1)
        )
    for k in range(1, _SERIES_TERMS):
        term = term * capped_x / (capped_shape + k)
        total = total + term
    return np.where(shape > _LARGE_SHAPE, normal_approx, total)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 1e-7 (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    mills_ratio = t * (
        0.319381530
        + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))
    )
    tail = mills_ratio * np.exp(-(z**2) / 2) / math.sqrt(math.tau)
    return np.where(z < 0, tail, 1 - tail)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma using Stirling's series at ``x + 8``, where it is accurate to ten digits."""
    z = x + 8
    series = (
        (z - 0.5) * np.log(z)
        - z
        + math.log(math.tau) / 2
        + (1 / 12 - (1 / 360 - z**-2 / 1260) / z**2) / z
    )
    return series - sum(np.log(x + k) for k in range(8))
