"""Robust regression of ``y = factor * (x - zero_level) ** exponent`` on a compact summary of a gauge's readings."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Search grid for the zero level: depths below the 20th percentile of x, in units of its 20th-80th percentile range.
_DEPTH_GRID = np.geomspace(0.02, 60.0, 48)
_EXPONENT_BOUNDS = (0.05, 8.0)
# Cauchy loss scale for each iteration, tightened gradually: the residual in ln y at which a point's weight halves.
_TOLERANCES = (0.5, 0.2, 0.1, 0.05, 0.05, 0.05)


def fit_power_law(x: Column, log_y: Column, weights: Column) -> Column:
    """Fit three equal-length arrays and return a struct of finite ``factor``, ``zero_level`` and ``exponent``."""
    field_names = ("factor", "zero_level", "exponent")

    def fit_batch(xs: pa.Array, ys: pa.Array, ws: pa.Array) -> pa.Array:
        rows = zip(
            *(arrays.to_numpy(zero_copy_only=False) for arrays in (xs, ys, ws)),
            strict=True,
        )
        return pa.array(
            [_fit(*row) for row in rows],
            pa.struct([(name, pa.float64()) for name in field_names]),
        )

    return arrow_udf(fit_batch, ", ".join(f"{name} double" for name in field_names))(
        x, log_y, weights
    )


def _fit(
    x: np.ndarray, log_y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Grid-search the zero level, fitting log-log lines initialised from quantiles by IRLS with Cauchy loss."""
    (x_low, x_high), (y_low, y_high) = (
        np.quantile(values, [0.2, 0.8], weights=weights, method="inverted_cdf")
        for values in (x, log_y)
    )
    spread = max(x_high - x_low, 1e-3, 1e-9 * abs(x_low))
    depths = spread * _DEPTH_GRID[:, None]
    log_x = np.log(np.maximum(x - x_low + depths, 1e-3 * depths))
    slope = np.clip((y_high - y_low) / np.log1p(spread / depths), *_EXPONENT_BOUNDS)
    intercept = y_low - slope * np.log(depths)

    for tolerance in _TOLERANCES:
        robust_weights = weights / (
            1 + ((log_y - intercept - slope * log_x) / tolerance) ** 2
        )
        robust_weights /= robust_weights.sum(axis=1, keepdims=True)
        mean_x, mean_y = (
            (robust_weights * values).sum(axis=1, keepdims=True)
            for values in (log_x, log_y)
        )
        variance = (robust_weights * (log_x - mean_x) ** 2).sum(axis=1, keepdims=True)
        covariance = (robust_weights * (log_x - mean_x) * (log_y - mean_y)).sum(
            axis=1, keepdims=True
        )
        slope = np.clip(covariance / np.maximum(variance, 1e-18), *_EXPONENT_BOUNDS)
        intercept = mean_y - slope * mean_x

    loss = (
        weights * np.log1p(((log_y - intercept - slope * log_x) / _TOLERANCES[-1]) ** 2)
    ).sum(axis=1)
    best = np.argmin(loss)
    return (
        float(np.exp(np.clip(intercept[best, 0], -700, 700))),
        float(x_low - depths[best, 0]),
        float(slope[best, 0]),
    )
