"""Robust seasonal curve fitting for a daily series, resistant to faults that last many weeks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_YEAR = 365.25
_IRLS_ITERATIONS = 12
# Residuals of at least this multiple of the median absolute residual get zero weight in the next iteration.
_BIWEIGHT_CUTOFF = 7
# Penalties for the intercept, trend, and annual and semiannual harmonics. They prevent overfitting on short series.
_RIDGE_PENALTIES = np.diag([1e-9, 1e-2, 1e-1, 1e-1, 3, 3])


def fit_seasonal_curve(days: Column, values: Column) -> Column:
    """Return the fitted value for each day, given arrays of day numbers and nullable values.

    The model is a linear trend plus two harmonics, fitted with Tukey's biweight. The fit is initialised at the
    median, so a run of extreme outliers gets no weight as long as it covers less than half of the series.
    """

    def fit_batch(days: pa.Array, values: pa.Array) -> pa.Array:
        series_batch = zip(
            days.to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [_fit_robust_harmonics(*series) for series in series_batch],
            pa.list_(pa.float64()),
        )

    return arrow_udf(fit_batch, "array<double>")(days, values)


def _fit_robust_harmonics(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_finite = np.isfinite(values)
    if not is_finite.any():
        return np.zeros(len(days))
    years = (days - np.median(days)) / _DAYS_PER_YEAR
    harmonics = (
        trig_func(2 * np.pi * frequency * years)
        for frequency in (1, 2)
        for trig_func in (np.sin, np.cos)
    )
    features = np.column_stack([np.ones(len(days)), years, *harmonics])

    median = np.median(values[is_finite])
    design = features[is_finite]
    targets = values[is_finite] - median
    coefficients = np.zeros(len(_RIDGE_PENALTIES))
    for _ in range(_IRLS_ITERATIONS):
        residuals = np.abs(targets - design @ coefficients)
        if not (cutoff := _BIWEIGHT_CUTOFF * np.median(residuals)):
            break
        weighted = design.T * (1 - np.minimum(residuals / cutoff, 1) ** 2) ** 2
        coefficients = np.linalg.solve(
            weighted @ design + _RIDGE_PENALTIES, weighted @ targets
        )
    return median + features @ coefficients
