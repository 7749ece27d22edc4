"""Batched non-negative least squares. Spark aggregates each small model's normal equations and NumPy solves them."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 2_000


def cross_products(feature_cols: Sequence[str], target_col: str) -> Column:
    """Aggregate the sufficient statistics of a regression: the sum of products for each pair of columns."""
    pairs = combinations_with_replacement([*feature_cols, target_col], 2)
    return expr(
        f"array({', '.join(f'sum({left} * {right})' for left, right in pairs)})"
    )


def fit_non_negative_least_squares(products: Column, n_features: int) -> Column:
    """Fit the non-negative weights that minimise squared error, given the output of :func:`cross_products`."""

    def solve_batch(batch: pa.Array) -> pa.Array:
        sums = np.nan_to_num(
            batch.flatten().to_numpy(zero_copy_only=False), posinf=0
        ).reshape(len(batch), -1)
        moments, (rows, columns) = np.empty(
            (len(batch), n_features + 1, n_features + 1)
        ), np.triu_indices(n_features + 1)
        moments[:, rows, columns] = moments[:, columns, rows] = sums
        return pa.array(
            list(_coordinate_descent(moments[:, :-1, :-1], moments[:, :-1, -1])),
            pa.list_(pa.float64()),
        )

    return arrow_udf(solve_batch, "array<double>")(products)


def _coordinate_descent(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Run projected coordinate descent, vectorised over all regressions in a batch."""
    weights = np.zeros_like(xty)
    diagonal = np.einsum("nii->ni", gram)
    inverse_diagonal = np.divide(
        1, diagonal, out=np.zeros_like(xty), where=diagonal > 0
    )
    for j in list(range(xty.shape[1])) * _MAX_ITERATIONS:
        negative_gradient = xty[:, j] - np.einsum("ni,ni->n", gram[:, j], weights)
        weights[:, j] = np.maximum(
            weights[:, j] + negative_gradient * inverse_diagonal[:, j], 0
        )
    return weights
