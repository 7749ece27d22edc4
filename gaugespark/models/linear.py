"""Fit a single ridge regression model across the whole network."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_ridge_regression(
    training: DataFrame, features: Sequence[str], target: str, ridge: float
) -> Column:
    """Fit ``target`` by ridge regression in one aggregation, and return the prediction as a column expression.

    ``features`` and ``target`` are non-null SQL expressions. The target is the residual of a baseline model.
    In addition to ``ridge``, the penalty adds one pseudo-observation with zero residual per feature, so smaller
    training sets shrink the prediction further towards zero.
    """
    num_features = len(features)
    terms_df = training.selectExpr(
        *(f"double({term}) AS x{i}" for i, term in enumerate((*features, target)))
    )
    upper_indices = np.triu_indices(num_features + 1)
    row_count, *means = terms_df.selectExpr(
        "count(*)", *(f"nvl(avg(x{i} * x{j}), 0)" for i, j in zip(*upper_indices))
    ).first()
    moments = np.zeros((num_features + 1, num_features + 1))
    moments[upper_indices] = moments.T[upper_indices] = means

    xtx = moments[:num_features, :num_features]
    xty = moments[:num_features, num_features]
    scales = np.where(xtx.diagonal() > 0, xtx.diagonal(), 1)
    weights = np.linalg.solve(
        xtx + np.diag(scales * (ridge + num_features / max(row_count, 1))), xty
    )
    return expr(
        " + ".join(
            f"{weight!r}D * ({term})"
            for weight, term in zip(weights.tolist(), features)
        )
    )
