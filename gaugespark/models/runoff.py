"""Simulate daily river flow from catchment rainfall, using a unit hydrograph fitted per gauge.

Flow is a constant baseflow plus a weighted sum of mean rainfall over several lag ranges. Single-day lags model the
flood peak, and longer ranges model its recession. Weights are non-negative, so more rain never means less flow. The
fit shuffles only sums of cross products, and the date range bounds the size of every window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from gaugespark.functions import finite_or_null
from gaugespark.functions.least_squares import (
    cross_products,
    fit_non_negative_least_squares,
)
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.tasks import materialize_in_small_tasks, repartition_by_keys

# Inclusive (min_lag, max_lag) ranges, in days before the simulated date.
RAIN_LAG_RANGES = (
    *((lag, lag) for lag in range(4)),
    *((2, max_lag) for max_lag in (4, 6, 10, 20, 40, 80)),
)

_FEATURES = [
    "constant",
    *(f"rain_{min_lag}_{max_lag}" for min_lag, max_lag in RAIN_LAG_RANGES),
]
_DAY_KEY = ["point_id", "date"]


def simulate_flows(
    flows: DataFrame, rainfall: DataFrame, min_days: int = 180
) -> DataFrame:
    """Compute each point's ``simulated_flow`` for every date with site rainfall, even outside its flow record.

    ``flows`` has ``point_id``, ``site_id``, ``date`` and ``flow``, and ``rainfall`` has one row per site and date. A
    point needs ``min_days`` days with both. The latest third of those are ``held_out`` from training and used to
    compute the Nash-Sutcliffe ``efficiency``, which is null if the held-out flow is constant.
    """
    # Lag features make each row ten times wider, so filter out sites without a flow point first.
    gauged_rainfall = join_lookup(
        rainfall, flows.select("site_id").distinct(), ["site_id"], "left_semi"
    )
    rain_features = materialize_in_small_tasks(
        _with_antecedent_rain(
            repartition_by_keys(
                gauged_rainfall.select("site_id", "date", "rainfall"), "site_id"
            )
        )
    )
    recency_window = Window.partitionBy("point_id").orderBy(desc("date"))
    point_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_day_counts = flows.join(rain_features, ["site_id", "date"]).withColumn(
        "days", count("*").over(point_window)
    )
    is_held_out = 3 * row_number().over(recency_window) <= col("days")
    paired = materialize_in_small_tasks(
        with_day_counts.withColumn("held_out", is_held_out).filter(
            col("days") >= min_days
        )
    )

    training = paired.filter("NOT held_out")
    sums = training.groupBy("point_id", "site_id").agg(
        cross_products(_FEATURES, "flow").alias("sums")
    )
    models = sums.select(
        "point_id",
        "site_id",
        fit_non_negative_least_squares(col("sums"), len(_FEATURES)).alias("weights"),
    )
    prediction = sum(col("weights")[i] * col(name) for i, name in enumerate(_FEATURES))
    simulated = join_lookup(rain_features, models, ["site_id"]).select(
        *_DAY_KEY,
        "rainfall",
        coalesce(finite_or_null(prediction), lit(0.0)).alias("simulated_flow"),
    )

    days = simulated.join(
        paired.select(*_DAY_KEY, "flow", "held_out"), _DAY_KEY, "left"
    ).fillna({"held_out": False})
    test_flow = when(col("held_out"), col("flow"))
    normalised_mse = try_divide(
        avg((col("simulated_flow") - test_flow) ** 2).over(point_window),
        var_pop(test_flow).over(point_window),
    )
    efficiency = when(
        F.max(test_flow).over(point_window) - F.min(test_flow).over(point_window)
        > 1e-6,
        1 - normalised_mse,
    )
    return days.select(
        *_DAY_KEY,
        "rainfall",
        "flow",
        "held_out",
        "simulated_flow",
        efficiency.alias("efficiency"),
    )


def _with_antecedent_rain(rainfall: DataFrame) -> DataFrame:
    """Add the mean rainfall for each lag range, imputing missing days with the site's running mean."""
    site_window = Window.partitionBy("site_id").orderBy(unix_date("date"))
    running_mean = avg("rainfall").over(site_window)

    def lagged_mean(min_lag: int, max_lag: int) -> Column:
        lag_window = site_window.rangeBetween(-max_lag, -min_lag)
        num_days = max_lag - min_lag + 1
        return (
            coalesce(F.sum("rainfall").over(lag_window), lit(0.0))
            + (num_days - count("*").over(lag_window)) * running_mean
        ) / num_days

    features = dict(
        zip(
            _FEATURES,
            [lit(1.0), *(lagged_mean(*lag_range) for lag_range in RAIN_LAG_RANGES)],
            strict=True,
        )
    )
    return rainfall.select("site_id", "date", "rainfall").withColumns(features)
