"""Forecast next-day river flow from recent flow, water level and rainfall."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    tanh,
    unix_date,
)

from gaugespark.models.linear import fit_ridge_regression
from gaugespark.scaling.lineage import materialize

# All features are ratios or depths, so one model applies to rivers of any size, including those not seen in training.
_FEATURE_EXPRS = (
    "1",
    "greatest(change, 0)",
    "least(change, 0)",
    "greatest(change - 0.5, 0)",
    "least(change + 0.5, 0)",
    "greatest(above_week, 0)",
    "least(above_week, 0)",
    "above_low",
    "rain",
    "rain * above_low",
    "earlier_rain",
    "level_change",
)

# Changes beyond a factor of e**3 are sensor faults, and would dominate a least-squares fit.
_MAX_CHANGE = 3.0


def forecast_flow(site_days: DataFrame, first_date: dt.date | str) -> DataFrame:
    """Train on the days before ``first_date`` and produce one-day-ahead forecasts from that date onwards.

    The model predicts the log ratio of each day's flow to the previous day's flow.
    """
    examples = materialize(_build_examples(site_days))
    is_future = col("date") >= lit(str(first_date)).cast("date")
    ratio = exp(
        _clip_to_range(
            fit_ridge_regression(
                examples.filter(~is_future), _FEATURE_EXPRS, "outcome", ridge=1e-3
            )
        )
    )
    return examples.filter(is_future).select(
        "ext_site_id",
        "date",
        "flow",
        "previous_flow",
        (col("previous_flow") * ratio).alias("predicted_flow"),
    )


def _clip_to_range(value: Column) -> Column:
    """Clip the value to ``[-_MAX_CHANGE, _MAX_CHANGE]``, replacing null with zero."""
    return least(
        greatest(coalesce(value, lit(0.0)), lit(-_MAX_CHANGE)), lit(_MAX_CHANGE)
    )


def _build_examples(site_days: DataFrame) -> DataFrame:
    site_window = Window.partitionBy("ext_site_id").orderBy("day")

    def lag_by_days(col_name: str, days: int) -> Column:
        return F.max(col_name).over(site_window.rangeBetween(-days, -days))

    days = site_days.withColumns({"day": unix_date("date"), "log_flow": log("flow")})
    prev_log_flow = lag_by_days("log_flow", 1)
    model_columns = {
        "outcome": col("log_flow") - prev_log_flow,
        "change": prev_log_flow - lag_by_days("log_flow", 2),
        "above_week": prev_log_flow
        - avg("log_flow").over(site_window.rangeBetween(-7, -1)),
        "above_low": prev_log_flow
        - F.min("log_flow").over(site_window.rangeBetween(-14, -1)),
        "level_change": tanh(
            lag_by_days("water_level", 1) - lag_by_days("water_level", 2)
        ),
        "rain": log1p(greatest(lag_by_days("rainfall", 1), lit(0.0))) / 2,
        "earlier_rain": log1p(greatest(lag_by_days("rainfall", 2), lit(0.0))) / 2,
    }
    examples = days.select(
        "ext_site_id",
        "date",
        "flow",
        lag_by_days("flow", 1).alias("previous_flow"),
        *(_clip_to_range(column).alias(name) for name, column in model_columns.items()),
    )
    return examples.filter("flow > 0 AND previous_flow > 0")
