"""Fit and apply rating curves, which convert water level to flow at each river gauge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    log,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from gaugespark.functions import clock, div, is_finite
from gaugespark.functions.power_law import fit_power_law
from gaugespark.scaling import timeline
from gaugespark.scaling.joins import Lookup
from gaugespark.scaling.lineage import materialize
from gaugespark.scaling.ranks import exact_median, with_row_numbers

_HOLDOUT_MODULUS = 5
# Flow bins are 2 percent wide, so even flows from 0.001 to 100,000 need fewer than a thousand bins.
_BIN_WIDTH = 0.02
# Levels at or below this value are fault codes.
_LEVEL_FAULT_CODE = -9999


def fit_rating_curves(pairs: DataFrame, min_pairs: int = 50) -> DataFrame:
    """Fit ``flow = factor * max(water_level - zero_level, 0) ** exponent`` to each point's level and flow pairs.

    Training pairs are pre-aggregated to the median level per narrow flow bin, which bounds the input size
    of each fit and removes most spikes. Every fifth pair is held out: ``test_error`` is the median relative
    error on those pairs, and ``baseline_error`` is the same metric when always predicting the median flow.
    """
    training, test = _train_test_split(pairs, min_pairs)
    curves = _fit_curves(training).withColumn(
        "test_count", div("group_rows", _HOLDOUT_MODULUS)
    )
    curves = curves.selectExpr(
        "point_id", "group_rows - test_count AS train_count", "test_count", "curve.*"
    )
    median_flows = exact_median(training, ["point_id"], "flow").withColumnRenamed(
        "flow", "usual_flow"
    )
    curve_lookup = Lookup(curves.join(median_flows, "point_id"), ["point_id"])

    predictions = {
        "test_error": _flow_from_level("water_level"),
        "baseline_error": col("usual_flow"),
    }
    errors = (
        curve_lookup.attach_to(test)
        .withColumns(
            {
                name: F.abs(prediction / col("flow") - 1)
                for name, prediction in predictions.items()
            }
        )
        .unpivot("point_id", list(predictions), "kind", "error")
    )
    median_errors = exact_median(errors, ["point_id", "kind"], "error")
    scores = (
        median_errors.groupBy("point_id").pivot("kind", list(predictions)).max("error")
    )
    return curve_lookup.rows.drop("usual_flow").join(scores, "point_id")


def rated_daily_flow(
    samples: DataFrame, pairs: DataFrame, min_pairs: int = 50
) -> DataFrame:
    """Return daily flow for each gauge with a rating curve, falling back to rated flow where none was measured.

    ``extrapolated`` flags days with a water level outside the curve's training range.
    """
    gauges = materialize(
        _fit_curves(_train_test_split(pairs, min_pairs)[0])
        .select("*", "curve.*")
        .drop("curve", "group_rows")
    )
    sensors = gauges.selectExpr(
        "stack(2, point_id, true, level_point_id, false) AS (point_id, is_flow)",
        "point_id AS gauge_id",
        "* EXCEPT (point_id, level_point_id)",
    )
    sensor_lookup = Lookup(sensors, ["point_id"])
    readings = sensor_lookup.attach_to(
        timeline.readings(sensor_lookup.narrow(samples).filter(is_finite("value")))
    )
    valid_readings = readings.filter(
        f"IF(is_flow, value >= 0, value > {_LEVEL_FAULT_CODE})"
    )
    curve_cols = ("factor", "zero_level", "exponent")
    days = valid_readings.groupBy(
        "gauge_id", clock.day_of("ts").alias("date"), *curve_cols
    ).agg(
        avg(when(col("is_flow"), col("value"))).alias("measured_flow"),
        avg(when(~col("is_flow"), _flow_from_level("value"))).alias("rated_flow"),
        expr(
            "bool_or(NOT is_flow AND value NOT BETWEEN lowest_level AND highest_level) AS extrapolated"
        ),
    )
    return days.selectExpr(
        "gauge_id AS point_id",
        "date",
        "coalesce(measured_flow, rated_flow) AS flow",
        "IF(measured_flow IS NULL, 'rated', 'measured') AS source",
        *("measured_flow", "rated_flow", "extrapolated", *curve_cols),
    )


def _flow_from_level(level_col: str) -> Column:
    return expr(f"factor * power(greatest({level_col} - zero_level, 0), exponent)")


def _train_test_split(pairs: DataFrame, min_pairs: int) -> tuple[DataFrame, DataFrame]:
    """Split pairs into training and test sets, dropping points with fewer than ``min_pairs`` valid pairs."""
    valid_pairs = pairs.filter("flow > 0 AND water_level IS NOT NULL").drop("level_ts")
    numbered = with_row_numbers(valid_pairs, ["point_id"], ["ts"]).filter(
        col("group_rows") >= min_pairs
    )
    is_held_out = col("row_no") % _HOLDOUT_MODULUS == 0
    return numbered.filter(~is_held_out), numbered.filter(is_held_out)


def _fit_curves(training: DataFrame) -> DataFrame:
    """Return each point's fitted ``curve`` and level range, preserving columns that are constant per point."""
    gauge_cols = training.drop("ts", "flow", "water_level", "row_no").columns
    flow_bins = training.groupBy(*gauge_cols, floor(log("flow") / _BIN_WIDTH)).agg(
        struct(
            avg(log("flow")).alias("log_flow"),
            percentile_approx("water_level", 0.5, 100).alias("level"),
            count("*").cast("double").alias("pairs"),
        ).alias("summary"),
        F.min("water_level").alias("low"),
        F.max("water_level").alias("high"),
    )
    points = flow_bins.groupBy(*gauge_cols).agg(
        sort_array(collect_list("summary")).alias("classes"),
        F.min("low").alias("lowest_level"),
        F.max("high").alias("highest_level"),
    )
    curve = fit_power_law(
        col("classes.level"), col("classes.log_flow"), col("classes.pairs")
    )
    return points.withColumn("curve", curve).drop("classes")
