"""Calibrate temperature-based radiation and evapotranspiration estimates against better-instrumented stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    month,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from gaugespark.functions import fao56
from gaugespark.models.linear import fit_ridge_regression
from gaugespark.operators import evapotranspiration
from gaugespark.scaling.lineage import materialize

TEST_MONTHS = (3, 6, 9, 12)

# Predictors of the clearness index (fraction of radiation reaching the ground). Clear days have a wide temperature range.
_CLEARNESS_FEATURE_EXPRS = (
    "1",
    "sqrt(t_range)",
    "t_range",
    "wet",
    "wet * sqrt(t_range)",
    "log1p(greatest(rain, 0))",
    "ungauged",
    "ungauged * sqrt(t_range)",
    "coalesce(elevation, 0) / 1000",
)


def predict_solar_radiation(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict solar radiation for every day of a weather table that also has a ``rain`` column.

    The model fits the residual of the FAO-56 temperature formula on the ``train`` days. Measured days in
    every third month are held out as ``test``, and days without a measurement are labelled ``fill``.
    """
    days = evapotranspiration.with_solar_geometry(weather, stations).filter(
        "t_max >= t_min AND r_a IS NOT NULL"
    )
    subset = (
        when(isnull("r_s"), "fill")
        .when(month("date").isin(*TEST_MONTHS), "test")
        .otherwise("train")
    )
    days = materialize(
        days.select(
            "station_id",
            "date",
            subset.alias("subset"),
            col("r_s").alias("measured_r_s"),
            fao56.radiation_from_temperature(
                col("t_max"), col("t_min"), col("r_a")
            ).alias("baseline_r_s"),
            "r_a",
            "rain",
            "elevation",
            expr("t_max - t_min AS t_range"),
        )
    ).selectExpr("*", "IF(rain > 0, 1, 0) AS wet", "IF(rain IS NULL, 1, 0) AS ungauged")
    features = [f"r_a * {term}" for term in _CLEARNESS_FEATURE_EXPRS]
    correction = fit_ridge_regression(
        days.filter("subset = 'train'"),
        features,
        "measured_r_s - baseline_r_s",
        ridge=1e-3,
    )
    predicted = greatest(col("baseline_r_s") + correction, lit(0.0))
    return days.select(
        "station_id",
        "date",
        "subset",
        "measured_r_s",
        "baseline_r_s",
        predicted.alias("predicted_r_s"),
    )


def calibrate_hargreaves(
    weather: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit a per-station linear regression of Penman-Monteith on Hargreaves estimates, using fully measured days."""
    x, y = col("eto_hargreaves"), col("eto_fao")
    days = evapotranspiration.compute_eto_estimates(
        weather.dropna(subset=["r_s", "e_a"]), stations
    )
    days = days.withColumn("eto_hargreaves", when(y.isNotNull(), x))
    station_window = Window.partitionBy("station_id")
    coefficients = {
        "intercept": regr_intercept(y, x).over(station_window),
        "slope": regr_slope(y, x).over(station_window),
    }
    with_coefficients = days.withColumns(coefficients)
    residual = y - col("intercept") - col("slope") * x
    fits = with_coefficients.groupBy("station_id").agg(
        count(x).alias("day_count"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        avg(x - y).alias("bias"),
        sqrt(avg((x - y) ** 2)).alias("rmse_before"),
        sqrt(avg(residual**2)).alias("rmse_after"),
        (F.min(x) < F.max(x)).alias("varies"),
    )
    return fits.filter((col("day_count") >= min_days) & col("varies")).drop("varies")
