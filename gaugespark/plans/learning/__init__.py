"""Plans for curve fitting, forecasting, classification and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.models import (
    anomalies,
    donors,
    forecast,
    radiation,
    rating_curves,
    regions,
    variants,
)
from gaugespark.operators import resample, rivers, weather
from gaugespark.plans.climate import load_standard_inputs
from gaugespark.sources.tables import Telemetry


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rating curve (water level to flow) for each river gauge and report its error on held-out readings."""
    return rating_curves.fit_rating_curves(
        rivers.level_flow_pairs(Telemetry.from_folder(spark, data_dir))
    )


def rated_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flow, with flow sensor outages filled from water level and the rating curve."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return rating_curves.rated_daily_flow(
        telemetry.samples, rivers.level_flow_pairs(telemetry)
    )


def hargreaves_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the temperature-only Hargreaves evapotranspiration estimate at each well-instrumented station."""
    return radiation.calibrate_hargreaves(*load_standard_inputs(spark, data_dir))


def solar_radiation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict solar radiation from temperature and rainfall, training on the stations that measure it."""
    return radiation.predict_solar_radiation(
        *load_standard_inputs(spark, data_dir, {"rain": weather.RAIN_CODE})
    )


def flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day flow for every site from 2024 onward, training on earlier data."""
    return forecast.forecast_flow(
        resample.build_site_day_table(Telemetry.from_folder(spark, data_dir)),
        "2024-01-01",
    )


def variant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point's instrument type from its readings."""
    return variants.classify_variants(Telemetry.from_folder(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weather stations into four regions with similar temperature climates."""
    climate_df, _ = load_standard_inputs(spark, data_dir)
    return regions.cluster_stations_by_climate(climate_df)


def donor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily flow series over a complete date range, with long gaps imputed from similar gauges."""
    return donors.fill_flow_gaps(Telemetry.from_folder(spark, data_dir))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each sensor and flag the days that warrant a site visit."""
    return anomalies.sensor_anomaly_scores(Telemetry.from_folder(spark, data_dir))
