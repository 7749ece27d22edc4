"""River flow, rainfall and groundwater statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.operators import catalog, rainfall, resample, rivers, wells
from gaugespark.sources.tables import Telemetry


def _read_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.read_non_null_values(
        Telemetry.from_folder(spark, data_dir), catalog.FLOW
    )


def time_weighted_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flow volumes and time-weighted means, which are not biased by irregular sampling."""
    flows = catalog.get_samples_for_mtype(
        Telemetry.from_folder(spark, data_dir), catalog.FLOW
    )
    return rivers.time_weighted_daily_flow(flows)


def level_flow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each flow reading to the latest water level at its site."""
    return rivers.level_flow_pairs(Telemetry.from_folder(spark, data_dir))


def flow_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily flow at the standard exceedance percentages."""
    return rivers.flow_duration_curve(_read_daily_flows(spark, data_dir))


def annual_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean flow, peak day and seven-day low flow per series and water year."""
    return rivers.annual_flow_summary(_read_daily_flows(spark, data_dir))


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate daily flow into baseflow and quickflow (storm runoff)."""
    return rivers.separate_baseflow(_read_daily_flows(spark, data_dir))


def rain_flow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each site's rainfall and flow at lags of up to five days."""
    return rivers.rain_flow_lag(
        resample.build_site_day_table(
            Telemetry.from_folder(spark, data_dir), ["flow", "rainfall"]
        )
    )


def rain_intensity_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual maximum 1, 6, 24 and 72-hour rainfall at each rain gauge."""
    rain = catalog.get_samples_for_mtype(
        Telemetry.from_folder(spark, data_dir), catalog.RAINFALL
    )
    return rainfall.intensity_maxima(rain)


def well_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual water level trend of each well, robust to outliers."""
    return wells.well_level_trend(Telemetry.from_folder(spark, data_dir))


def rain_from_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily rainfall for storage gauges, which only log a running total."""
    running_totals = catalog.get_samples_for_mtype(
        Telemetry.from_folder(spark, data_dir), catalog.RAINFALL_DEPTH
    )
    return rainfall.daily_rain_from_totals(running_totals)


def low_flow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find droughts of five or more consecutive days in a series' lowest flow quartile, with their deficit volumes."""
    return rivers.find_low_flow_spells(_read_daily_flows(spark, data_dir))
