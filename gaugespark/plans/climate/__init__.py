"""Weather tables, reference evapotranspiration and water balances from the daily climate archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from gaugespark.operators import climate, evapotranspiration, weather
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.tables import read_table

# Inclusive date range of the standard weather table.
STANDARD_PERIOD = ("2000-01-01", "2015-12-31")

_DAY_KEY = ("station_id", "date")


def load_standard_inputs(
    spark: SparkSession, data_dir: str, extra_codes: Mapping[str, int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the weather table for the standard period and the stations table."""
    weather_table = weather.build_weather_table(
        read_table(spark, data_dir, "daily_values"),
        *STANDARD_PERIOD,
        extra_codes=extra_codes,
    )
    return weather_table, read_table(spark, data_dir, "stations")


def daily_values_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the climate values for the standard period in long format, with known codes mapped to names."""
    return weather.label_parameters(
        read_table(spark, data_dir, "daily_values"), *STANDARD_PERIOD
    )


def estimate_met_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the Penman-Monteith equation, estimating any that were not measured."""
    input_cols = (
        "t_mean",
        "pressure",
        "gamma",
        "e_s",
        "slope",
        "e_a",
        "daylight_hours",
        "r_a",
        "r_s",
        "u_2",
    )
    flag_exprs = (
        f"{name}_source != 'measured' AS {name}_estimated" for name in ("e_a", "r_s")
    )
    return evapotranspiration.estimate_met_params(
        *load_standard_inputs(spark, data_dir)
    ).selectExpr(*_DAY_KEY, *input_cols, *flag_exprs)


def eto_penman_monteith(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net radiation and FAO-56 reference evapotranspiration."""
    return evapotranspiration.penman_monteith(
        *load_standard_inputs(spark, data_dir)
    ).select(*_DAY_KEY, "r_n", "eto")


def eto_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily evapotranspiration series per station, filling gaps by linear interpolation."""
    return evapotranspiration.interpolate_daily_eto(
        *load_standard_inputs(spark, data_dir)
    )


def eto_hargreaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily evapotranspiration with the temperature-based Hargreaves equation."""
    daily_weather = evapotranspiration.with_solar_geometry(
        *load_standard_inputs(spark, data_dir)
    )
    return evapotranspiration.with_hargreaves(daily_weather).select(*_DAY_KEY, "eto")


def met_params_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return humidity, radiation and wind for the full period of record, using each day's best available sensor."""
    param_cols = ("e_a", "e_a_source", "r_s", "r_s_source", "u_2", "u_2_source")
    return _estimate_all_sensor_params(spark, data_dir).select(
        *_DAY_KEY, "t_max", "t_min", *param_cols
    )


def eto_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare evapotranspiration from each day's best available sensors with the temperature-only estimate."""
    all_sensor_eto = evapotranspiration.with_penman_monteith(
        _estimate_all_sensor_params(spark, data_dir)
    )
    temperature_only_params = evapotranspiration.with_temperature_only_params(
        all_sensor_eto
    )
    comparison = evapotranspiration.with_penman_monteith(
        temperature_only_params, "eto_temperature_only"
    )
    return comparison.select(*_DAY_KEY, "eto", "eto_temperature_only")


def _estimate_all_sensor_params(spark: SparkSession, data_dir: str) -> DataFrame:
    weather_table = weather.build_weather_table(
        read_table(spark, data_dir, "daily_values"),
        extra_codes=weather.SUBSTITUTE_CODES,
    )
    return evapotranspiration.estimate_met_params(
        weather_table, read_table(spark, data_dir, "stations")
    )


def implausible_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically implausible values, such as swapped temperatures, among the latest climate values."""
    latest_values = weather.get_latest_values(
        read_table(spark, data_dir, "daily_values")
    )
    codes = (
        weather.STANDARD_CODES | weather.SUBSTITUTE_CODES | {"rain": weather.RAIN_CODE}
    )
    daily_weather = weather.pivot_parameters(latest_values, codes)
    return climate.find_implausible_values(
        daily_weather, read_table(spark, data_dir, "stations")
    )


def weather_sensor_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each station measured each parameter."""
    return weather.find_sensor_periods(read_table(spark, data_dir, "daily_values"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least 15 consecutive days with less than 1 mm of rain per day."""
    return weather.find_dry_spells(read_table(spark, data_dir, "daily_values"))


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature and evapotranspiration anomalies relative to each station's monthly normals."""
    return climate.compute_anomalies(
        evapotranspiration.penman_monteith(*load_standard_inputs(spark, data_dir))
    )


def eto_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly rainfall with evapotranspiration for each station."""
    return climate.monthly_water_balance(
        eto_interpolated(spark, data_dir), read_table(spark, data_dir, "daily_values")
    )


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily storage, drainage and irrigation demand per station for a 150 mm soil water capacity."""
    return climate.soil_water_balance(
        eto_interpolated(spark, data_dir), read_table(spark, data_dir, "daily_values")
    )
