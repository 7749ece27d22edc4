"""Reference evapotranspiration (ETo) for every station and day of a weather table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, radians, when

from gaugespark.functions import fao56, finite_or_null
from gaugespark.operators.calendars import fill_calendar

# The height in metres at which the archive's wind speeds are measured.
WIND_HEIGHT = 10.0


class _InputSource(NamedTuple):
    """A method of deriving an input: its name, required columns and expression."""

    name: str
    needs: Sequence[str]
    value: Column


def _get_input_sources() -> dict[str, list[_InputSource]]:
    """Return vapour pressure, solar radiation and wind sources in priority order. The last needs only temperatures."""
    c = col
    return {
        "e_a": [
            _InputSource("measured", ["e_a"], c("e_a")),
            _InputSource(
                "dew_point", ["dew_point"], fao56.saturation_pressure(c("dew_point"))
            ),
            _InputSource(
                "humidity_range",
                ["rh_max", "rh_min"],
                expr("(e_min * rh_max + e_max * rh_min) / 200"),
            ),
            _InputSource("humidity_mean", ["rh_mean"], expr("e_s * rh_mean / 100")),
            _InputSource("temperature", [], c("e_min")),
        ],
        "r_s": [
            _InputSource("measured", ["r_s"], c("r_s")),
            _InputSource(
                "sunshine",
                ["sunshine"],
                fao56.radiation_from_sunshine(
                    c("sunshine"), c("daylight_hours"), c("r_a")
                ),
            ),
            _InputSource(
                "temperature",
                [],
                fao56.radiation_from_temperature(c("t_max"), c("t_min"), c("r_a")),
            ),
        ],
        "u_2": [
            _InputSource(
                "measured", ["wind"], fao56.wind_at_two_metres(c("wind"), WIND_HEIGHT)
            ),
            _InputSource("default", [], lit(fao56.DEFAULT_WIND_SPEED)),
        ],
    }


def with_solar_geometry(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's ``latitude`` and ``elevation`` and the day's ``daylight_hours`` and ``r_a``, null if unknown."""
    locations = stations.select(
        "station_id",
        finite_or_null("latitude").alias("latitude"),
        finite_or_null("elevation").alias("elevation"),
    )
    latitude = radians("latitude")
    year_angle = fao56.year_angle(col("date"))
    declination = col("_declination")
    sunset_angle = col("_sunset")
    return (
        weather.join(locations, "station_id", "left")
        .withColumn("_declination", fao56.solar_declination(year_angle))
        .withColumn("_sunset", fao56.sunset_angle(latitude, declination))
        .withColumn("daylight_hours", fao56.daylight_hours(sunset_angle))
        .withColumn(
            "r_a",
            fao56.extraterrestrial_radiation(
                latitude, year_angle, declination, sunset_angle
            ),
        )
        .drop("_declination", "_sunset")
    )


def estimate_met_params(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Add every input of the Penman-Monteith equation to a weather table.

    ``e_a``, ``r_s`` and ``u_2`` each come from the highest-priority source whose required columns exist and are
    non-null for that day. ``e_a_source``, ``r_s_source`` and ``u_2_source`` record which source was used.
    """
    t_max, t_min = col("t_max"), col("t_min")
    base_params = with_solar_geometry(weather, stations).withColumns(
        {
            "t_mean": (t_max + t_min) / 2,
            "pressure": fao56.air_pressure(col("elevation")),
            "e_max": fao56.saturation_pressure(t_max),
            "e_min": fao56.saturation_pressure(t_min),
        }
    )
    derived_params = base_params.withColumns(
        {
            "gamma": fao56.psychrometric_constant(col("pressure")),
            "e_s": expr("(e_max + e_min) / 2"),
            "slope": fao56.saturation_slope(col("t_mean")),
        }
    )
    input_cols = {}
    for parameter, (*preferred, fallback) in _get_input_sources().items():
        name, value = lit(fallback.name), fallback.value
        for source in reversed(
            [
                source
                for source in preferred
                if set(source.needs) <= set(weather.columns)
            ]
        ):
            has_values = expr(
                " AND ".join(f"{col_name} IS NOT NULL" for col_name in source.needs)
            )
            name = when(has_values, source.name).otherwise(name)
            value = when(has_values, source.value).otherwise(value)
        input_cols.update({f"{parameter}_source": name, parameter: value})
    return derived_params.withColumns(input_cols)


def with_penman_monteith(params: DataFrame, name: str = "eto") -> DataFrame:
    """Add net radiation ``r_n`` and the FAO-56 estimate to the result of :func:`estimate_met_params`."""
    c = col
    r_n = fao56.net_radiation(
        c("t_max"), c("t_min"), c("e_a"), c("r_s"), c("r_a"), c("elevation")
    )
    eto = fao56.penman_monteith(
        c("t_mean"), c("r_n"), c("slope"), c("gamma"), c("e_s") - c("e_a"), c("u_2")
    )
    return params.withColumn("r_n", r_n).withColumn(name, eto)


def with_hargreaves(daily: DataFrame, name: str = "eto") -> DataFrame:
    """Add the temperature-only Hargreaves estimate to the result of :func:`with_solar_geometry`."""
    return daily.withColumn(
        name, fao56.hargreaves(col("t_max"), col("t_min"), col("r_a"))
    )


def with_temperature_only_params(params: DataFrame) -> DataFrame:
    """Overwrite humidity, radiation and wind with the fallbacks used when only temperatures are measured."""
    fallbacks = {
        parameter: sources[-1] for parameter, sources in _get_input_sources().items()
    }
    return params.withColumns(
        {parameter: source.value for parameter, source in fallbacks.items()}
        | {
            f"{parameter}_source": lit(source.name)
            for parameter, source in fallbacks.items()
        }
    )


def penman_monteith(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the estimated Penman-Monteith inputs, ``r_n`` and ``eto`` to a weather table."""
    return with_penman_monteith(estimate_met_params(weather, stations))


def compute_eto_estimates(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute both the Penman-Monteith and Hargreaves estimates in a single pass over a weather table."""
    with_fao = with_penman_monteith(estimate_met_params(weather, stations), "eto_fao")
    return with_hargreaves(with_fao, "eto_hargreaves").select(
        "station_id", "date", "eto_fao", "eto_hargreaves"
    )


def interpolate_daily_eto(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Return daily Penman-Monteith ETo from each station's first to last known day, interpolating gaps linearly."""
    filled = fill_calendar(penman_monteith(weather, stations), ["station_id"], "eto")
    return filled.selectExpr(
        "station_id", "date", "eto", "gap_days > 0 AS interpolated"
    )
