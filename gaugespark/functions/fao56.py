"""Daily formulas from Allen et al. (1998), "Crop evapotranspiration", FAO Irrigation and Drainage Paper 56.

Units are °C, kPa, m/s, MJ/m² per day and mm per day. Numbers in brackets refer to the paper's
equations. A null input, the square root of a negative number or a division by zero yields null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    cos,
    dayofyear,
    exp,
    lit,
    nanvl,
    sin,
    sqrt,
    tan,
    try_divide,
    when,
)

# Wind speed at 2 m that the paper recommends when no measurement is available.
DEFAULT_WIND_SPEED = 2.0


def _safe_sqrt(value: Column) -> Column:
    return when(value >= 0, sqrt(value))


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this propagates nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def air_pressure(elevation: Column) -> Column:
    """Compute atmospheric pressure at an elevation in metres [7]."""
    return nanvl(101.3 * F.pow((293 - 0.0065 * elevation) / 293, 5.26), lit(None))


def psychrometric_constant(pressure: Column) -> Column:
    """Compute the psychrometric constant, which relates vapour pressure to temperature [8]."""
    return 0.000665 * pressure


def saturation_pressure(temperature: Column) -> Column:
    """Compute the saturation vapour pressure [11]."""
    return 0.6108 * exp(try_divide(17.27 * temperature, temperature + 237.3))


def saturation_slope(temperature: Column) -> Column:
    """Compute the slope of the saturation vapour pressure curve [13]."""
    return try_divide(
        4098 * saturation_pressure(temperature), F.pow(temperature + 237.3, 2)
    )


def year_angle(date: Column) -> Column:
    """Convert the day of the year to an angle in radians."""
    return 2 * math.pi / 365 * dayofyear(date)


def solar_declination(day_angle: Column) -> Column:
    """Compute the solar declination, the angle of the sun above the equator [24]."""
    return 0.409 * sin(day_angle - 1.39)


def sunset_angle(latitude: Column, declination: Column) -> Column:
    """Compute the sunset hour angle at a latitude in radians: 0 in polar night and pi in polar day [25]."""
    return acos(_clamp(-tan(latitude) * tan(declination), -1.0, 1.0))


def daylight_hours(sunset_hour_angle: Column) -> Column:
    """Compute the hours from sunrise to sunset [34]."""
    return 24 / math.pi * sunset_hour_angle


def extraterrestrial_radiation(
    latitude: Column, day_angle: Column, declination: Column, omega_s: Column
) -> Column:
    """Compute the radiation at the top of the atmosphere, given the sunset hour angle ``omega_s`` [21, 23]."""
    geometry_term = omega_s * sin(latitude) * sin(declination) + cos(latitude) * cos(
        declination
    ) * sin(omega_s)
    return 1440 / math.pi * 0.082 * (1 + 0.033 * cos(day_angle)) * geometry_term


def radiation_from_sunshine(
    sunshine_hours: Column, day_length: Column, r_a: Column
) -> Column:
    """Estimate solar radiation from sunshine hours using the Angstrom formula [35]."""
    return (0.25 + try_divide(0.5 * sunshine_hours, day_length)) * r_a


def radiation_from_temperature(t_max: Column, t_min: Column, r_a: Column) -> Column:
    """Estimate solar radiation at an inland site from the daily temperature range [50]."""
    return 0.16 * _safe_sqrt(t_max - t_min) * r_a


def wind_at_two_metres(speed: Column, height: float) -> Column:
    """Convert wind speed measured at ``height`` metres to wind speed at 2 m [47]."""
    return 4.87 / math.log(67.8 * height - 5.42) * speed


def net_radiation(
    t_max: Column,
    t_min: Column,
    e_a: Column,
    r_s: Column,
    r_a: Column,
    elevation: Column,
) -> Column:
    """Compute net radiation over grass: net short-wave minus net long-wave radiation [37-40]."""
    relative_shortwave = _clamp(
        try_divide(r_s, (0.75 + 0.00002 * elevation) * r_a), -math.inf, 1.0
    )
    black_body = 4.903e-9 / 2 * (F.pow(t_max + 273.16, 4) + F.pow(t_min + 273.16, 4))
    return 0.77 * r_s - black_body * (0.34 - 0.14 * _safe_sqrt(e_a)) * (
        1.35 * relative_shortwave - 0.35
    )


def penman_monteith(
    t_mean: Column,
    r_n: Column,
    slope: Column,
    gamma: Column,
    deficit: Column,
    u_2: Column,
) -> Column:
    """Compute reference evapotranspiration for a vapour pressure deficit, ignoring soil heat flux [6, 42]."""
    numerator = (
        0.408 * slope * r_n + try_divide(gamma * 900, t_mean + 273) * u_2 * deficit
    )
    return try_divide(numerator, slope + gamma * (1 + 0.34 * u_2))


def hargreaves(t_max: Column, t_min: Column, r_a: Column) -> Column:
    """Estimate reference evapotranspiration when only temperatures are measured [52]."""
    return (
        0.0023 * ((t_max + t_min) / 2 + 17.8) * _safe_sqrt(t_max - t_min) * 0.408 * r_a
    )
