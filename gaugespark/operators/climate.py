"""Station weather analysis: plausibility checks, anomalies, and monthly and soil water balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    month,
    sort_array,
    trunc,
)

from gaugespark.functions import recurrences
from gaugespark.operators.evapotranspiration import with_solar_geometry
from gaugespark.operators.weather import RAIN_CODE, pivot_parameters

# Maps each problem to the (column, operator, limit) check that detects it. Where there is no hard physical bound,
# the limit is just beyond the world record. Units are °C, kPa, m/s and mm/day.
PHYSICAL_LIMITS = {
    "temperatures_swapped": ("t_max", "<", "t_min"),
    "highest_temperature_too_high": ("t_max", ">", "60"),
    "highest_temperature_too_low": ("t_max", "<", "-90"),
    "lowest_temperature_too_high": ("t_min", ">", "60"),
    "lowest_temperature_too_low": ("t_min", "<", "-90"),
    "vapour_pressure_negative": ("e_a", "<", "0"),
    "vapour_pressure_too_high": ("e_a", ">", "8"),
    "dew_point_above_maximum": ("dew_point", ">", "t_max"),
    "dew_point_too_high": ("dew_point", ">", "40"),
    "dew_point_too_low": ("dew_point", "<", "-100"),
    "highest_humidity_above_saturation": ("rh_max", ">", "100"),
    "highest_humidity_negative": ("rh_max", "<", "0"),
    "lowest_humidity_above_saturation": ("rh_min", ">", "100"),
    "lowest_humidity_negative": ("rh_min", "<", "0"),
    "mean_humidity_above_saturation": ("rh_mean", ">", "100"),
    "mean_humidity_negative": ("rh_mean", "<", "0"),
    "humidities_swapped": ("rh_max", "<", "rh_min"),
    "radiation_negative": ("r_s", "<", "0"),
    "radiation_above_extraterrestrial": ("r_s", ">", "coalesce(r_a, 50)"),
    "sunshine_negative": ("sunshine", "<", "0"),
    "sunshine_longer_than_day": ("sunshine", ">", "least(daylight_hours + 0.5, 24)"),
    "wind_negative": ("wind", "<", "0"),
    "wind_too_high": ("wind", ">", "115"),
    "rain_negative": ("rain", "<", "0"),
    "rain_too_high": ("rain", ">", "1900"),
}


def _with_rain(eto: DataFrame, daily_values: DataFrame) -> DataFrame:
    return eto.join(
        pivot_parameters(daily_values, {"rain": RAIN_CODE}),
        ["station_id", "date"],
        "left",
    )


def find_implausible_values(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per violated physical limit. ``weather`` must have the columns of all instruments."""
    checks = ", ".join(
        f"('{problem}' AS problem, {col_name} AS value, double({limit}) AS bound, {col_name} {op} {limit} AS broken)"
        for problem, (col_name, op, limit) in PHYSICAL_LIMITS.items()
    )
    checked = with_solar_geometry(weather, stations).selectExpr(
        "station_id", "date", f"inline(array({checks}))"
    )
    return checked.filter("broken").drop("broken")


def compute_anomalies(daily: DataFrame) -> DataFrame:
    """Compute the deviation of each day's ``t_mean`` and ``eto`` from the station's mean for that month of the year."""
    month_window = Window.partitionBy("station_id", month("date"))
    return daily.select(
        "station_id",
        "date",
        count("*").over(month_window).alias("normal_days"),
        "t_mean",
        (col("t_mean") - avg("t_mean").over(month_window)).alias("t_anomaly"),
        "eto",
        (col("eto") - avg("eto").over(month_window)).alias("eto_anomaly"),
    )


def monthly_water_balance(eto: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Compute monthly rain minus gap-filled daily ETo. The balance is null if any day is missing a rain reading."""
    monthly = (
        _with_rain(eto, daily_values)
        .groupBy("station_id", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            count_if("interpolated").alias("interpolated_days"),
            F.sum("eto").alias("eto_total"),
            count("rain").alias("gauged_days"),
            F.sum("rain").alias("rain_total"),
        )
    )
    return monthly.withColumn(
        "balance", expr("IF(gauged_days = day_count, rain_total - eto_total, NULL)")
    )


def soil_water_balance(
    eto: DataFrame, daily_values: DataFrame, capacity: float = 150.0
) -> DataFrame:
    """Run a bucket model of ``capacity`` mm, initially full, over each station's gap-free daily record.

    Rain adds to storage and evapotranspiration depletes it. Overflow is reported as ``drainage`` and unmet
    demand as ``shortfall``, the irrigation that would have been needed.
    """
    daily = _with_rain(eto, daily_values).selectExpr(
        "station_id",
        "struct(date, greatest(rain, 0) AS rain, greatest(rain, 0) - greatest(eto, 0) AS inflow) AS day",
    )
    station_series = daily.groupBy("station_id").agg(
        sort_array(collect_list("day")).alias("day")
    )
    with_levels = station_series.withColumn(
        "level", recurrences.bucket_levels(col("day.inflow"), float(capacity))
    )
    level, zero = col("level"), lit(0.0)
    return with_levels.select("station_id", inline(arrays_zip("day", "level"))).select(
        "station_id",
        "day.date",
        "day.rain",
        least(greatest(level, zero), lit(capacity)).alias("storage"),
        greatest(level - capacity, zero).alias("drainage"),
        greatest(zero - level, zero).alias("shortfall"),
    )
