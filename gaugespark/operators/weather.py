"""Label, pivot and deduplicate the daily climate archive, and find its sensor periods and dry spells."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, struct

from gaugespark.functions import is_finite, text
from gaugespark.operators.calendars import summarise_runs, with_run_id
from gaugespark.sources.tables import scan

# Dataset codes and published names of the four standard parameters.
PARAMETER_NAMES = {18: "T_max", 20: "T_min", 28: "e_a", 34: "R_s"}
STANDARD_CODES = {"t_max": 18, "t_min": 20, "r_s": 34, "e_a": 28}
# Dataset codes of the other sensors.
RAIN_CODE = 15
SUBSTITUTE_CODES = {
    "wind": 41,
    "rh_max": 44,
    "rh_min": 45,
    "rh_mean": 46,
    "dew_point": 48,
    "sunshine": 52,
}

# Vapour pressure is archived in hPa and used in kPa.
UNIT_FACTORS = {"e_a": 0.1}

VALUE_KEY = ("station_id", "dataset_code", "date")

DateBound = dt.date | str | None


def label_parameters(
    daily_values: DataFrame, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the values in a date range in long format, replacing each standard code with its parameter name."""
    parameter = coalesce(
        text.map_lookup("dataset_code", PARAMETER_NAMES),
        col("dataset_code").cast("string"),
    )
    return scan(daily_values, start=start, end=end).select(
        "station_id", parameter.alias("parameter"), "date", "value"
    )


def pivot_parameters(daily_values: DataFrame, codes: Mapping[str, int]) -> DataFrame:
    """Pivot to one row per station and day, averaging each code's finite values and applying ``UNIT_FACTORS``."""
    finite_values = scan(
        daily_values, where_in={"dataset_code": codes.values()}
    ).filter(is_finite("value"))
    mean_cols = [
        (
            expr(f"avg(IF(dataset_code = {code}, value, NULL))")
            * UNIT_FACTORS.get(name, 1)
        ).alias(name)
        for name, code in codes.items()
    ]
    return finite_values.groupBy("station_id", "date").agg(*mean_cols)


def build_weather_table(
    daily_values: DataFrame,
    start: DateBound = None,
    end: DateBound = None,
    station_ids: Collection[int] | None = None,
    extra_codes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Pivot the standard parameters and any ``extra_codes``, keeping days that have both ``t_max`` and ``t_min``."""
    station_filter = None if station_ids is None else {"station_id": station_ids}
    filtered = scan(daily_values, where_in=station_filter, start=start, end=end)
    return pivot_parameters(filtered, {**STANDARD_CODES, **(extra_codes or {})}).dropna(
        subset=["t_max", "t_min"]
    )


def version() -> Column:
    """Return the sort key for versions of a value: modification time, then quality code, then value, with nulls first."""
    return struct("modified_ts", "quality_code", "value")


def get_latest_values(daily_values: DataFrame) -> DataFrame:
    """Return the latest version of the value for each station, dataset code and date."""
    latest = daily_values.groupBy(*VALUE_KEY).agg(F.max(version()).alias("newest"))
    return latest.select(
        *VALUE_KEY, "newest.value", "newest.quality_code", "newest.modified_ts"
    )


def find_sensor_periods(daily_values: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find the periods in which each station measured each code; a gap longer than ``max_gap_days`` starts a new one."""
    sensor_key = VALUE_KEY[:2]
    observed_days = (
        daily_values.filter(is_finite("value")).select(*VALUE_KEY).distinct()
    )
    periods = summarise_runs(
        with_run_id(observed_days, sensor_key, max_gap_days), sensor_key
    )
    return periods.withColumn(
        "missing_days", datediff("end_date", "start_date") + 1 - col("day_count")
    )


def find_dry_spells(
    daily_values: DataFrame, min_days: int = 15, dry_threshold: float = 1.0
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with rainfall below ``dry_threshold``.

    Only the latest version of each value is used. A missing or invalid day ends a run.
    """
    rain = get_latest_values(daily_values.filter(col("dataset_code") == RAIN_CODE))
    dry_days = rain.filter((col("value") >= 0) & (col("value") < dry_threshold))
    spells = summarise_runs(
        with_run_id(dry_days, ["station_id"]),
        ["station_id"],
        F.sum("value").alias("rain_total"),
    )
    return spells.filter(col("day_count") >= min_days)
