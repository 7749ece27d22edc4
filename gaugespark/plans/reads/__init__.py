"""Plans for single and batch series reads at various resampling intervals, from files and from a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.functions.clock import Step
from gaugespark.operators import catalog, read_requests, resample
from gaugespark.operators.resample import read_series
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.tables import Telemetry, read_table

# Depth gauges report a cumulative total. For wind speed and battery voltage, the worst-case value is what matters.
FIELD_RULES = {
    "rainfall": "sum",
    "rainfall depth": "max",
    "wind speed": "max",
    "battery voltage": "min",
}


def read_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for rainfall and daily means for all other series."""
    return read_series(Telemetry.from_folder(spark, data_dir))


def read_series_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all flow series to 15-minute means."""
    return read_series(
        Telemetry.from_folder(spark, data_dir), "Flow", resample_code="T", n_periods=15
    )


def read_series_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly flow, water level and rainfall for the second half of 2023."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return read_series(
        telemetry,
        catalog.HYDROMETRIC_MTYPES,
        from_date="2023-07-01",
        to_date="2024-01-01",
        resample_code="H",
    )


def read_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each read request, with dates parsed and defaults applied."""
    validated_df = read_requests.validate_read_requests(
        read_table(spark, data_dir, "read_requests")
    )
    return validated_df.select(
        "request_id",
        "verdict",
        "start_ts",
        "end_ts",
        "resample_code",
        "n_periods",
        "val_round",
    )


def read_series_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all valid read requests in long format."""
    requests = read_table(spark, data_dir, "read_requests")
    return (
        read_requests.serve_reads(Telemetry.from_folder(spark, data_dir), requests)
        .report_rejected()
        .rows
    )


def read_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all valid wide-format read requests, with one row of labelled values per time step."""
    requests = read_table(spark, data_dir, "read_requests")
    return (
        read_requests.serve_wide_reads(Telemetry.from_folder(spark, data_dir), requests)
        .report_rejected()
        .rows
    )


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series by week, month, quarter and year."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    steps = [Step(code) for code in ("W", "M", "Q", "A")]
    return resample.resample_to_steps(
        telemetry.samples, catalog.resolve_series(telemetry), steps
    ).drop("n_periods")


def resample_multi_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to two-day buckets."""
    return read_series(Telemetry.from_folder(spark, data_dir), n_periods=2)


def resample_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to daily values, keeping only series with at least 30 of them."""
    return read_series(Telemetry.from_folder(spark, data_dir), min_count=30)


def resample_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to daily values using each measurement type's aggregation rule: sum, max, min or mean."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return resample.resample(
        telemetry.samples, catalog.resolve_series(telemetry), rules=FIELD_RULES
    )


def site_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site and day, with flow, water level and rainfall as columns."""
    return resample.build_site_day_table(Telemetry.from_folder(spark, data_dir))
