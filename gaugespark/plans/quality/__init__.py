"""Plans for data quality checks on raw samples and downsampling for plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.operators import catalog, clipping, quality, reduction
from gaugespark.operators.resample import read_series
from gaugespark.sources.tables import Telemetry, read_table


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and report whether their values agree."""
    return quality.find_duplicate_readings(read_table(spark, data_dir, "samples"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each point's series relative to its own logging interval."""
    return quality.find_series_gaps(read_table(spark, data_dir, "samples"))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of days with data per series and month."""
    return quality.series_completeness(Telemetry.from_folder(spark, data_dir))


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor was stuck at a constant value."""
    return quality.find_flatline_runs(read_table(spark, data_dir, "samples"))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated readings that deviate sharply from adjacent readings, excluding rain gauges."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return catalog.exclude_rain_gauges(
        quality.find_spikes(telemetry.samples), telemetry
    )


def clipped_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a plausible value range for each sensor, excluding rain gauges."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return catalog.exclude_rain_gauges(
        clipping.clipped_value_limits(telemetry.samples), telemetry
    )


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous series over a complete daily date range, with gaps of up to a week filled."""
    return quality.daily_series_filled(Telemetry.from_folder(spark, data_dir))


def screened_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily values for every series after removing duplicates, fault codes and spikes."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    return read_series(telemetry.with_samples(quality.screen_samples(telemetry)))


def series_plot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to 100 time buckets, preserving its minima and maxima."""
    return reduction.plot_envelope(read_table(spark, data_dir, "samples"))


def series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the readings needed to reconstruct each series to within 2 percent of its range."""
    return reduction.thin_series(read_table(spark, data_dir, "samples"))
