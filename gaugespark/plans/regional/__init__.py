"""Plans for long-term and spatial analysis of floods, droughts and rainfall."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugespark.models import runoff
from gaugespark.operators import (
    catalog,
    catchments,
    long_records,
    outlines,
    rain_network,
)
from gaugespark.reporting import write_report
from gaugespark.sources.tables import Telemetry, read_table

_FULL_RECORD_TABLES = ("samples", "sample_history")


def _load_samples_by_mtype(
    spark: SparkSession, data_dir: str, mtype: str, *table_names: str
) -> DataFrame:
    samples = reduce(
        DataFrame.union, (read_table(spark, data_dir, name) for name in table_names)
    )
    return catalog.get_samples_for_mtype(
        Telemetry.from_folder(spark, data_dir).with_samples(samples), mtype
    )


def _gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "site_locations")
    return rain_network.get_gauge_locations(
        Telemetry.from_folder(spark, data_dir), locations
    )


def _load_monthly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_records.monthly_rain(
        _load_samples_by_mtype(spark, data_dir, catalog.RAINFALL, *_FULL_RECORD_TABLES)
    )


def flood_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each river's floods for 2- to 100-year return periods from the annual maxima of its full record."""
    return long_records.flood_frequency(
        _load_samples_by_mtype(spark, data_dir, catalog.FLOW, *_FULL_RECORD_TABLES)
    )


def low_flow_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each river's seven-day low flows for 2- to 100-year return periods, used to set abstraction limits."""
    return long_records.low_flow_frequency(
        _load_samples_by_mtype(spark, data_dir, catalog.FLOW, *_FULL_RECORD_TABLES)
    )


def flow_against_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's flow with the seasonal normal from the gauge's historical record."""
    current_df, history_df = (
        _load_samples_by_mtype(spark, data_dir, catalog.FLOW, name)
        for name in _FULL_RECORD_TABLES
    )
    return long_records.compare_flow_to_normal(current_df, history_df)


def rain_drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-, 6- and 12-month standardised precipitation index (SPI) for each rain gauge."""
    return long_records.standardised_precipitation_index(
        _load_monthly_rain(spark, data_dir)
    )


def rain_gauge_double_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and by how much each rain gauge's catch changed, using double-mass analysis against its neighbours."""
    return rain_network.double_mass_analysis(
        _load_monthly_rain(spark, data_dir), _gauges(spark, data_dir)
    )


def homogenised_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rainfall per gauge, with the months before its change point scaled to match its later catch."""
    return rain_network.homogenise_rainfall(
        _load_monthly_rain(spark, data_dir), _gauges(spark, data_dir)
    )


def rainfall_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily rainfall onto a five-kilometre grid to estimate it at ungauged locations."""
    daily_rain_df = long_records.aggregate_daily_readings(
        _load_samples_by_mtype(spark, data_dir, catalog.RAINFALL, "samples")
    )
    return rain_network.interpolate_rainfall_grid(
        daily_rain_df, _gauges(spark, data_dir)
    )


def catchment_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall over each river gauge's catchment and write a report of invalid outlines."""
    valid_df, invalid_df = outlines.validate_outlines(
        read_table(spark, data_dir, "catchment_outlines")
    )
    write_report(invalid_df, "outlines_not_used")
    return catchments.catchment_rainfall(
        rainfall_grid(spark, data_dir), outlines.compute_grid_cell_weights(valid_df)
    )


def catchment_runoff_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catchment's ratio of runoff to rainfall, by month and over its full record."""
    flows = catchments.daily_flows(Telemetry.from_folder(spark, data_dir))
    return catchments.runoff_ratios(flows, catchment_rainfall(spark, data_dir))


def rainfall_runoff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily flow from catchment rainfall alone and report model efficiency on each gauge's held-out days."""
    flows = catchments.daily_flows(Telemetry.from_folder(spark, data_dir))
    return runoff.simulate_flows(flows, catchment_rainfall(spark, data_dir))
