"""Approximate network-wide statistics computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.operators import sketches
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.stored import StoredTable
from gaugespark.sources.tables import Telemetry, read_table


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile values per measurement type and month."""
    return sketches.value_quantiles(Telemetry.from_folder(spark, data_dir))


def approx_active_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active point counts from one stored sketch per day."""
    sketch_table = StoredTable(spark, create_scratch_folder(spark, "sketches"))
    sketch_table.append(
        sketches.build_daily_point_sketches(read_table(spark, data_dir, "samples"))
    )
    return sketches.estimate_active_points(sketch_table.read())


def approx_busiest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter points that produce more than 0.2 percent of a month's rows."""
    return sketches.find_heavy_hitter_points(read_table(spark, data_dir, "samples"))
