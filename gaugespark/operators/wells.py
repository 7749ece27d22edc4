"""Long-term trends in groundwater levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    unix_date,
)

from gaugespark.functions import trend
from gaugespark.operators import catalog
from gaugespark.operators.resample import read_non_null_values
from gaugespark.operators.site_ids import site_external_ids
from gaugespark.sources.tables import Telemetry

DAYS_PER_YEAR = 365.25


def well_level_trend(telemetry: Telemetry, min_weeks: int = 4) -> DataFrame:
    """Compute the Theil-Sen slope and Mann-Kendall score of each well's weekly mean water levels.

    Both statistics are rank-based, so they are robust to a few outlier weeks.
    """
    wells = site_external_ids(telemetry.sites).filter("kind = 'well'")
    weekly_levels = read_non_null_values(telemetry, catalog.WATER_LEVEL, "W")
    week_struct = struct(unix_date("date").cast("double").alias("day"), "value")
    trends = (
        weekly_levels.join(wells, "ext_site_id", "left_semi")
        .groupBy("ext_site_id", "point_id")
        .agg(
            count("*").alias("week_count"),
            sort_array(collect_list(week_struct)).alias("weeks"),
        )
        .filter(col("week_count") >= max(min_weeks, 2))
        .withColumn("trend", trend.theil_sen(col("weeks.day"), col("weeks.value")))
    )
    return trends.select(
        "ext_site_id",
        "point_id",
        "week_count",
        (col("trend.slope") * DAYS_PER_YEAR).alias("slope_per_year"),
        col("trend.score").alias("trend_score"),
    )
