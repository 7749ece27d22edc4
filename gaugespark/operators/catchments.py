"""Area-weighted catchment rainfall and runoff ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    when,
)

from gaugespark.functions.clock import floor_to_multiple
from gaugespark.operators import catalog
from gaugespark.operators.long_records import aggregate_daily_readings
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.tasks import repartition_by_keys
from gaugespark.settings import SALT_BUCKETS
from gaugespark.sources.tables import Telemetry

# Daily runoff depth in mm for a flow of one cubic metre per second over one square kilometre.
_MM_PER_CUMEC = 86.4

# Rainfall below this threshold, in mm, is treated as zero.
_MIN_RAIN_MM = 0.0005

_NODE_KEY = ["easting", "northing"]
# Side length of a map tile, in metres. Most catchments fit within a single tile.
_TILE_SIZE = 100_000


def catchment_rainfall(grid: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the area-weighted mean ``rainfall`` per site and date over the grid nodes that have data.

    ``weights`` comes from :func:`~gaugespark.operators.outlines.compute_grid_cell_weights`. ``covered_share`` is the
    fraction of the catchment that those nodes cover.

    Nodes and weights are co-partitioned by tile and a salt derived from the date. Each catchment's daily sums are
    therefore partially aggregated within the partition, and one row per tile is shuffled rather than one per node.
    """
    num_salts = SALT_BUCKETS.of(grid.sparkSession)
    tile_cols = {
        f"tile_{axis}": floor_to_multiple(col(axis), _TILE_SIZE) for axis in _NODE_KEY
    }
    salted_grid = grid.select(
        *_NODE_KEY,
        "date",
        "rainfall",
        pmod(F.hash("date"), lit(num_salts)).alias("salt"),
    )
    node_weights = weights.dropna(subset=_NODE_KEY).select(
        *_NODE_KEY, struct("site_id", "weight", "area").alias("share")
    )
    salted_weights = node_weights.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    combined = repartition_by_keys(
        salted_grid.unionByName(salted_weights, allowMissingColumns=True).withColumns(
            tile_cols
        ),
        *tile_cols,
        "salt",
    )
    nodes = combined.groupBy(*tile_cols, "salt", *_NODE_KEY).agg(
        collect_list("share").alias("shares"),
        expr("collect_list((date, rainfall)) FILTER (WHERE share IS NULL) AS days"),
    )
    weighted = nodes.select("days", inline("shares")).select(
        "site_id", "weight", "area", inline("days")
    )
    return weighted.groupBy("site_id", "date").agg(
        (F.max("area") / 1e6).alias("area_km2"),
        (F.sum("weight") / F.max("area")).alias("covered_share"),
        (F.sum(col("weight") * col("rainfall")) / F.sum("weight")).alias("rainfall"),
    )


def daily_flows(telemetry: Telemetry) -> DataFrame:
    """Return the unrounded mean ``flow`` per flow point and ``date``, with the point's ``site_id``."""
    daily = aggregate_daily_readings(
        catalog.get_samples_for_mtype(telemetry, catalog.FLOW)
    )
    point_sites = (
        catalog.point_mtypes(telemetry)
        .filter(col("mtype") == catalog.FLOW)
        .select("point_id", "site_id")
    )
    return join_lookup(daily, point_sites, ["point_id"]).selectExpr(
        "point_id", "site_id", "date", "mean AS flow"
    )


def runoff_ratios(flows: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Compute ``rain`` and ``runoff`` in mm, and their ratio, per point and month over the days that have both.

    Flows are in cubic metres per second. ``record_ratio`` covers all the point's months. Ratios are null without rain.
    """

    def safe_ratio(runoff: Column, rain: Column) -> Column:
        return when(rain >= _MIN_RAIN_MM, runoff / rain)

    joined = flows.join(rainfall, ["site_id", "date"])
    point_window = Window.partitionBy("point_id")
    monthly = joined.groupBy(
        "point_id", trunc("date", "month").alias("month_start"), "site_id"
    ).agg(
        count("*").alias("day_count"),
        F.sum("rainfall").alias("rain"),
        F.sum(col("flow") * _MM_PER_CUMEC / col("area_km2")).alias("runoff"),
    )
    return monthly.withColumns(
        {
            "runoff_ratio": safe_ratio(col("runoff"), col("rain")),
            "record_ratio": safe_ratio(
                F.sum("runoff").over(point_window), F.sum("rain").over(point_window)
            ),
        }
    )
