"""Spatial rain gauge analysis: gridded daily rainfall and consistency checks against neighbouring gauges.

Coordinates are integer metres on a planar grid. Each gauge is matched only to nearby grid cells, which avoids a
cross join, so cost is linear rather than quadratic in the number of gauges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from gaugespark.functions.clock import floor_to_multiple
from gaugespark.operators import catalog
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize, materialize_with_metrics
from gaugespark.scaling.tasks import repartition_by_keys, estimate_partitions_from_rows
from gaugespark.sources.tables import Network

_COORDINATE_COLUMNS = ("easting", "northing")


def get_gauge_locations(network: Network, site_locations: DataFrame) -> DataFrame:
    """Return ``point_id``, ``site_id``, ``easting`` and ``northing`` for rain gauges that have both coordinates."""
    gauges = (
        catalog.point_mtypes(network)
        .filter(col("mtype") == catalog.RAINFALL)
        .select("point_id", "site_id")
    )
    return join_lookup(
        gauges,
        site_locations.select("site_id", *_COORDINATE_COLUMNS).dropna(),
        ["site_id"],
    )


def interpolate_rainfall_grid(
    daily_totals: DataFrame,
    gauges: DataFrame,
    spacing: int = 5_000,
    radius: int = 20_000,
) -> DataFrame:
    """Interpolate each gauge's daily ``total`` to grid nodes within ``radius``, using inverse squared distance weighting.

    Co-located gauges are aggregated first. Rows are then replicated to every region in range and partitioned by date
    and region before being exploded to nodes, so each node is aggregated in one task and node rows are never shuffled.
    """
    location_totals = (
        join_lookup(daily_totals, gauges, ["point_id"])
        .groupBy(
            "date", *(col(axis).alias(f"gauge_{axis}") for axis in _COORDINATE_COLUMNS)
        )
        .agg(count("*").alias("gauges"), F.sum("total").alias("total"))
    )
    region_width = 20 * radius
    region_keys = [f"region_{axis}" for axis in _COORDINATE_COLUMNS]
    with_regions = _explode_nearby_cells(
        location_totals, region_width, radius, "region_"
    )
    # Each row explodes into dozens, so size partitions by node count rather than by input bytes.
    partitioned = repartition_by_keys(
        with_regions, "date", *region_keys, growth=(radius // spacing + 1) ** 2
    )
    nodes = _explode_nearby_cells(partitioned, spacing, radius).withColumn(
        "squared", _squared_distance()
    )
    for axis in _COORDINATE_COLUMNS:
        nodes = nodes.filter(
            floor_to_multiple(col(axis), region_width) == col(f"region_{axis}")
        )
    weight = 1 / greatest("squared", lit(1))
    grid = (
        nodes.filter(col("squared") <= radius**2)
        .groupBy(*region_keys, *_COORDINATE_COLUMNS, "date")
        .agg(
            F.sum("gauges").alias("gauge_count"),
            sqrt(F.min("squared")).alias("nearest_metres"),
            (F.sum(weight * col("total")) / F.sum(weight * col("gauges"))).alias(
                "rainfall"
            ),
        )
    )
    return grid.drop(*region_keys)


def double_mass_analysis(
    monthly_totals: DataFrame,
    gauges: DataFrame,
    radius: int = 25_000,
    min_months: int = 12,
) -> DataFrame:
    """Compare each gauge's cumulative monthly rainfall with that of its neighbours and locate the breakpoint.

    A neighbour is a gauge at another site within ``radius`` with at least ``min_months`` overlapping months, over which
    its rainfall is scaled to match the gauge's. ``departure`` is the deviation from the line joining the curve's ends.
    At the largest departure, ``is_break`` is set and ``catch_ratio`` is the later slope divided by the earlier one.
    """
    totals = materialize(monthly_totals)
    record_extents = totals.groupBy("point_id").agg(
        count("*").alias("length"),
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
    )
    neighbours = _find_neighbours(
        materialize(gauges.join(record_extents, "point_id", "left_semi")), radius
    )
    pairs, metrics = materialize_with_metrics(
        neighbours.join(record_extents, "point_id"), months=F.sum("length")
    )
    # Each pair expands to hundreds of monthly rows, so size partitions by that count and avoid broadcasting either side.
    num_partitions = estimate_partitions_from_rows(
        monthly_totals.sparkSession, metrics["months"] or 0
    )
    join_keys = ["point_id", "month_start"]
    neighbour_totals = totals.toDF("neighbour_id", "month_start", "their_rain")
    pair_months = pairs.repartition(num_partitions, "neighbour_id").join(
        neighbour_totals.hint("merge"), "neighbour_id"
    )
    in_range = pair_months.filter("month_start BETWEEN first AND last")
    overlapping = (
        in_range.repartition(num_partitions, *join_keys)
        .join(totals.hint("merge"), join_keys)
        .repartition(num_partitions, "point_id")
    )
    pair_window = Window.partitionBy("point_id", "neighbour_id")
    scale = try_divide(
        F.sum("rain").over(pair_window), F.sum("their_rain").over(pair_window)
    )
    scaled = overlapping.withColumn(
        "scale", when(count("*").over(pair_window) >= min_months, scale)
    ).filter("scale > 0")
    with_reference = scaled.groupBy("point_id", "month_start", "rain").agg(
        count("*").alias("neighbour_count"),
        expr("avg(scale * their_rain) AS reference"),
    )

    gauge_window = Window.partitionBy("point_id")
    cumulative_window = gauge_window.orderBy("month_start")
    curves = with_reference.withColumns(
        {
            f"cum_{name}": F.sum(name).over(cumulative_window)
            for name in ("rain", "reference")
        }
    )
    cum_rain = col("cum_rain")
    cum_reference = col("cum_reference")
    total_rain = F.max(cum_rain).over(gauge_window)
    total_reference = F.max(cum_reference).over(gauge_window)
    slopes = try_divide(
        total_rain - cum_rain, total_reference - cum_reference
    ), try_divide(cum_rain, cum_reference)
    with_departures = curves.withColumns(
        {
            "departure": cum_rain - cum_reference * total_rain / total_reference,
            "catch_ratio": try_divide(*slopes),
        }
    )
    flagged = with_departures.withColumn(
        "widest",
        F.abs("departure") >= F.max(F.abs("departure")).over(gauge_window) - 1e-6,
    )
    is_break = col("month_start") == F.min(
        when(col("widest"), col("month_start"))
    ).over(gauge_window)
    return flagged.select(
        *(
            "point_id",
            "month_start",
            "neighbour_count",
            "cum_rain",
            "cum_reference",
            "departure",
        ),
        is_break.alias("is_break"),
        when(is_break, col("catch_ratio")).alias("catch_ratio"),
    )


def homogenise_rainfall(
    monthly_totals: DataFrame, gauges: DataFrame, min_months: int = 12
) -> DataFrame:
    """Return each gauge's monthly ``rain`` along with ``adjusted_rain``, corrected to its post-break catch.

    Months up to and including the ``break_month`` from :func:`double_mass_analysis` are scaled by the catch ratio.
    ``factor`` stays 1 if a gauge has no neighbours, no positive ratio, or fewer than ``min_months`` compared months
    on either side of the break.
    """
    totals = materialize(monthly_totals)
    ordered_window = Window.partitionBy("point_id").orderBy("month_start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(ordered_window)
    curves = double_mass_analysis(totals, gauges).withColumn(
        "shorter_side", least(row_number, count("*").over(full_window) - row_number)
    )
    breaks = curves.filter(
        col("is_break")
        & (col("catch_ratio") > 1e-6)
        & (col("shorter_side") >= min_months)
    )
    joined = totals.join(
        breaks.selectExpr("point_id", "month_start AS break_month", "catch_ratio"),
        "point_id",
        "left",
    )
    with_factor = joined.withColumn(
        "factor", expr("IF(month_start <= break_month, catch_ratio, 1D)")
    )
    return with_factor.withColumn("adjusted_rain", col("rain") * col("factor")).drop(
        "catch_ratio"
    )


def _explode_nearby_cells(
    df: DataFrame, cell_width: int, radius: int, prefix: str = ""
) -> DataFrame:
    """Explode each gauge to the south-west corners of the grid cells intersecting its ``radius`` bounding box."""
    for axis in _COORDINATE_COLUMNS:
        centre = col(f"gauge_{axis}")
        corners = sequence(
            floor_to_multiple(centre - radius, cell_width),
            centre + radius,
            lit(cell_width),
        )
        df = df.withColumn(prefix + axis, explode(corners))
    return df


def _squared_distance() -> Column:
    dx, dy = (col(axis) - col(f"gauge_{axis}") for axis in _COORDINATE_COLUMNS)
    return dx * dx + dy * dy


def _find_neighbours(gauges: DataFrame, radius: int) -> DataFrame:
    """Pair each ``point_id`` with every ``neighbour_id`` at another site within ``radius``, joining on cells of that width."""
    cell_keys = {
        f"cell_{axis}": floor_to_multiple(col(axis), radius)
        for axis in _COORDINATE_COLUMNS
    }
    indexed_gauges = gauges.withColumns(cell_keys).withColumnsRenamed(
        {"point_id": "neighbour_id", "site_id": "their_site_id"}
    )
    search_cells = _explode_nearby_cells(
        gauges.withColumnsRenamed(
            {axis: f"gauge_{axis}" for axis in _COORDINATE_COLUMNS}
        ),
        radius,
        radius,
        "cell_",
    )
    nearby_pairs = search_cells.join(indexed_gauges, list(cell_keys)).filter(
        _squared_distance() <= radius**2
    )
    return nearby_pairs.filter("site_id != their_site_id").select(
        "point_id", "neighbour_id"
    )
