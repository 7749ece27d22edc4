"""Validate polygon outlines as simple rings and compute their overlap with the cells of a grid.

Each ring is exploded into edges, and each edge is split into one segment per grid column it crosses. Edges are compared
only when they share a cell, and areas are sums over the segments, so the work scales linearly with the vertex count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    try_divide,
    when,
)

from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize_as_table

_ENDPOINT_FIELDS = ("x1", "y1", "x2", "y2")

# Maximum extent in metres. No catchment is wider than the Earth, and this bound prevents integer overflow.
_MAX_EXTENT = 40_000_000


class ValidatedOutlines(NamedTuple):
    """Valid rings with ``corners`` and ``area`` in square metres, and invalid ones with a ``reason``, by ``site_id``."""

    usable: DataFrame
    unusable: DataFrame


def validate_outlines(outlines: DataFrame) -> ValidatedOutlines:
    """Split rings of ``easting`` and ``northing`` vertices into valid and invalid ones.

    Either winding order and consecutive duplicate vertices are allowed. The rejection reason is the first that applies
    of ``missing``, ``null_corner``, ``too_wide``, ``too_few_corners`` and ``meets_itself``. The last means that the
    ring crosses, touches or retraces itself, as every zero-area ring does.
    """
    extents = (
        array_max(axis).cast("double") - array_min(axis)
        for axis in ("outline.easting", "outline.northing")
    )
    reason = (
        when(isnull("outline"), "missing")
        .when(
            expr(
                "exists(outline, corner -> corner.easting IS NULL OR corner.northing IS NULL)"
            ),
            "null_corner",
        )
        .when(greatest(*extents) > _MAX_EXTENT, "too_wide")
        .when(size("corners") < 3, "too_few_corners")
    )
    vertices = expr(
        "filter(outline, (corner, at) -> corner != outline[(at + 1) % size(outline)])"
    )
    with_vertices = outlines.withColumn("corners", vertices)
    rings = materialize_as_table(
        with_vertices.select("site_id", "corners", reason.alias("reason"))
    )
    well_formed = rings.filter("reason IS NULL").drop("reason")
    self_intersecting = materialize_as_table(
        _find_self_intersecting_rings(_explode_edges(well_formed))
    )

    twice_area = aggregate(
        _build_edge_array(), lit(0.0), lambda acc, e: acc + (e.x1 * e.y2 - e.x2 * e.y1)
    )
    valid_rings = well_formed.join(
        self_intersecting, "site_id", "left_anti"
    ).withColumn("area", F.abs(twice_area) / 2)
    malformed = rings.filter("reason IS NOT NULL").select("site_id", "reason")
    return ValidatedOutlines(
        valid_rings,
        malformed.union(self_intersecting.withColumn("reason", lit("meets_itself"))),
    )


def compute_grid_cell_weights(
    valid_rings: DataFrame, cell_size: int = 5_000
) -> DataFrame:
    """Compute each ring's overlap area, ``weight``, with the cell centred on each grid node.

    By Green's theorem, the overlap is the sum, over the edge segments in that grid column, of the signed area of the
    cell below each segment. Overlaps smaller than one square metre are dropped.
    """
    segments = _pieces(_explode_edges(valid_rings).withColumn("side", lit(cell_size)))
    bottom_row = F.min(floor(col("low") / cell_size)).over(
        Window.partitionBy("site_id", "column")
    )
    cells = segments.withColumn("bottom", bottom_row).selectExpr(
        "*", "explode(sequence(bottom, floor(high / side))) AS row"
    )

    low, high = (col(end) - col("row") * cell_size for end in ("low", "high"))
    clamped_low, clamped_high = (
        least(greatest(end, lit(0.0)), lit(cell_size)) for end in (low, high)
    )
    extent_above = greatest(high, lit(cell_size)) - greatest(low, lit(cell_size))
    mean_height = when(
        high > low,
        (
            (clamped_high - clamped_low) * (clamped_high + clamped_low) / 2
            + extent_above * cell_size
        )
        / (high - low),
    )
    node_coords = (col("column") * cell_size).alias("easting"), (
        col("row") * cell_size
    ).alias("northing")
    overlap_area = F.abs(F.sum(col("run") * mean_height.otherwise(clamped_low)))
    weights = (
        cells.groupBy("site_id", *node_coords)
        .agg(overlap_area.alias("weight"))
        .filter(F.round("weight", 5) >= 1)
    )
    return join_lookup(weights, valid_rings.select("site_id", "area"), ["site_id"])


def _build_edge_array() -> Column:
    """Build an array of edges from ``corners``, with endpoints relative to the first vertex."""
    start = "corner"
    end = "corners[(at + 1) % size(corners)]"
    coords = (
        f"{vertex}.{axis} - corners[0].{axis}"
        for vertex in (start, end)
        for axis in ("easting", "northing")
    )
    fields = ", ".join(
        f"{value} AS {name}"
        for value, name in zip(coords, _ENDPOINT_FIELDS, strict=True)
    )
    return expr(f"transform(corners, (corner, at) -> struct({fields}))")


def _explode_edges(rings: DataFrame) -> DataFrame:
    """Return one row per ``edge``, with its ring's ``origin``, edge count ``edges`` and mean edge length ``side``."""
    perimeter = aggregate(
        "list", lit(0.0), lambda acc, e: acc + hypot(e.x2 - e.x1, e.y2 - e.y1)
    )
    edge_arrays = rings.select(
        "site_id", col("corners")[0].alias("origin"), _build_edge_array().alias("list")
    )
    with_stats = edge_arrays.withColumns(
        {"edges": size("list"), "side": ceil(perimeter / size("list"))}
    )
    # Pack into a struct and inline it as an optimizer barrier; otherwise the perimeter is recomputed for every edge.
    with_barrier = with_stats.select(inline(array(struct(*with_stats.columns))))
    exploded = with_barrier.select(
        "site_id", "origin", "edges", "side", posexplode("list").alias("edge", "ends")
    )
    return exploded.select("*", "ends.*").drop("ends")


def _pieces(edges: DataFrame) -> DataFrame:
    """Split edges into one segment per grid column, for cells of size ``side`` centred on multiples of ``side``.

    Each segment has a signed west-to-east ``run``, and ``low`` and ``high`` heights measured from the bottom of row 0.
    """
    cell_size = col("side")
    x1, x2 = (col(end) + col("origin.easting") + cell_size / 2 for end in ("x1", "x2"))
    y1, y2 = (col(end) + col("origin.northing") + cell_size / 2 for end in ("y1", "y2"))
    segments = edges.withColumn(
        "column", explode(sequence(floor(x1 / cell_size), floor(x2 / cell_size)))
    )
    entry_x, exit_x = (
        least(greatest(x, col("column") * cell_size), (col("column") + 1) * cell_size)
        for x in (x1, x2)
    )
    slope = try_divide(y2 - y1, x2 - x1)
    heights = coalesce(y1 + (entry_x - x1) * slope, y1), coalesce(
        y2 + (exit_x - x2) * slope, y2
    )
    return segments.withColumns(
        {"run": exit_x - entry_x, "low": least(*heights), "high": greatest(*heights)}
    )


def _find_self_intersecting_rings(edges: DataFrame) -> DataFrame:
    """Return the ``site_id`` of each ring with two edges that intersect, ignoring the vertex adjacent edges share."""
    # A 1 mm tolerance absorbs rounding error, so intersecting edges always share a cell.
    cells = _pieces(edges).selectExpr(
        "site_id",
        "column",
        "explode(sequence(floor((low - 0.001) / side), floor((high + 0.001) / side))) AS row",
        f"struct(edge, edges, {', '.join(_ENDPOINT_FIELDS)}) AS a",
    )
    pairs = cells.join(
        cells.withColumnRenamed("a", "b"), ["site_id", "column", "row"]
    ).filter("a.edge < b.edge")
    a, b = col("a"), col("b")

    def get_orientations(edge: Column, other: Column) -> list[Column]:
        endpoints = (other.x1, other.y1), (other.x2, other.y2)
        return [
            signum(
                (edge.x2 - edge.x1) * (y - edge.y1)
                - (edge.y2 - edge.y1) * (x - edge.x1)
            )
            for x, y in endpoints
        ]

    def may_intersect(edge: Column, other: Column) -> Column:
        start_sign, end_sign = get_orientations(edge, other)
        x_in_bounds = greatest(other.x1, other.x2) >= least(edge.x1, edge.x2)
        return (
            (start_sign * end_sign <= 0)
            & x_in_bounds
            & (greatest(other.y1, other.y2) >= least(edge.y1, edge.y2))
        )

    are_adjacent = (b.edge - a.edge).isin(lit(1), a.edges - 1)
    are_opposed = (a.x2 - a.x1) * (b.x2 - b.x1) + (a.y2 - a.y1) * (b.y2 - b.y1) < 0
    retraces = are_opposed & (
        array(*get_orientations(a, b)) == array(lit(0.0), lit(0.0))
    )
    intersects = when(are_adjacent, retraces).otherwise(
        may_intersect(a, b) & may_intersect(b, a)
    )
    return pairs.filter(intersects).select("site_id").distinct()
