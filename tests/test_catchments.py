"""Test catchment outlines against exact geometry, and the runoff model against rivers with a known response."""

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugespark.models.runoff import simulate_flows
from gaugespark.operators.outlines import validate_outlines, compute_grid_cell_weights
from gaugespark.plans import regional
from gaugespark.reporting import REPORT_DIR_KEY
from tests.comparison import assert_same_table

START = dt.date(2023, 1, 1)


def ring_edges(ring: list[tuple]) -> list[tuple]:
    return list(zip(ring, ring[1:] + ring[:1]))


def area(ring: list[tuple]) -> Fraction:
    return abs(sum(Fraction(a[0] * b[1] - b[0] * a[1], 2) for a, b in ring_edges(ring)))


def clip_ring_to_cell(ring: list[tuple], node: tuple[int, int]) -> list[tuple]:
    """Clip a ring to the grid cell centred on a node, one boundary at a time (Sutherland-Hodgman)."""
    for axis, sign in product((0, 1), (1, -1)):
        clipped = []
        for a, b in ring_edges(ring):
            signed_dist_a, signed_dist_b = (
                2_500 + sign * (node[axis] - vertex[axis]) for vertex in (a, b)
            )
            clipped += [a] * (signed_dist_a >= 0)
            if signed_dist_a * signed_dist_b < 0:
                clipped.append(
                    tuple(
                        p
                        + (q - p)
                        * Fraction(signed_dist_a, signed_dist_a - signed_dist_b)
                        for p, q in zip(a, b)
                    )
                )
        ring = clipped
    return ring


def find_edge_intersections(edge_a: tuple, edge_b: tuple) -> set[tuple]:
    """Return the intersection points of two edges, solved parametrically. Overlapping edges yield two points."""
    ((ax, ay), (bx, by)), ((cx, cy), (dx, dy)) = edge_a, edge_b
    if determinant := (bx - ax) * (dy - cy) - (by - ay) * (dx - cx):
        s = Fraction((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx), determinant)
        t = Fraction((cx - ax) * (by - ay) - (cy - ay) * (bx - ax), determinant)
        return (
            {(ax + s * (bx - ax), ay + s * (by - ay))}
            if 0 <= s <= 1 and 0 <= t <= 1
            else set()
        )
    overlap_endpoints = (
        p
        for p in (*edge_a, *edge_b)
        if all(min(edge) <= p <= max(edge) for edge in (edge_a, edge_b))
    )
    return set() if area([*edge_a, edge_b[0]]) else set(overlap_endpoints)


def is_simple_polygon(ring: list[tuple]) -> bool:
    edges = [(a, b) for a, b in ring_edges(ring) if a != b]
    pairs = combinations(enumerate(edges), 2)
    adjacent_offsets = (1, len(edges) - 1)
    return area(ring) > 0 and all(
        len(find_edge_intersections(a, b)) == (j - i in adjacent_offsets)
        for (i, a), (j, b) in pairs
    )


def test_outline_validation_and_cell_weights_match_exact_geometry(table):
    rng, rings = random.Random(3), []
    for _ in range(500):
        step = rng.choice([1, 7, 2_500, 3_331])
        rings.append(
            [
                (step * rng.randint(-2, 2), step * rng.randint(-2, 2))
                for _ in range(rng.randint(3, 6))
            ]
        )
    for vertex_count in (9, 40, 120):
        polar_coords = (
            (rng.uniform(3_000, 14_000), math.tau * i / vertex_count)
            for i in range(vertex_count)
        )
        rings.append(
            [
                (
                    1_500_000 + int(r * math.cos(angle)),
                    5_200_000 + int(r * math.sin(angle)),
                )
                for r, angle in polar_coords
            ]
        )
    valid_df, invalid_df = validate_outlines(
        table("catchment_outlines", list(enumerate(rings)))
    )
    simple_rings = {
        site: ring for site, ring in enumerate(rings) if is_simple_polygon(ring)
    }
    assert {row.site_id: row.area for row in valid_df.collect()} == {
        site: area(ring) for site, ring in simple_rings.items()
    }
    assert 100 < len(simple_rings) == len(rings) - invalid_df.count() < 400

    expected = {}
    for site, ring in simple_rings.items():
        axes = (
            range(min(axis) // 5_000 * 5_000, max(axis) + 5_000, 5_000)
            for axis in zip(*ring)
        )
        expected |= {
            (site, *node): float(area(clip_ring_to_cell(ring, node)))
            for node in product(*axes)
        }
    weights = {
        row[:3]: row.weight for row in compute_grid_cell_weights(valid_df).collect()
    }
    assert weights == pytest.approx(
        {key: weight for key, weight in expected.items() if weight >= 1}, abs=1e-4
    )


def test_reports_invalid_outlines_with_reason(spark, awkward_dir, configure, tmp_path):
    configure({REPORT_DIR_KEY: str(tmp_path)})
    assert {
        row.site_id for row in regional.catchment_rainfall(spark, awkward_dir).collect()
    } == {1, 3, 98}
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/outlines_not_used").drop("run").collect()
    )
    assert reasons == {
        2: "missing",
        4: "too_few_corners",
        5: "meets_itself",
        6: "null_corner",
        8: "too_few_corners",
    }


def test_flags_extreme_and_null_vertices_without_raising(table):
    outlines = table(
        "catchment_outlines",
        [(1, [(-(2**63), 0), (2**63 - 1, 5), (0, 2**62)]), (2, [(0, 0), None])],
    )
    assert dict(validate_outlines(outlines).unusable.collect()) == {
        1: "too_wide",
        2: "null_corner",
    }


def test_runoff_model_fits_past_rainfall_without_leaking_held_out_days(spark):
    rng = np.random.default_rng(4)
    rain = rng.exponential(8, 400) * (rng.random(400) < 0.4)
    true_flow = 2 + np.convolve(rain, [0, *(0.6 ** np.arange(30))])[:400]
    rainfall_rows = [
        (7, START + dt.timedelta(day), float(rain[day]))
        for day in range(400)
        if not 100 <= day < 110
    ]
    rainfall = spark.createDataFrame(
        rainfall_rows, "site_id long, date date, rainfall double"
    )
    series_by_point = {
        1: enumerate(true_flow[50:350].tolist(), 50),
        2: enumerate([3.0] * 190),
        3: enumerate([1.0] * 189),
    }
    flow_rows = [
        (point, 7, START + dt.timedelta(day), flow)
        for point, series in series_by_point.items()
        for day, flow in series
    ]
    flows = spark.createDataFrame(
        flow_rows, "point_id long, site_id long, date date, flow double"
    )

    result = simulate_flows(flows, rainfall).toArrow()
    by_point = result.to_pandas().sort_values("date").groupby("point_id")
    assert by_point.size().to_dict() == {
        1: 390,
        2: 390,
    } and by_point.held_out.sum().to_dict() == {1: 96, 2: 60}
    varying = by_point.get_group(1)
    constant = by_point.get_group(2)
    held_out = varying[varying.held_out]
    efficiency = 1 - (
        (held_out.simulated_flow - held_out.flow) ** 2
    ).mean() / held_out.flow.var(ddof=0)
    assert (
        varying.efficiency.tolist() == pytest.approx([efficiency] * 390)
        and efficiency > 0.98
    )
    assert varying.simulated_flow[-50:].to_numpy() == pytest.approx(
        true_flow[350:], abs=true_flow.std() / 4
    )
    assert (
        constant.efficiency.isna().all()
        and constant.simulated_flow.to_numpy() == pytest.approx(3, abs=1e-3)
    )

    from_cutoff = col("date") >= START + dt.timedelta(300)
    perturbed_inputs = (
        df.withColumn(df.columns[-1], when(from_cutoff, 99.0).otherwise(df[-1]))
        for df in (flows, rainfall)
    )
    simulations = simulate_flows(*perturbed_inputs), spark.createDataFrame(result)
    assert_same_table(
        *(
            df.where(~from_cutoff).select("point_id", "date", "simulated_flow")
            for df in simulations
        )
    )


def test_median_efficiency_on_sample_rivers_exceeds_threshold(spark, large_dir):
    daily_flows = regional.rainfall_runoff_model(spark, large_dir).toArrow().to_pandas()
    efficiencies = daily_flows.groupby("point_id").efficiency.first()
    assert (
        daily_flows.simulated_flow.min() >= 0
        and efficiencies.count() >= 50
        and efficiencies.median() > 0.7
    )
