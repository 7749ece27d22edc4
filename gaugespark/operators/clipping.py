"""Estimate a plausible value range for each point by iterative outlier removal (sigma clipping).

Values are counted first, so each pass runs over distinct values. Nearly every point has low enough cardinality
to be clipped within a single array column. High-cardinality points use distributed aggregations for each pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from gaugespark.functions import is_finite
from gaugespark.scaling.joins import Lookup, join_lookup
from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.settings import ARRAY_ROWS

# Prevents floating-point error from clipping values of a constant series.
_TOLERANCE = 1e-9


def clipped_value_limits(
    samples: DataFrame, sigmas: float = 4.0, max_passes: int = 10
) -> DataFrame:
    """Remove values more than ``sigmas`` standard deviations from the mean, until convergence or ``max_passes``.

    Returns, per point, the number of passes that removed values, the counts of kept and removed values,
    and the mean, minimum and maximum of the kept values.
    """
    values = samples.filter(is_finite("value")).select("point_id", "value")
    cardinality = values.groupBy("point_id").agg(
        approx_count_distinct("value", 0.2).alias("distinct")
    )
    high_cardinality = Lookup(
        cardinality.filter(col("distinct") > ARRAY_ROWS.of(samples.sparkSession)),
        ["point_id"],
    )

    counts = values.groupBy("point_id", "value").agg(F.count("*").alias("copies"))
    limits = _clip_with_arrays(
        high_cardinality.attach_to(counts, "left_anti"), sigmas, max_passes
    )
    if high_cardinality.size:
        limits = limits.unionByName(
            _clip_iteratively(
                high_cardinality.attach_to(counts, "left_semi"), sigmas, max_passes
            )
        )
    removed_expr = "value_count - kept_count AS removed_count"
    return limits.selectExpr(
        "point_id",
        "rounds",
        "kept_count",
        removed_expr,
        "mean_value",
        "min_value",
        "max_value",
    )


def _clip_with_arrays(counts: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Run the clipping passes as a fold over an array of each point's distinct values."""

    def clip_pass(state: Column, pass_number: Column) -> Column:
        sum_squares = _weighted_sum(
            state.kept,
            lambda value: (value - state.mean_value) * (value - state.mean_value),
        )
        threshold = sigmas * sqrt(sum_squares / state.kept_count) + _TOLERANCE
        inliers = _evaluate_once(
            threshold,
            lambda limit: F.filter(
                state.kept, lambda x: F.abs(x.value - state.mean_value) <= limit
            ),
        )
        next_state = _evaluate_once(
            inliers,
            lambda kept: when(
                size(kept) < size(state.kept), _compute_pass_state(kept, pass_number)
            ),
        )
        return coalesce(when(state.rounds == pass_number - 1, next_state), state)

    points = counts.groupBy("point_id").agg(
        collect_list(struct("value", "copies")).alias("values"),
        F.sum("copies").alias("value_count"),
    )
    final_state = aggregate(
        sequence(lit(1), lit(max_passes)),
        _compute_pass_state(col("values"), lit(0)),
        clip_pass,
    )
    min_max_cols = {
        "min_value": array_min("kept.value"),
        "max_value": array_max("kept.value"),
    }
    return (
        points.select("point_id", "value_count", inline(array(final_state)))
        .withColumns(min_max_cols)
        .drop("kept")
    )


def _compute_pass_state(inliers: Column, pass_count: Column) -> Column:
    """Build the state after a pass. The mean is computed from offsets, so it is exact for a constant series."""
    count = aggregate(inliers, lit(0).cast("long"), lambda acc, x: acc + x.copies)
    origin = inliers[0].value
    mean = origin + _weighted_sum(inliers, lambda value: value - origin) / count
    return struct(
        inliers.alias("kept"),
        pass_count.alias("rounds"),
        count.alias("kept_count"),
        mean.alias("mean_value"),
    )


def _weighted_sum(counts: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(counts, lit(0.0), lambda acc, x: acc + x.copies * func(x.value))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def _clip_iteratively(counts: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Clip with distributed aggregations. Inliers always form an interval, so each pass stores bounds, not values."""
    counts = materialize_as_table(counts)
    total_count = F.sum("copies")

    def compute_state(
        df: DataFrame, pass_count: Column, value_count: Column, origin: Column
    ) -> Lookup:
        stats = df.groupBy("point_id").agg(
            pass_count.alias("rounds"),
            value_count.alias("value_count"),
            total_count.alias("kept_count"),
            (
                F.max(origin)
                + F.sum(col("copies") * (col("value") - origin)) / total_count
            ).alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        return Lookup(materialize_as_table(stats), ["point_id"])

    state = compute_state(counts, lit(0), total_count, lit(0.0))
    deviation = col("value") - col("mean_value")
    for pass_number in range(1, max_passes + 1):
        in_range = state.attach_to(counts).filter(
            "value BETWEEN min_value AND max_value"
        )
        threshold = (
            sigmas * sqrt(F.sum(col("copies") * deviation * deviation) / total_count)
            + _TOLERANCE
        )
        with_threshold = join_lookup(
            in_range,
            in_range.groupBy("point_id").agg(threshold.alias("reach")),
            ["point_id"],
        )
        pass_count = F.max("rounds") + (total_count < F.max("kept_count")).cast("int")
        inliers = with_threshold.filter(F.abs(deviation) <= col("reach"))
        state = compute_state(
            inliers, pass_count, F.max("value_count"), col("mean_value")
        )
        if state.rows.filter(col("rounds") == pass_number).isEmpty():
            break
    return state.rows
