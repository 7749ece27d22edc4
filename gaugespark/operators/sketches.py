"""Approximate aggregates from mergeable sketches, whose size does not grow with the number of readings or points."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from gaugespark.functions import clock, is_finite
from gaugespark.operators import catalog
from gaugespark.scaling.joins import join_lookup
from gaugespark.sources.tables import Telemetry

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2**14 registers use 16 KB and give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def value_quantiles(
    telemetry: Telemetry,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 400,
) -> DataFrame:
    """Estimate quantiles of the raw values per mtype and month, with a rank error of at most ``1 / accuracy``."""
    mtypes = (
        catalog.point_mtypes(telemetry)
        .filter("mtype IS NOT NULL")
        .select("point_id", "mtype")
    )
    estimates = percentile_approx("value", list(quantiles.values()), accuracy)
    monthly_stats = (
        join_lookup(telemetry.samples.filter(is_finite("value")), mtypes, ["point_id"])
        .groupBy("mtype", clock.month_of("ts").alias("month_start"))
        .agg(count("*").alias("value_count"), estimates.alias("q"))
    )
    return monthly_stats.withColumns(
        {name: col("q")[i] for i, name in enumerate(quantiles)}
    ).drop("q")


def build_daily_point_sketches(samples: DataFrame) -> DataFrame:
    """Return each date's count of finite values and a HyperLogLog sketch of the points that reported them."""
    daily_point_counts = (
        samples.filter(is_finite("value"))
        .groupBy(clock.day_of("ts").alias("date"), "point_id")
        .count()
    )
    return daily_point_counts.groupBy("date").agg(
        F.sum("count").alias("value_count"),
        hll_sketch_agg("point_id", _HLL_LG_CONFIG_K).alias("points"),
    )


def estimate_active_points(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct active points per date and over a trailing window of ``days`` days, using only daily sketches.

    A date may have several sketches, for example when late-arriving readings were aggregated separately.
    """
    # Build the window from shorter sub-windows, so each date needs only about 2 * sqrt(days) unions.
    subwindow_days = math.isqrt(days)
    offsets = sorted(
        {*range(0, days - subwindow_days, subwindow_days), days - subwindow_days}
    )
    rolling_sketches = _union_lagged_sketches(
        _union_lagged_sketches(sketches, range(subwindow_days)), offsets
    )
    daily_counts = sketches.groupBy("date").agg(
        F.sum("value_count").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("points")).alias("active_day"),
    )
    return daily_counts.join(
        rolling_sketches.select(
            "date", hll_sketch_estimate("points").alias(f"active_{days}_days")
        ),
        "date",
    )


def _union_lagged_sketches(sketches: DataFrame, lags: Iterable[int]) -> DataFrame:
    """For each date, union the sketches from ``lag`` days earlier for every lag in ``lags``."""
    lagged = sketches.withColumn("delay", explode(lit(list(lags))))
    return lagged.groupBy(date_add("date", "delay").alias("date")).agg(
        hll_union_agg("points").alias("points")
    )


def find_heavy_hitter_points(samples: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every point with more than ``share`` of a month's rows, and none with less than ``share / 2``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The sketch is sized
    to keep this below ``share / 4``, and points with an estimated share of at least ``0.75 * share`` are returned.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    monthly_top_k = samples.groupBy(clock.month_of("ts").alias("month_start")).agg(
        expr(f"approx_top_k(point_id, {top_k}, {num_counters})").alias("top"),
        count("*").alias("total_rows"),
    )
    candidates = monthly_top_k.select(
        "month_start", inline("top").alias("point_id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
