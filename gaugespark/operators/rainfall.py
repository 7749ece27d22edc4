"""Rainfall metrics from raw gauge readings: annual maximum depths and daily totals for storage gauges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from gaugespark.functions import clock, exact, is_finite
from gaugespark.functions.recurrences import clamped_levels
from gaugespark.scaling import timeline
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize, materialize_as_table

DURATION_HOURS = (1, 6, 24, 72)

# Envelope curve of world-record point rainfall: depth = 422 mm * hours ** 0.475 (Jennings, 1950).
_RECORD_HOUR, _RECORD_POWER = 422.0, 0.475


def intensity_maxima(
    samples: DataFrame, durations: Sequence[int] = DURATION_HOURS
) -> DataFrame:
    """Return the maximum depth and when it first occurred, per gauge, calendar year and duration in hours.

    A sliding frame would recompute the sum for every window, which is quadratic for a high-frequency logger.
    Instead, each non-zero reading emits a positive delta at its timestamp and a negative delta one duration
    later, and a window's depth is the running total of those deltas.
    """
    readings = materialize(_candidate_window_ends(samples))
    depth = when(col("value") > 0, exact.as_decimal("value"))
    depth_columns = {hours: f"depth_{hours}" for hours in durations}

    delays = when(col("value") > 0, lit([0, *durations])).otherwise(lit([0]))
    deltas = readings.select(
        "*", depth.alias("depth"), explode(delays).alias("delay")
    ).selectExpr(
        "point_id",
        "rain_year",
        f"t + delay * {clock.HOUR} AS t",
        "delay",
        *(
            f"CASE delay WHEN 0 THEN depth WHEN {hours} THEN -depth END AS {name}"
            for hours, name in depth_columns.items()
        ),
    )
    with_blocks = timeline.assign_blocks(deltas)
    windows = timeline.with_running_totals(
        with_blocks, list(depth_columns.values())
    ).filter("delay = 0")

    # The max of (depth, -t) selects the greatest depth and breaks ties by earliest time.
    max_depth_exprs = [
        expr(f"max((coalesce({name}, 0) AS depth, -t AS ago))")
        for name in depth_columns.values()
    ]
    annual_maxima = windows.groupBy("point_id", "rain_year").agg(
        map_from_arrays(lit(list(depth_columns)), array(*max_depth_exprs)).alias("best")
    )
    return annual_maxima.select(
        "point_id", "rain_year", explode("best").alias("duration_hours", "window")
    ).select(
        "point_id",
        "rain_year",
        "duration_hours",
        col("window.depth").cast("double").alias("depth"),
        clock.from_micros(-col("window.ago")).alias("end_ts"),
    )


def _candidate_window_ends(samples: DataFrame) -> DataFrame:
    """Return positive readings and each year's first zero reading. Windows ending at later zeros cannot set a new maximum."""
    valid_samples = samples.filter(is_finite("value") & (col("value") >= 0))
    year = F.year(clock.day_of("ts")).alias("rain_year")
    wet_time = expr("IF(value > 0, ts, NULL) AS wet_time")
    window_ends = valid_samples.groupBy("point_id", year, wet_time).agg(
        F.min("ts").alias("ts"), F.max("value").alias("value")
    )
    return window_ends.select(
        "point_id", "rain_year", clock.to_micros("ts").alias("t"), "value"
    )


def daily_rain_from_totals(
    samples: DataFrame,
    tolerance: float = 2.0,
    dead_band: float = 0.3,
    longest_excursion: int = 4,
) -> DataFrame:
    """Convert storage gauges' running totals to daily ``rain``, and count the times each gauge was ``emptied``.

    Fault codes and short excursions are dropped; see :func:`_find_invalid_totals`. Rain is any increase above the held
    level, attributed to the day of the reading. The held level tracks every increase but only decreases beyond
    ``dead_band``, which suppresses sensor noise while still tracking evaporation. A drop to less than half means the
    gauge was emptied, and its new total counts as rain.

    Returns one row per day with a reading; ``rain`` is null if the day has only the gauge's first reading. After a day
    without readings, ``accumulated_rain`` is the portion of the rain that may have fallen at any time in the last
    ``accumulated_days``; both are 0 otherwise.
    """
    totals = samples.filter("value >= 0")
    invalid_totals = _find_invalid_totals(totals, tolerance, longest_excursion)
    valid_totals = join_lookup(
        totals, invalid_totals, ["point_id", "ts"], "left_anti", reused=True
    )
    total = col("value")
    prev_total = col("value_1")
    is_emptied = (total < prev_total / 2) & (total + dead_band < prev_total)
    date, prev_date = (clock.day_of(clock.from_micros(t)) for t in ("t", "t_1"))
    steps = timeline.ordered_readings(valid_totals, look_back=1).select(
        *timeline.BLOCK_KEY,
        "t",
        total.alias("floor"),
        when(is_emptied, total).otherwise(total + dead_band).alias("ceiling"),
        is_emptied.alias("emptied"),
        date.alias("date"),
        datediff(date, prev_date).alias("days_apart"),
    )
    rain = expr(
        "CASE WHEN emptied THEN floor WHEN days_apart IS NOT NULL THEN greatest(floor - held, 0D) END"
    )
    follows_outage = col("days_apart") > 1
    return (
        _with_held_level(steps)
        .groupBy("point_id", "date")
        .agg(
            F.sum(rain).alias("rain"),
            count_if("emptied").alias("emptied"),
            F.sum(when(follows_outage, rain).otherwise(0.0)).alias("accumulated_rain"),
            F.max(when(follows_outage, col("days_apart")).otherwise(0)).alias(
                "accumulated_days"
            ),
        )
    )


def _with_held_level(steps: DataFrame) -> DataFrame:
    """Add ``held``, the level before each step, where each step clamps the level between its ``floor`` and ``ceiling``.

    Clamps compose into a single clamp, so each block of a long record propagates only two bounds to later blocks.
    """

    def apply_clamps(clamps: Column | str, initial_value: str) -> Column:
        initial_level = lit(float(initial_value))
        return aggregate(
            clamps,
            initial_level,
            lambda acc, bounds: greatest(least(acc, bounds.ceiling), bounds.floor),
        )

    step_struct = struct(*steps.drop(*timeline.BLOCK_KEY).columns)
    blocks = materialize_as_table(
        steps.groupBy(*timeline.BLOCK_KEY).agg(
            sort_array(collect_list(step_struct)).alias("steps")
        )
    )
    block_clamp = struct(
        apply_clamps("steps", "-inf").alias("floor"),
        apply_clamps("steps", "inf").alias("ceiling"),
    )
    prior_clamps = collect_list("clamp").over(
        timeline.before(Window.partitionBy("point_id").orderBy("block"))
    )
    with_prior_clamps = (
        blocks.filter(timeline.IS_SPLIT_RECORD)
        .select(*timeline.BLOCK_KEY, block_clamp.alias("clamp"))
        .withColumn("clamp", prior_clamps)
    )
    start_levels = with_prior_clamps.select(
        *timeline.BLOCK_KEY, apply_clamps("clamp", "-inf").alias("entry")
    )

    start_level = coalesce("entry", lit(float("-inf")))
    held_levels = clamped_levels(start_level, col("steps.floor"), col("steps.ceiling"))
    with_levels = join_lookup(
        blocks, start_levels, timeline.BLOCK_KEY, "left"
    ).withColumn("held", held_levels)
    return with_levels.select("point_id", inline(arrays_zip("steps", "held"))).select(
        "point_id", "steps.*", "held"
    )


def _find_invalid_totals(
    totals: DataFrame, tolerance: float, longest_excursion: int
) -> DataFrame:
    """Return the ``(point_id, ts)`` of readings that belong to an excursion or rise implausibly fast.

    An excursion is a short run of readings more than ``tolerance`` outside the range of the two surrounding readings,
    where those two are consistent with no emptying in between. A multi-reading run must also deviate by more than the
    rainfall across it, and must not follow a reading that has just dropped. An implausible rise exceeds the world
    record for its duration; this check also catches spikes at the end of a record or just before an emptying.
    """
    lagged = timeline.ordered_readings(totals, look_back=longest_excursion + 2)
    suffixes = ["", *(f"_{lag}" for lag in range(1, longest_excursion + 3))]
    values, times = (
        [col(name + suffix) for suffix in suffixes] for name in ("value", "t")
    )

    def exceeds_world_record(lag: int, baseline: Column) -> Column:
        hours = (times[lag] - times[lag + 1]) / clock.HOUR
        return (
            values[lag] - baseline > _RECORD_HOUR * hours**_RECORD_POWER
        ).eqNullSafe(True)

    def ends_excursion(length: int) -> Column:
        after, before = values[0], values[length + 1]
        margin = tolerance + F.abs(after - before) * int(length > 1)
        low = least(after, before) - margin
        high = greatest(after, before) + margin
        all_out_of_range = reduce(
            and_, (~value.between(low, high) for value in values[1 : length + 1])
        )
        is_continuous = (after >= before - tolerance) & ~exceeds_world_record(
            length + 1, values[length + 2]
        )
        if length > 1:
            is_continuous &= ~(before < values[length + 2] - tolerance).eqNullSafe(True)
        return (all_out_of_range & is_continuous).eqNullSafe(True)

    excursion_ends = [
        ends_excursion(length) for length in range(1, longest_excursion + 1)
    ]
    is_invalid = [
        exceeds_world_record(0, greatest(*values[1:3])) & ~reduce(or_, excursion_ends)
    ]
    is_invalid += [
        reduce(or_, excursion_ends[lag:]) for lag in range(longest_excursion)
    ]
    invalid_readings = lagged.select(
        "point_id", explode(array(*map(when, is_invalid, times))).alias("t")
    ).dropna()
    return invalid_readings.select("point_id", clock.from_micros("t").alias("ts"))
