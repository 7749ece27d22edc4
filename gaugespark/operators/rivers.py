"""River flow statistics computed from raw readings and daily means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from gaugespark.functions import clock, div, recurrences
from gaugespark.operators import catalog
from gaugespark.operators.calendars import summarise_runs, with_run_id
from gaugespark.scaling import timeline
from gaugespark.scaling.joins import join_lookup, with_group_aggregates
from gaugespark.scaling.ranks import percentile_rank
from gaugespark.sources.tables import Telemetry

SERIES_KEY = ("ext_site_id", "point_id")
EXCEEDANCE_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def time_weighted_daily_flow(
    samples: DataFrame, max_interval_hours: int = 24
) -> DataFrame:
    """Integrate flow over each day with the trapezoidal rule, skipping intervals longer than ``max_interval_hours``."""
    intervals = timeline.ordered_readings(samples, look_back=1)
    start, end = col("t_1"), col("t")
    spanned_days = sequence(div(start, clock.DAY), div(end - 1, clock.DAY))
    segments = intervals.filter(
        end - start <= max_interval_hours * clock.HOUR
    ).withColumn("day", explode(spanned_days))

    day_start = col("day") * clock.DAY
    start_offset = greatest(start, day_start) - start
    end_offset = least(end, day_start + clock.DAY) - start
    midpoint_flow = col("value_1") + (col("value") - col("value_1")) * (
        (start_offset + end_offset) / (2 * (end - start))
    )
    daily_totals = segments.groupBy("point_id", "day").agg(
        (F.sum(end_offset - start_offset) / clock.SECOND).alias("covered_seconds"),
        F.sum(midpoint_flow * ((end_offset - start_offset) / clock.SECOND)).alias(
            "volume"
        ),
    )
    return daily_totals.select(
        "point_id",
        clock.day_of(clock.from_micros(day_start)).alias("date"),
        "covered_seconds",
        "volume",
        (col("volume") / col("covered_seconds")).alias("mean_flow"),
    )


def level_flow_pairs(telemetry: Telemetry, max_age_hours: int = 6) -> DataFrame:
    """As-of join each flow reading to its site's latest water level, if at most ``max_age_hours`` old.

    A site with several water level points uses the one with the lowest ``point_id``.
    """
    points = catalog.point_mtypes(telemetry)
    flow_points = points.filter(col("mtype") == catalog.FLOW).select(
        "site_id", "point_id"
    )
    level_points = points.filter(col("mtype") == catalog.WATER_LEVEL).selectExpr(
        "site_id", "point_id AS candidate"
    )
    point_pairs = with_group_aggregates(
        flow_points,
        ["site_id"],
        {"level_point_id": F.min("candidate")},
        also=level_points,
    )
    # The as-of join key is the level point's id, or the flow point's id if the site has no level point.
    key_lookup = point_pairs.selectExpr(
        "stack(2, point_id, true, level_point_id, false) AS (source, follows)",
        "coalesce(level_point_id, point_id) AS point_id",
    ).distinct()
    readings = join_lookup(
        timeline.to_timed_samples(telemetry.samples).withColumnRenamed(
            "point_id", "source"
        ),
        key_lookup,
        ["source"],
    )
    joined = timeline.join_readings_as_of(readings)

    recent_level = when(
        col("t") - col("leader.t") <= max_age_hours * clock.HOUR, col("leader")
    )
    return joined.select(
        col("source").alias("point_id"),
        clock.from_micros("t").alias("ts"),
        col("value").alias("flow"),
        nullif(joined.point_id, col("source")).alias("level_point_id"),
        clock.from_micros(recent_level.t).alias("level_ts"),
        recent_level.value.alias("water_level"),
    )


def flow_duration_curve(
    daily_flows: DataFrame, percents: Sequence[int] = EXCEEDANCE_PERCENTS
) -> DataFrame:
    """Return the daily flow that each series equals or exceeds on the given percentages of days."""
    series_window = Window.partitionBy(*SERIES_KEY)
    ranked = daily_flows.withColumns(
        {
            "place": row_number().over(series_window.orderBy(desc("value"))),
            "day_count": count("*").over(series_window),
        }
    )
    matching_percents = F.filter(
        lit(list(percents)),
        lambda percent: percentile_rank(percent, ranked.day_count) == ranked.place,
    )
    return ranked.select(
        *SERIES_KEY,
        explode(matching_percents).alias("exceeded_percent"),
        col("value").alias("flow"),
        "day_count",
    )


def annual_flow_summary(daily_flows: DataFrame, first_month: int = 7) -> DataFrame:
    """Compute the mean, peak and minimum seven-day mean of daily flow per water year, labelled by its start year."""
    with_water_year = daily_flows.withColumn(
        "water_year", year(add_months("date", 1 - first_month))
    )
    year_window = Window.partitionBy(*SERIES_KEY, "water_year").orderBy("date")
    is_full_week = datediff("date", lag("date", 6).over(year_window)) == 6
    rolling_means = with_water_year.withColumn(
        "week_mean",
        when(is_full_week, avg("value").over(year_window.rowsBetween(-6, 0))),
    )
    return rolling_means.groupBy(*SERIES_KEY, "water_year").agg(
        count("*").alias("day_count"),
        avg("value").alias("mean_flow"),
        F.max("value").alias("peak_flow"),
        min_by("date", struct(-col("value"), "date")).alias("peak_date"),
        F.min("week_mean").alias("low_7day"),
    )


def find_low_flow_spells(
    daily_flows: DataFrame, exceeded_percent: int = 75, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days below the series' ``exceeded_percent`` exceedance flow.

    ``deficit`` is the volume, in flow units times seconds, needed to keep the flow at that ``threshold``.
    Negative flows are invalid and treated as missing days, which end a run.
    """
    threshold = expr(
        f"percentile_disc({exceeded_percent / 100}) WITHIN GROUP (ORDER BY value DESC)"
    )
    with_threshold = daily_flows.filter("value >= 0").withColumn(
        "threshold", threshold.over(Window.partitionBy(*SERIES_KEY))
    )
    spells = summarise_runs(
        with_run_id(with_threshold.filter("value < threshold"), SERIES_KEY),
        SERIES_KEY,
        F.max("threshold").alias("threshold"),
        F.min("value").alias("lowest_flow"),
        (F.sum(col("threshold") - col("value")) * (clock.DAY // clock.SECOND)).alias(
            "deficit"
        ),
    )
    return spells.filter(col("day_count") >= min_days)


def separate_baseflow(
    daily_flows: DataFrame, alpha: float = 0.925, passes: int = 3
) -> DataFrame:
    """Split non-negative daily flow into baseflow and quickflow, filtering each run of consecutive days independently."""
    runs = (
        with_run_id(daily_flows.filter("value >= 0"), SERIES_KEY)
        .groupBy(*SERIES_KEY, "run")
        .agg(sort_array(collect_list(struct("date", "value"))).alias("day"))
        .withColumn("baseflow", recurrences.baseflow(col("day.value"), alpha, passes))
    )
    return runs.select(*SERIES_KEY, inline(arrays_zip("day", "baseflow"))).selectExpr(
        *SERIES_KEY,
        "day.date",
        "day.value AS flow",
        "baseflow",
        "day.value - baseflow AS quickflow",
    )


def rain_flow_lag(
    site_days: DataFrame, max_lag_days: int = 5, min_pairs: int = 10
) -> DataFrame:
    """Compute the correlation between daily rainfall and the flow ``lag_days`` later, per site and lag."""
    lookback_window = (
        Window.partitionBy("ext_site_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-max_lag_days, 0)
    )
    rain_struct = expr(
        "IF(rainfall IS NULL, NULL, (date AS rain_date, rainfall AS rain))"
    )
    pairs = (
        site_days.withColumn(
            "rain_days", collect_list(rain_struct).over(lookback_window)
        )
        .filter("flow IS NOT NULL")
        .select("ext_site_id", "date", "flow", inline("rain_days"))
    )
    can_correlate = (
        (count("*") >= min_pairs)
        & (F.min("rain") < F.max("rain"))
        & (F.min("flow") < F.max("flow"))
    )
    correlation = try_divide(
        covar_pop("rain", "flow"), stddev_pop("rain") * stddev_pop("flow")
    )
    return pairs.groupBy(
        "ext_site_id", datediff("date", "rain_date").alias("lag_days")
    ).agg(
        count("*").alias("pair_count"),
        when(can_correlate, correlation).alias("correlation"),
    )
