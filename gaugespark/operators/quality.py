"""Data quality checks on raw samples: duplicates, gaps, flatlines, spikes and missing days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    when,
)

from gaugespark.functions import clock, exact, finite_or_null, is_finite
from gaugespark.operators import catalog
from gaugespark.operators.calendars import fill_calendar
from gaugespark.operators.resample import read_non_null_values
from gaugespark.scaling import timeline
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize, materialize_as_table
from gaugespark.scaling.ranks import exact_percentile
from gaugespark.scaling.tasks import repartition_by_keys
from gaugespark.sources.tables import Telemetry

# Sentinel values that loggers use to report a failed measurement.
FAULT_CODES = (-9999.0,)

# Lower bound on a sensor's assumed dispersion, as a fraction of its level.
_RESOLUTION = 0.001


def find_duplicate_readings(samples: DataFrame) -> DataFrame:
    """Return each duplicated ``(point_id, ts)`` key and whether its values conflict."""
    key_stats = samples.groupBy("point_id", "ts").agg(
        count("*").alias("row_count"),
        expr(
            "count(value) > 0 AND (count(value) < count(*) OR min(value) != max(value)) AS conflicting"
        ),
        F.min(finite_or_null("value")).alias("min_value"),
        F.max(finite_or_null("value")).alias("max_value"),
    )
    return key_stats.filter("row_count > 1")


def find_series_gaps(samples: DataFrame, factor: int = 3) -> DataFrame:
    """Return intervals between readings that exceed ``factor`` times the point's median interval."""
    pairs = timeline.ordered_readings(samples, look_back=1).filter("t_1 IS NOT NULL")
    intervals = materialize_as_table(
        pairs.selectExpr("point_id", "t", "t - t_1 AS length")
    )
    medians = exact_percentile(intervals, ["point_id"], "length", 50).withColumnRenamed(
        "length", "usual"
    )
    gaps = join_lookup(intervals, medians, ["point_id"]).filter(
        col("length") > factor * col("usual").cast("long")
    )
    return gaps.select(
        "point_id",
        clock.from_micros(col("t") - col("length")).alias("gap_start"),
        clock.from_micros("t").alias("gap_end"),
        (col("length") / clock.SECOND).alias("gap_seconds"),
        (col("usual") / clock.SECOND).alias("usual_seconds"),
    )


def find_flatline_runs(samples: DataFrame, min_readings: int = 12) -> DataFrame:
    """Return runs of at least ``min_readings`` (2 or more) consecutive readings with the same non-zero value.

    Runs are detected per block. Only those at a block boundary are merged with runs in adjacent
    blocks, so a long record contributes two rows per block to the merge step.
    """
    block_runs = _find_runs_within_blocks(timeline.ordered_readings(samples))
    at_boundary = expr(f"{timeline.IS_SPLIT_RECORD} AND (opens OR closes)")
    # A point's boundary runs share one window partition (null lane). Other runs are complete and stay partitioned by block.
    candidates = block_runs.filter(
        at_boundary | (col("size") >= min_readings)
    ).withColumn("lane", when(~at_boundary, col("block")))

    lane_window = Window.partitionBy("point_id", "lane").orderBy("first")
    continues_run = col("opens") & F.lag("value").over(lane_window).eqNullSafe(
        col("value")
    )
    with_run_ids = candidates.withColumn("starts", ~continues_run).withColumn(
        "run", count_if("starts").over(lane_window)
    )
    runs = with_run_ids.groupBy("point_id", "lane", "run", "value").agg(
        clock.from_micros(F.min("first")).alias("start_ts"),
        clock.from_micros(F.max("last")).alias("end_ts"),
        F.sum("size").alias("reading_count"),
    )
    flatlines = runs.filter(
        (col("reading_count") >= min_readings) & (col("value") != 0)
    )
    return flatlines.select("point_id", "start_ts", "end_ts", "reading_count", "value")


def _find_runs_within_blocks(readings: DataFrame) -> DataFrame:
    """Return each block's candidate runs: its first, its last, and any with a repeated non-zero value."""
    block_window = timeline.block_window()
    return (
        readings.withColumns(
            {
                "previous": F.lag("value").over(block_window),
                "next": lead("value").over(block_window),
            }
        )
        .filter(
            "previous IS NULL OR next IS NULL OR value != 0 AND value IN (previous, next)"
        )
        .withColumn(
            "run",
            count_if(expr("value != previous")).over(
                timeline.cumulative_window(block_window)
            ),
        )
        .groupBy(*timeline.BLOCK_KEY, "run", "value")
        .agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            count("*").alias("size"),
            bool_or(isnull("previous")).alias("opens"),
            bool_or(isnull("next")).alias("closes"),
        )
    )


def find_spikes(samples: DataFrame, factor: int = 20) -> DataFrame:
    """Return readings more than ``factor`` times the point's mean deviation from their centred five-reading median."""
    windows = timeline.ordered_readings(samples, look_back=4).filter("t_4 IS NOT NULL")
    # The median of five is the centre reading clamped between the two middle values of the other four.
    bounds_sql = (
        "greatest(least(value, value_1), least(value_3, value_4)), "
        "least(greatest(value, value_1), greatest(value_3, value_4))"
    )
    with_medians = windows.withColumn(
        "local_median",
        expr(f"least(greatest(value_2, least({bounds_sql})), greatest({bounds_sql}))"),
    )
    deviations = with_medians.select(
        *timeline.BLOCK_KEY,
        "t_2",
        "value_2",
        "local_median",
        exact.distance("value_2", "local_median").alias("deviation"),
    )
    with_stats = timeline.with_record_aggregates(
        deviations, {"judged": count("*"), "total": F.sum("deviation")}
    )
    spikes = with_stats.filter(col("deviation") * col("judged") > col("total") * factor)
    ts = clock.from_micros("t_2").alias("ts")
    value = col("value_2").alias("value")
    return spikes.select("point_id", ts, value, "local_median")


def screen_samples(
    telemetry: Telemetry, fault_codes: Sequence[float] = FAULT_CODES
) -> DataFrame:
    """Deduplicate samples by point and timestamp, dropping fault codes and, except for rain gauges, outliers."""
    valid_samples = telemetry.samples.filter(
        is_finite("value") & ~col("value").isin(list(fault_codes))
    )
    outliers = catalog.exclude_rain_gauges(find_outliers(valid_samples), telemetry)
    return timeline.readings(valid_samples).join(
        materialize(outliers), ["point_id", "ts"], "left_anti"
    )


def find_outliers(samples: DataFrame, factor: float = 12.0) -> DataFrame:
    """Return the ``(point_id, ts)`` of readings far from the median of the nearest five (or of the record, if shorter).

    Dispersion is each window's median absolute deviation (MAD), which is robust to two spikes. An outlier must exceed
    both ``factor`` times the record's mean MAD and ``factor / 3`` times its window's MAD, which preserves flood peaks.
    Unlike :func:`find_spikes`, this also checks the ends of a record. A record with only two readings has no outliers.
    """
    lag_columns = [
        ("t", "value"),
        *((f"t_{lag}", f"value_{lag}") for lag in range(1, 5)),
    ]
    values_sql = ", ".join(value for _, value in lag_columns)
    deviations_sql = ", ".join(f"abs({value} - median)" for _, value in lag_columns)
    # Nulls sort last. For an even count, use the lower median.
    median_index = "CASE WHEN t_3 IS NOT NULL THEN 2 WHEN t_2 IS NOT NULL THEN 1 END"
    windows = (
        timeline.ordered_readings(samples, look_back=4)
        .withColumn(
            "median", expr(f"sort_array(array({values_sql}), false)[{median_index}]")
        )
        .withColumn(
            "scatter",
            expr(f"sort_array(array({deviations_sql}), false)[{median_index}]"),
        )
    )
    with_stats = timeline.with_record_aggregates(
        windows, {"usual": avg("scatter"), "first": F.min("t"), "last": F.max("t")}
    )
    threshold = factor * greatest(
        "usual", col("scatter") / 3, _RESOLUTION * (1 + F.abs("median"))
    )

    # Each window checks its centre reading. The first and last windows of a record also check their two outer readings.
    is_last_window = expr("t = last")
    is_first_window = coalesce(expr("t_4 = first"), is_last_window)
    should_check = [
        is_last_window,
        is_last_window,
        is_last_window | isnotnull("t_4"),
        is_first_window,
        is_first_window,
    ]
    exceeds_threshold = (
        F.abs(col(value) - col("median")) > threshold for _, value in lag_columns
    )
    outlier_times = [
        when(check & exceeds, col(t))
        for (t, _), check, exceeds in zip(
            lag_columns, should_check, exceeds_threshold, strict=True
        )
    ]
    outliers = with_stats.filter(coalesce(*outlier_times).isNotNull()).select(
        "point_id", explode(array(*outlier_times)).alias("t")
    )
    return outliers.filter("t IS NOT NULL").select(
        "point_id", clock.from_micros("t").alias("ts")
    )


def series_completeness(telemetry: Telemetry) -> DataFrame:
    """Return the fraction of days with a finite value per series and month, including empty months within the record."""
    day = clock.day_of("ts")
    day_bit = when(
        is_finite("value"), expr("shiftleft(1L, dayofmonth(cast(ts AS date)))")
    ).otherwise(0)
    months = telemetry.samples.groupBy(
        "point_id", clock.month_of("ts").alias("month")
    ).agg(
        bit_count(bit_or(day_bit)).alias("days"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    )
    point_window = Window.partitionBy("point_id")
    fill_until = coalesce(
        date_sub(lead("month").over(point_window.orderBy("month")), 1), "month"
    )
    bounds = {
        "first": F.min("first").over(point_window),
        "last": F.max("last").over(point_window),
        "until": fill_until,
    }
    with_empty_months = expr(
        "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month_start"
    )
    calendar = months.withColumns(bounds).select("*", with_empty_months)
    counts = calendar.selectExpr(
        "point_id",
        "month_start",
        "datediff(least(last, last_day(month_start)), greatest(first, month_start)) + 1L AS days_expected",
        "IF(month_start = month, days, 0L) AS days_with_data",
    )
    completeness = counts.withColumn(
        "completeness", col("days_with_data") / col("days_expected")
    )
    return catalog.label_points(completeness, catalog.resolve_series(telemetry))


def daily_series_filled(telemetry: Telemetry, max_gap_days: int = 7) -> DataFrame:
    """Return one row per day for each non-rainfall series, marked ``measured``, ``filled`` (linearly) or ``missing``."""
    daily_values = read_non_null_values(telemetry).filter(
        ~col("mtype").eqNullSafe(catalog.RAINFALL)
    )
    is_fillable = col("gap_days") <= max_gap_days
    return (
        fill_calendar(
            repartition_by_keys(daily_values, "point_id"),
            ["ext_site_id", "mtype", "point_id"],
            "value",
        )
        .withColumn("value", when(is_fillable, col("value")))
        .withColumn(
            "status",
            when(col("gap_days") == 0, "measured")
            .when(is_fillable, "filled")
            .otherwise("missing"),
        )
        .drop("gap_start", "gap_days")
    )
