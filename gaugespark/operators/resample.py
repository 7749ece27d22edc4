"""Read time series resampled to a given time step.

Samples are aggregated by point and time bucket before the catalog join. Sample data is therefore only shuffled
as partial aggregates, so a high-volume logger cannot cause skew, and one scan serves any number of mtypes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from gaugespark.functions import clock, exact, text
from gaugespark.functions.clock import PeriodBound, Period, Step
from gaugespark.functions.summaries import record_periods, summarise
from gaugespark.operators import catalog
from gaugespark.operators.catalog import NameFilter
from gaugespark.operators.wide import pivot_series
from gaugespark.scaling.joins import with_group_aggregates
from gaugespark.scaling.lineage import materialize, materialize_with_metrics
from gaugespark.scaling.tasks import materialize_in_small_tasks, repartition_by_keys
from gaugespark.sources.samples import PointSelection
from gaugespark.sources.tables import Telemetry

AGGREGATES = ("mean", "sum", "min", "max")

# Overrides of the default mean. Rainfall is summed because a gauge reports the depth since its last reading.
DEFAULT_RULES = {"rainfall": "sum"}
DEFAULT_DECIMALS = 3

# A logger that is active at a period boundary almost always has another reading within this window.
_BOUNDARY_WINDOW = dt.timedelta(days=7)


def read_series(
    telemetry: Telemetry,
    mtypes: NameFilter = None,
    sites: NameFilter = None,
    from_date: PeriodBound = None,
    to_date: PeriodBound = None,
    resample_code: str = "D",
    n_periods: int = 1,
    val_round: int = DEFAULT_DECIMALS,
    min_count: int | None = None,
    wide: bool = False,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read series as ``(ext_site_id, mtype, point_id, ts, value)``, one row per non-empty bucket.

    :param mtypes: one mtype, a list of them, or None for all; case-insensitive.
    :param sites: one external site id, a list of them, or None for all.
    :param from_date: inclusive start time. A date or ``yyyy-MM-dd`` string is interpreted as midnight.
    :param to_date: inclusive end time. A series whose period of record only touches a bound is excluded.
    :param resample_code: the time unit: T or min, H, D, W, M, Q, and A or Y, for minutes up to years.
    :param n_periods: number of time units per bucket.
    :param val_round: number of decimal places to round to, from 0 to 9.
    :param min_count: exclude points with fewer than this many non-null buckets.
    :param wide: return wide format instead, with ``ts`` and one ``<ext_site_id>__<mtype>`` column per series.
    :param rules: ``sum``, ``min`` or ``max`` by mtype; others are averaged. By default rainfall is summed.
    """
    step = Step(resample_code, n_periods)
    period = Period.between(from_date, to_date)
    series, selection = _select_series_labels(telemetry, mtypes, sites)
    if period != clock.ALL_TIME:
        series = _drop_boundary_only_series(series, telemetry, selection, period)
    resampled = _values(
        telemetry.source.summarise(step, selection, period), series, val_round, rules
    ).drop("rule")
    if min_count is not None:
        resampled = filter_by_min_count(
            resampled,
            lit(min_count),
            ["ext_site_id", "point_id"],
            clock.DAILY.divides(step),
        )
    return pivot_series(resampled) if wide else resampled


def _select_series_labels(
    telemetry: Telemetry, mtypes: NameFilter, sites: NameFilter
) -> tuple[DataFrame, PointSelection | None]:
    """Return the selected series and points, broadcasting series known to be small to avoid reshuffling the summaries."""
    series, selection = catalog.select_series(telemetry, mtypes, sites)
    return broadcast(series) if selection and selection.is_small else series, selection


def overlaps_period(start: Column, end: Column) -> Column:
    """Check whether a catalog row's period of record strictly overlaps the period. A null bound is unbounded."""
    return (start.isNull() | (col("to_ts") > start)) & (
        end.isNull() | (col("from_ts") < end)
    )


def _drop_boundary_only_series(
    series: DataFrame,
    telemetry: Telemetry,
    selection: PointSelection | None,
    period: Period,
) -> DataFrame:
    """Drop series whose period of record ends at the start of the period or begins at its end.

    If periods of record are not already known, only the first and last days of the period are scanned for
    candidates. Any other sample in the period already implies a strict overlap.
    """
    source, (start, end) = telemetry.source, period.bounds()
    no_overlap = ~overlaps_period(start, end)
    if source.knows_periods():
        return series.join(
            source.record_periods(selection).filter(no_overlap), "point_id", "left_anti"
        )
    boundary_samples = source.select(selection, period).filter(
        (col("ts") <= start + _BOUNDARY_WINDOW) | (col("ts") >= end - _BOUNDARY_WINDOW)
    )
    candidates = PointSelection.of_few(
        record_periods(boundary_samples).filter(no_overlap)
    )
    if not candidates.size:
        return series
    return PointSelection.of_few(
        source.record_periods(candidates).filter(no_overlap)
    ).remove_from(series)


def filter_strictly_overlapping(
    extents: DataFrame, telemetry: Telemetry, start: Column, end: Column
) -> DataFrame:
    """Keep rows whose point's full period of record satisfies :func:`overlaps_period`, avoiding a full scan.

    Each row's ``from_ts`` and ``to_ts`` span a subset of its point's samples that includes all those in the period.
    This confirms the overlap unless the span only touches a bound; the full record is looked up only for those points.
    """
    has_overlap = overlaps_period(start, end)
    materialized, metrics = materialize_with_metrics(
        extents, doubtful=count_if(~has_overlap)
    )
    if not metrics["doubtful"]:
        return materialized
    unconfirmed = materialized.filter(~has_overlap).drop("from_ts", "to_ts")
    confirmed = catalog.with_record_period(
        unconfirmed, telemetry, PointSelection.of_few(unconfirmed)
    ).filter(has_overlap)
    return materialized.filter(has_overlap).unionByName(materialize(confirmed))


def aggregation_rule_for_mtype(rules: Mapping[str, str] | None = None) -> Column:
    """Return the name of the aggregate function for the row's ``mtype``, defaulting to ``mean``."""
    rules = DEFAULT_RULES if rules is None else rules
    if unknown := set(rules.values()) - set(AGGREGATES):
        raise ValueError(
            f"a rule is one of {', '.join(AGGREGATES)}, not {sorted(unknown)}"
        )
    return coalesce(
        text.map_lookup(
            "mtype", {mtype.lower(): rule for mtype, rule in rules.items()}
        ),
        lit("mean"),
    )


def sum_or_mean(decimals: int | str) -> Column:
    """Return a summary row's rounded sum if its ``rule`` is ``sum``, otherwise its rounded mean."""
    return exact.rounded_quotient("IF(rule = 'sum', 1L, value_count)", decimals)


def with_aggregated_value(
    summaries: DataFrame,
    decimals: int = DEFAULT_DECIMALS,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``rule`` and rounded ``value`` columns to summaries that have an ``mtype`` column."""
    if not isinstance(decimals, int) or not 0 <= decimals <= exact.MAX_DECIMALS:
        raise ValueError(
            f"values can be rounded to 0 to {exact.MAX_DECIMALS} decimals, not {decimals!r}"
        )
    value = sum_or_mean(decimals)
    # Reference min and max only when a rule needs them, so Spark can prune the unused aggregates.
    for agg_name in sorted({"min", "max"} & set((rules or {}).values())):
        value = when(
            col("rule") == agg_name, exact.round_half_up(f"{agg_name}_value", decimals)
        ).otherwise(value)
    return summaries.withColumn("rule", aggregation_rule_for_mtype(rules)).withColumn(
        "value", value
    )


def resample(
    samples: DataFrame,
    series: DataFrame,
    step: Step = clock.DAILY,
    decimals: int = DEFAULT_DECIMALS,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the aggregated value and aggregation rule for each series and non-empty bucket."""
    return _values(summarise(samples, step), series, decimals, rules)


def _values(
    summaries: DataFrame,
    series: DataFrame,
    decimals: int,
    rules: Mapping[str, str] | None,
) -> DataFrame:
    labelled = catalog.label_points(summaries, series)
    return with_aggregated_value(labelled, decimals, rules).select(
        "ext_site_id", "mtype", "point_id", "ts", "rule", "value"
    )


def resample_to_steps(
    samples: DataFrame, series: DataFrame, steps: Sequence[Step]
) -> DataFrame:
    """Resample to several whole-day steps in one scan by rolling up exact daily sums."""
    if not all(map(clock.DAILY.divides, steps)):
        raise ValueError("every step must be made of whole days")
    buckets = [
        struct(
            lit(step.code).alias("resample_code"),
            lit(step.periods).alias("n_periods"),
            step.start(step.bucket("ts")).alias("ts"),
        )
        for step in dict.fromkeys(steps)
    ]
    daily_sums = summarise(samples, clock.DAILY).select(
        "point_id", *exact.SUM_PART_COLUMNS, inline(array(*buckets))
    )
    summaries = daily_sums.groupBy("point_id", "resample_code", "n_periods", "ts").agg(
        *exact.merge_partial_sums()
    )
    resampled = with_aggregated_value(catalog.label_points(summaries, series))
    columns = (
        "resample_code",
        "n_periods",
        "ext_site_id",
        "mtype",
        "point_id",
        "ts",
        "value",
    )
    return materialize_in_small_tasks(resampled.select(*columns))


def filter_by_min_count(
    df: DataFrame, min_count: Column, key_cols: Sequence[str], whole_days: bool = False
) -> DataFrame:
    """Keep all rows of each series that has at least ``min_count`` non-null buckets.

    A window count is only used with ``whole_days`` buckets, where a series is guaranteed to fit in one task.
    Otherwise the count comes from a grouped aggregation.
    """
    if whole_days:
        with_counts = repartition_by_keys(df, *key_cols).withColumn(
            "_values", count("value").over(Window.partitionBy(*key_cols))
        )
    else:
        with_counts = with_group_aggregates(
            materialize(df), key_cols, {"_values": count("value")}
        )
    return with_counts.filter(col("_values") >= min_count).drop("_values")


def read_non_null_values(
    telemetry: Telemetry, mtypes: NameFilter = None, resample_code: str = "D"
) -> DataFrame:
    """Read non-null series values at a daily or coarser step, with a ``date`` column in place of ``ts``."""
    series, selection = _select_series_labels(telemetry, mtypes, None)
    non_null_summaries = telemetry.source.summarise(
        Step(resample_code), selection
    ).filter("value_count > 0")
    return (
        _values(non_null_summaries, series, DEFAULT_DECIMALS, None)
        .withColumn("date", clock.day_of("ts"))
        .drop("ts", "rule")
    )


def build_site_day_table(
    telemetry: Telemetry, mtypes: Sequence[str] = tuple(catalog.HYDROMETRIC_MTYPES)
) -> DataFrame:
    """Pivot mtypes to columns per external site and day, taking the non-null value with the lowest ``point_id``."""
    mtype_cols = [
        min_by(
            "value",
            when((col("mtype") == mtype) & col("value").isNotNull(), col("point_id")),
        ).alias(mtype.replace(" ", "_"))
        for mtype in map(str.lower, mtypes)
    ]
    return (
        read_series(telemetry, list(mtypes))
        .groupBy("ext_site_id", clock.day_of("ts").alias("date"))
        .agg(*mtype_cols)
    )
