"""Serve queries from pre-aggregated summaries, with results identical to aggregating the raw samples.

A *tier* is a rollup table with one row per point and hour, day or month. Besides the bucket's summary it holds
``from_ts`` and ``to_ts``, the first and last sample time, and the *opening*: the summary of the readings taken exactly
at the start of a bucket that begins at midnight. A date-range query includes midnight of its end date and nothing
later, so the opening columns let it run without reading any raw samples.

A period is covered by whole months, then days, then hours. Raw samples are read only for the partial buckets at
either end, and for steps that are not a multiple of any tier's step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from gaugespark.functions import clock, exact
from gaugespark.functions.clock import ALL_TIME, TIME_RESOLUTION, Period, Step
from gaugespark.functions.summaries import (
    SUMMARY_COLUMNS,
    merge_summaries,
    roll_up,
    summary_aggs,
)
from gaugespark.scaling.tasks import estimate_partitions_from_files
from gaugespark.sources.demand import SliceDemand, sum_slices
from gaugespark.sources.samples import SampleSource, PointSelection
from gaugespark.sources.stored import MonthFilter

_OPENING_COLUMNS = {name: f"opening_{name}" for name in SUMMARY_COLUMNS}

# SQL expression for each column's value when the bucket has a single reading, taken at its start.
# Each expression is null wherever its column is null.
_DERIVABLE_COLUMNS = {
    "from_ts": "ts",
    "to_ts": "from_ts",
    "min_value": "IF(value_count = 1, thousandths / 1e3, NULL)",
    "max_value": "min_value",
    "opening_min_value": "IF(opening_value_count = 1, opening_thousandths / 1e3, NULL)",
    "opening_max_value": "opening_min_value",
}


def build_tiers(samples: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    """Aggregate samples into several tiers with one shuffle, naming each in ``tier``. List ``steps`` finest first.

    A summary is several times as wide as a reading, so readings are shuffled rather than partial aggregates. Range
    partitioning spreads a skewed point across tasks and lets coarser tiers be aggregated almost entirely locally.
    """
    *_, coarsest_step = steps.values()
    partition_keys = {
        "month": clock.month_of("ts"),
        "point_id": col("point_id"),
        "outer": coarsest_step.bucket("ts"),
    }
    num_partitions = estimate_partitions_from_files(samples, growth=2 * len(steps))
    repartitioned_df = exact.encode_thousandths(samples).repartitionByRange(
        num_partitions, *partition_keys.values()
    )
    decoded_df = exact.decode_thousandths(repartitioned_df).withColumns(partition_keys)
    buckets = (
        struct(lit(tier).alias("tier"), step.start(step.bucket("ts")).alias("bucket"))
        for tier, step in steps.items()
    )
    is_opening = clock.is_midnight("ts") & (col("ts") == col("bucket"))
    bucketed_df = decoded_df.select("*", inline(array(*buckets))).withColumn(
        "opening", when(is_opening, col("value"))
    )
    opening_aggs = (
        agg.alias(name)
        for agg, name in zip(
            summary_aggs("opening"), _OPENING_COLUMNS.values(), strict=True
        )
    )
    tiers_df = bucketed_df.groupBy(*partition_keys, "tier", "bucket").agg(
        *summary_aggs("value"),
        *opening_aggs,
        F.min("ts").alias("from_ts"),
        F.max("ts").alias("to_ts"),
    )
    return tiers_df.drop("month", "outer").withColumnRenamed("bucket", "ts")


def build_tier(samples: DataFrame, step: Step) -> DataFrame:
    """Aggregate samples into a single tier. ``step`` must evenly divide a month."""
    return build_tiers(samples, {"only": step}).drop("tier")


def tier_of_finer(finer_df: DataFrame, step: Step) -> DataFrame:
    """Roll up a finer tier to ``step``, which must be a multiple of the finer tier's step."""
    opening_aggs = (
        F.expr(f"max(IF(ts = bucket, {name}, NULL)) AS {name}")
        for name in _OPENING_COLUMNS.values()
    )
    bucketed_df = finer_df.withColumn("bucket", step.start(step.bucket("ts")))
    tier_df = bucketed_df.groupBy("point_id", "bucket").agg(
        *merge_summaries(),
        *opening_aggs,
        F.min("from_ts").alias("from_ts"),
        F.max("to_ts").alias("to_ts"),
    )
    return tier_df.withColumnRenamed("bucket", "ts")


def nullify_derivable_values(tier_df: DataFrame) -> DataFrame:
    """Replace timestamps and min/max values that can be derived from other columns with null, to save storage."""
    # Zeros are kept, since an equality check does not distinguish 0.0 from -0.0.
    nonzero_guards = {
        name: f" AND {name} != 0" if name.endswith("_value") else ""
        for name in _DERIVABLE_COLUMNS
    }
    return tier_df.withColumns(
        {
            name: F.expr(f"IF({name} = {expr}{nonzero_guards[name]}, NULL, {name})")
            for name, expr in _DERIVABLE_COLUMNS.items()
        }
    )


def restore_derivable_values(stored_df: DataFrame) -> DataFrame:
    """Reverse :func:`nullify_derivable_values`. Rows that were stored in full are unchanged."""
    restore_exprs: dict[str, str] = {}
    for name, expr in _DERIVABLE_COLUMNS.items():
        restore_exprs[name] = f"coalesce({name}, {restore_exprs.get(expr, expr)})"
    return stored_df.withColumns(
        {name: F.expr(expr) for name, expr in restore_exprs.items()}
    )


def split_into_bucket_ranges(
    start: dt.datetime | None, stop: dt.datetime | None, steps: Sequence[Step]
) -> Iterator[tuple[Step, Period]]:
    """Split ``[start, stop)`` into chronological ranges of whole buckets, using as few buckets as possible.

    Each step must evenly divide the next, and each bound must be None or aligned to a bucket of the first step.
    """
    if start and stop and start >= stop:
        return
    *finer_steps, step = steps
    aligned_start = start and step.ceil(start)
    aligned_stop = stop and step.floor(stop)
    if aligned_start and aligned_stop and aligned_start >= aligned_stop:
        yield from split_into_bucket_ranges(start, stop, finer_steps)
        return
    if aligned_start:
        yield from split_into_bucket_ranges(start, aligned_start, finer_steps)
    yield step, Period(aligned_start, aligned_stop and aligned_stop - TIME_RESOLUTION)
    if aligned_stop:
        yield from split_into_bucket_ranges(aligned_stop, stop, finer_steps)


class TieredSampleSource(SampleSource):
    """Wraps a raw sample source with its tiers, given finest first as reader functions that take a month filter."""

    def __init__(
        self,
        raw_source: SampleSource,
        tiers: Mapping[Step, Callable[[MonthFilter], DataFrame]],
    ) -> None:
        self._raw, self._tiers = raw_source, dict(tiers)

    @property
    def samples(self) -> DataFrame:
        return self._raw.samples

    @cached_property
    def periods(self) -> DataFrame:
        by_point = self._rows(list(self._tiers)[-1], ALL_TIME).groupBy("point_id")
        return by_point.agg(
            F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts")
        )

    def scan(
        self, points: DataFrame | None = None, period: Period = ALL_TIME
    ) -> DataFrame:
        return self._raw.scan(points, period)

    def summarise(
        self,
        step: Step,
        selection: PointSelection | None = None,
        period: Period = ALL_TIME,
    ) -> DataFrame:
        if not (usable_tiers := [tier for tier in self._tiers if tier.divides(step)]):
            return self._raw.summarise(step, selection, period)
        finest_tier = usable_tiers[0]
        start = period.start and finest_tier.ceil(period.start)
        stop = period.end and finest_tier.floor(period.end)
        if start and stop and start > stop:
            return self._raw.summarise(step, selection, period)

        summary_dfs = [
            self._rows(tier, bucket_range, selection)
            for tier, bucket_range in split_into_bucket_ranges(
                start, stop, usable_tiers
            )
        ]
        if start != period.start:
            summary_dfs.append(
                self._raw.summarise(
                    finest_tier,
                    selection,
                    Period(period.start, start - TIME_RESOLUTION),
                )
            )
        if stop and period.end == stop == clock.DAILY.floor(stop):
            opening_cols = {
                name: col(opening_name)
                for name, opening_name in _OPENING_COLUMNS.items()
            }
            summary_dfs.append(
                self._rows(finest_tier, Period(stop, stop), selection).withColumns(
                    opening_cols
                )
            )
        elif stop:
            summary_dfs.append(
                self._raw.summarise(finest_tier, selection, Period(stop, period.end))
            )
        return roll_up(
            reduce(
                DataFrame.union,
                (df.select("point_id", "ts", *SUMMARY_COLUMNS) for df in summary_dfs),
            ),
            step,
        )

    def slices(self, demand: SliceDemand) -> DataFrame:
        slice_dfs, remaining_lengths = [], demand.slice_lengths()
        for tier in reversed(self._tiers):
            if covered_lengths := {
                minutes
                for minutes in remaining_lengths
                if tier.divides(Step("T", minutes))
            }:
                slice_dfs.append(
                    self._slices_from(
                        tier, demand.only(col("slice_minutes").isin(covered_lengths))
                    )
                )
                remaining_lengths -= covered_lengths
        if remaining_lengths or not slice_dfs:
            slice_dfs.append(
                self._raw.slices(
                    demand.only(col("slice_minutes").isin(remaining_lengths))
                )
            )
        return reduce(DataFrame.unionByName, slice_dfs)

    def _slices_from(self, tier: Step, demand: SliceDemand) -> DataFrame:
        """Compute slices from a tier. A bucket with readings at and after midnight gets an extra row for its opening."""
        has_opening = clock.is_midnight("from_ts")
        copy_flags = when(
            has_opening & (col("to_ts") > col("ts")), lit([False, True])
        ).otherwise(lit([False]))
        matched_df = demand.match(self._rows(tier, demand.period)).withColumn(
            "is_copy", explode(copy_flags)
        )
        sum_aggs = [
            F.expr(f"sum(IF(is_copy, {_OPENING_COLUMNS[name]}, {name})) AS {name}")
            for name in exact.SUM_PART_COLUMNS
        ]
        return sum_slices(
            matched_df,
            sum_aggs,
            has_opening & F.expr("is_copy OR to_ts = ts"),
            col("is_copy"),
        )

    def _rows(
        self, tier: Step, period: Period, selection: PointSelection | None = None
    ) -> DataFrame:
        """Read the tier's buckets that start within ``period``, pruning the partitions of other months."""
        tier_df = self._tiers[tier](period.reaches).filter(period.holds("ts"))
        return tier_df if selection is None else selection.narrow(tier_df)
