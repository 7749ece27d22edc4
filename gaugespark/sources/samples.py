"""The read interface for sample sources: scans by point and time range, summaries, and periods of record.

:class:`SampleSource` implements it on a plain DataFrame. A store that knows its own layout, or a database that supports
aggregate pushdown, overrides the methods it can serve more efficiently. The results are the same either way.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gaugespark.functions import clock, exact
from gaugespark.functions.clock import ALL_TIME, Period, Step
from gaugespark.functions.summaries import record_periods, summarise
from gaugespark.scaling.joins import Lookup
from gaugespark.settings import PUSHDOWN_KEYS
from gaugespark.sources.checksums import (
    compute_hashed_checksums,
    get_monthly_time_ranges,
)
from gaugespark.sources.demand import SliceDemand, sum_slices, materialize_with_period


class PointSelection:
    """The points requested by a read: a list if there are few, otherwise a materialized table of known size."""

    def __init__(self, rows: DataFrame) -> None:
        """Materialize ``rows``, any DataFrame with a ``point_id`` column, such as a catalog."""
        self._lookup = Lookup(rows, ["point_id"])
        self.rows, self.size, self.is_small = (
            self._lookup.rows,
            self._lookup.size,
            self._lookup.is_small,
        )

    @staticmethod
    def of_few(points: DataFrame) -> PointSelection:
        """Build a selection expected to be small. If it is, this runs one job and materializes nothing."""
        spark, points = points.sparkSession, points.select("point_id")
        max_keys = PUSHDOWN_KEYS.of(spark)
        point_ids = [
            row.point_id for row in points.orderBy("point_id").take(max_keys + 1)
        ]
        return (
            PointSelection(points.distinct())
            if len(point_ids) > max_keys
            else _PointListSelection(spark, sorted(set(point_ids)))
        )

    def listed(self, max_rows: int) -> list[int] | None:
        """Return the distinct point IDs in ascending order, or None if there are more than ``max_rows`` rows."""
        return self._points if self.size <= max_rows else None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the selected points if that needs no shuffle, using a pushdown predicate for small selections."""
        return (
            self._lookup.narrow(df)
            if (is_selected := self._filter()) is None
            else df.filter(is_selected)
        )

    def remove_from(self, rows: DataFrame) -> DataFrame:
        """Drop rows that belong to the selected points."""
        is_selected = self._filter()
        return (
            self._lookup.attach_to(rows, "left_anti")
            if is_selected is None
            else rows.filter(~is_selected)
        )

    def _filter(self) -> Column | None:
        points = self.listed(PUSHDOWN_KEYS.of(self.rows.sparkSession))
        if points is None:
            return None
        return (
            expr(f"point_id IN ({', '.join(map(str, points))})")
            if points
            else lit(False)
        )

    @cached_property
    def _points(self) -> list[int]:
        return sorted(
            {row.point_id for row in self.rows.select("point_id").dropna().collect()}
        )


class _PointListSelection(PointSelection):
    def __init__(self, spark: SparkSession, points: list[int]) -> None:
        self._points = points
        self.size = len(points)
        self.is_small = True
        self.rows = spark.sql(
            f"SELECT explode(CAST(array({', '.join(map(str, points))}) AS array<long>)) AS point_id"
        )


class SampleSource:
    """A DataFrame-backed sample source. The optional ``periods`` holds each point's ``from_ts`` and ``to_ts``."""

    def __init__(self, samples: DataFrame, periods: DataFrame | None = None) -> None:
        self.samples, self.periods = samples, periods

    def scan(
        self, points: DataFrame | None = None, period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the samples in ``period``. Sources may use ``points`` to prune data where their layout allows."""
        return (
            self.samples
            if period == ALL_TIME
            else self.samples.filter(period.holds("ts"))
        )

    def select(
        self, selection: PointSelection | None = None, period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the samples in ``period``, filtered to ``selection`` as far as possible without a shuffle.

        Beyond that, it is cheaper to aggregate all samples and join afterwards, which callers must do in any case.
        """
        if selection is None:
            return self.scan(None, period)
        return selection.narrow(self.scan(selection.rows, period))

    def summarise(
        self,
        step: Step,
        selection: PointSelection | None = None,
        period: Period = ALL_TIME,
    ) -> DataFrame:
        """Summarise the samples in ``period`` per time bucket. The result may include unselected points."""
        return summarise(self.select(selection, period), step)

    def slices(self, demand: SliceDemand) -> DataFrame:
        """Compute the slice sums that serve a batch of reads, as described in :mod:`~gaugespark.sources.demand`."""
        return sum_slices(
            demand.match(self.scan_for(demand)),
            exact.partial_sum_aggs(),
            clock.is_midnight("ts"),
        )

    def scan_for(self, demand: SliceDemand) -> DataFrame:
        """Return a superset of the samples within each point's time bounds in ``demand``."""
        return self.scan(demand.rows, demand.period)

    def scan_days(self, days: DataFrame) -> DataFrame:
        """Return a superset of the samples for each ``point_id`` and ``day``, without introducing duplicates."""
        return self.scan(*materialize_with_period(get_monthly_time_ranges(days)))

    def checksums(self, period: Period = ALL_TIME) -> DataFrame:
        """Compute a ``checksum`` per point and ``day`` over the samples in ``period``."""
        return self.checksums_of(self.scan(None, period))

    def checksums_of(self, samples: DataFrame) -> DataFrame:
        """Compute checksums for ``samples`` with the same algorithm as this source's :meth:`checksums`."""
        return compute_hashed_checksums(samples)

    def knows_periods(self) -> bool:
        """Return whether periods of record are available without scanning the samples."""
        return self.periods is not None

    def record_periods(self, selection: PointSelection | None = None) -> DataFrame:
        """Return ``point_id``, ``from_ts`` and ``to_ts`` for at least the selected points that have samples."""
        if self.periods is None:
            periods = record_periods(self.select(selection))
        else:
            periods = (
                self.periods if selection is None else selection.narrow(self.periods)
            )
        return periods.select("point_id", "from_ts", "to_ts")
