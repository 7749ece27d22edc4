"""A source-independent description of the sample data that a batch of reads requires.

Sources return a table of *slices*: exact sums over intervals whose length in minutes divides both a read's step and
the day. Reads of the same point that need the same length share slices. Besides its partial sums, each row has:

``point_id``, ``slice_minutes``, ``salts``
    the requested point and slice length, and the number of salt buckets its reads are distributed across;
``slice``
    the start minute of the slice;
``at_midnight``
    whether the row covers only readings at exactly midnight, which are all that a read includes from its end date;
``is_copy``
    whether those readings are also included in another row of the same slice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    ceil,
    col,
    count,
    expr,
    floor,
    isnull,
    lit,
    pmod,
)

from gaugespark.functions import ColumnOrName, clock
from gaugespark.functions.clock import Period
from gaugespark.scaling.joins import Lookup
from gaugespark.scaling.lineage import materialize_with_metrics

SLICING_KEY = ["point_id", "slice_minutes"]

# Reads are joined to slices in spans of this many minutes, so a short read is never matched against a whole record.
SPAN_MINUTES = 28 * clock.MINUTES_PER_DAY
# Approximate number of reads per salt bucket, used to spread a hot point across tasks.
_READS_PER_SALT = 32

_OUTER_START_SQL = "IF(count(start_ts) = count(*), min(start_ts), NULL)"
_OUTER_END_SQL = "IF(count(end_ts) = count(*), max(end_ts), NULL)"


def span_index(ts: ColumnOrName) -> Column:
    """Return the index of the span that contains a timestamp."""
    return floor(clock.minutes_since_origin(ts) / SPAN_MINUTES)


def materialize_with_period(rows: DataFrame) -> tuple[DataFrame, Period]:
    """Materialize ``rows`` and return them with the shortest period covering every ``start_ts`` to ``end_ts``."""
    materialized_df, bounds = materialize_with_metrics(
        rows, start=expr(_OUTER_START_SQL), end=expr(_OUTER_END_SQL)
    )
    return materialized_df, Period.between(**bounds)


class SliceDemand:
    """A materialized table with one row per requested point and slice length, and a ``period`` covering all reads.

    Each row has the outer bounds of its reads and a ``wanted`` bitmask with one bit per span index, modulo 64.
    The mask keeps two short reads that are years apart from requesting the entire range between them.
    """

    def __init__(self, rows: DataFrame, period: Period) -> None:
        self._lookup = Lookup(rows, ["point_id"])
        self.period = period
        self.rows, self.size, self.is_small = (
            self._lookup.rows,
            self._lookup.size,
            self._lookup.is_small,
        )

    @classmethod
    def of_reads(cls, reads: DataFrame, period: Period) -> SliceDemand:
        """Build from rows of ``point_id``, ``slice_minutes``, ``start_ts`` and ``end_ts`` (each bound midnight or null)."""
        # Set one bit per span of the read, then rotate left so the bits start at its first span.
        span_bits_sql = "shiftrightunsigned(-1L, int(63 - least(last - first, 63)))"
        mask_sql = f"coalesce(shiftleft({span_bits_sql}, int(first)) | shiftrightunsigned({span_bits_sql}, int(-first)), -1L)"
        with_spans_df = reads.withColumns(
            {"first": span_index("start_ts"), "last": span_index("end_ts")}
        )
        demand_df = with_spans_df.groupBy(*SLICING_KEY).agg(
            ceil(count("*") / _READS_PER_SALT).alias("salts"),
            expr(f"bit_or({mask_sql}) AS wanted"),
            expr(f"{_OUTER_START_SQL} AS start_ts"),
            expr(f"{_OUTER_END_SQL} AS end_ts"),
        )
        return cls(demand_df, period)

    def only(self, condition: Column) -> SliceDemand:
        """Return the demand filtered by ``condition``, with its period recomputed."""
        return SliceDemand(*materialize_with_period(self.rows.filter(condition)))

    def slice_lengths(self) -> set[int]:
        """Return the distinct requested slice lengths. Each divides the day, so there are at most 36."""
        return {
            row.slice_minutes
            for row in self.rows.select("slice_minutes").distinct().collect()
        }

    def listed(self, max_rows: int) -> dict[int, list[tuple[Period, int]]] | None:
        """Collect (period, point) pairs per slice length, sorted by period. Return None if over ``max_rows`` rows."""
        if self.size > max_rows:
            return None
        sort_keys = (
            isnull("start_ts"),
            isnull("end_ts"),
            "start_ts",
            "end_ts",
            "point_id",
        )
        requests_by_length = defaultdict(list)
        for row in self.rows.orderBy(*sort_keys).take(max_rows):
            requests_by_length[row.slice_minutes].append(
                (Period(row.start_ts, row.end_ts), row.point_id)
            )
        return dict(requests_by_length)

    def match(self, rows: DataFrame) -> DataFrame:
        """Join rows of ``point_id`` and ``ts`` to the demand, once per slice length whose mask includes their span."""
        is_requested = (
            bit_get("wanted", pmod(span_index("ts"), lit(64)).cast("int")) == 1
        )
        return self._lookup.attach_to(rows).filter(is_requested)


def sum_slices(
    matched_df: DataFrame,
    partial_sum_aggs: Sequence[Column],
    at_midnight: Column,
    is_copy: Column | bool = False,
) -> DataFrame:
    """Aggregate the output of :meth:`SliceDemand.match` into slices using ``partial_sum_aggs``."""
    slice_start = clock.floor_to_multiple(
        clock.minutes_since_origin("ts"), col("slice_minutes")
    )
    group_keys = (
        slice_start.alias("slice"),
        at_midnight.alias("at_midnight"),
        lit(is_copy).alias("is_copy"),
    )
    return matched_df.groupBy(*SLICING_KEY, "salts", *group_keys).agg(*partial_sum_aggs)
