"""Skew-resistant, time-ordered operations on a point's record (its full series of readings).

A window partitioned by point would send the busiest logger to a single task. Instead, long records are split
into blocks of consecutive timestamps, and windows are partitioned by point and block. The state a block needs
from earlier blocks (the last readings, a running total) is computed from a few rows per block and added as
carryover rows, which are dropped afterwards. Results are the same as with one window per point, and a short
record, which is a single block, incurs none of this overhead.

All functions take rows with ``point_id`` and ``t``, the timestamp in microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
)

from gaugespark.functions import clock, div, is_finite
from gaugespark.scaling.joins import Lookup
from gaugespark.settings import BLOCK_ROWS

BLOCK_KEY = ("point_id", "block")

# All rows of an unsplit record are in block 0.
IS_SPLIT_RECORD = "block > 0"

# The logging rate is measured per week, so bursts, outages and outlier dates do not skew block sizes.
_WEEK = 7 * clock.DAY


def block_window(*tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by point and block, ordered by time and then by ``tiebreakers``."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("t", *tiebreakers)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def to_timed_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite value and replace ``ts`` with ``t``."""
    return (
        samples.filter(is_finite("value"))
        .withColumn("t", clock.to_micros("ts"))
        .drop("ts")
    )


def readings(df: DataFrame, *derived_cols: str) -> DataFrame:
    """Deduplicate rows that differ only in ``value``, keeping the maximum.

    ``derived_cols`` must be functionally dependent on the other columns.
    """
    agg_cols = ("value", *derived_cols)
    return df.groupBy(*df.drop(*agg_cols).columns).agg(
        *(F.max(name).alias(name) for name in agg_cols)
    )


def assign_blocks(df: DataFrame) -> DataFrame:
    """Add a ``block`` number that is non-decreasing in time within each point.

    A record of n rows gets blocks of about ``max(blockRows, sqrt(n))`` rows, which keeps both the block size
    and the number of blocks per point small.
    """
    target_rows = BLOCK_ROWS.of(df.sparkSession)
    with_week_df = df.withColumn("_week", div("t", _WEEK))
    point_window = Window.partitionBy("point_id")
    weekly_counts = with_week_df.groupBy("point_id", "_week").count()
    cumulative_counts = weekly_counts.withColumns(
        {
            "end": F.sum("count").over(point_window.orderBy("_week")),
            "total": F.sum("count").over(point_window),
        }
    ).filter(col("total") > target_rows)

    block_rows = greatest(lit(target_rows), ceil(sqrt("total")))
    first_block = div(col("end") - col("count"), block_rows)
    last_block = div(col("end") - 1, block_rows)
    block_ranges = cumulative_counts.withColumns(
        {
            "_first": first_block + 1,
            "_blocks": greatest(last_block - first_block, lit(1)),
        }
    )
    block_lookup = Lookup(
        block_ranges.select("point_id", "_week", "_first", "_blocks"),
        ["point_id", "_week"],
    )
    if not block_lookup.size:
        return df.withColumn("block", lit(0))
    block = col("_first") + div(col("t") % _WEEK * col("_blocks"), _WEEK)
    return block_lookup.attach_to(with_week_df, "left").select(
        *df.columns, coalesce(block, lit(0)).alias("block")
    )


def split_by_record_length(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign blocks and return the short and long records separately.

    Long records are deduplicated, since a single timestamp can have any number of duplicates.
    """
    blocked_df = assign_blocks(df)
    # All later passes reuse this shuffle, provided none pushes its own filter below it. That is why the block
    # is an aggregate, and why the null check Spark infers from any join on the point is applied up front.
    return blocked_df.filter(f"NOT {IS_SPLIT_RECORD}"), readings(
        blocked_df.filter(f"{IS_SPLIT_RECORD} AND point_id IS NOT NULL"), "block"
    )


def to_bounded_blocks(df: DataFrame) -> DataFrame:
    """Assign rows to blocks of bounded size, deduplicating long records."""
    short_df, long_df = split_by_record_length(df)
    return short_df.unionByName(long_df)


def ordered_readings(samples: DataFrame, look_back: int = 0) -> DataFrame:
    """Return the maximum finite reading per point and timestamp, as ``point_id``, ``block``, ``t`` and ``value``.

    With ``look_back``, also add the lag columns ``t_1``, ``value_1``, ``t_2`` and so on, most recent first.
    """
    blocked_df = to_bounded_blocks(to_timed_samples(samples))
    if not look_back:
        return _deduplicate_in_block(blocked_df)
    latest_first = Window.partitionBy(*BLOCK_KEY).orderBy(desc("t"))
    tails_df = (
        blocked_df.filter(IS_SPLIT_RECORD)
        .withColumn("_age", row_number().over(latest_first))
        .filter(f"_age <= {look_back}")
    )

    # Carry each reading over to the blocks of its next look_back readings. The tails include a row from each block.
    following_window = (
        Window.partitionBy("point_id").orderBy("t").rowsBetween(1, look_back)
    )
    target_blocks = array_remove(
        collect_set("block").over(following_window), col("block")
    )
    carryover_df = (
        tails_df.withColumn("_blocks", target_blocks)
        .withColumn("block", explode("_blocks"))
        .select(*blocked_df.columns)
    )

    offsets = range(1, look_back + 1)
    lag_cols = {
        f"{name}_{offset}": lag(name, offset).over(block_window())
        for offset in offsets
        for name in ("t", "value")
    }
    return _drop_carryover_rows(
        _deduplicate_in_block(
            _add_carryover_rows(blocked_df, carryover_df)
        ).withColumns(lag_cols)
    )


def join_readings_as_of(df: DataFrame) -> DataFrame:
    """Perform an as-of join within each timeline, sorting every reading once and generating no candidate pairs.

    A timeline (``point_id``) holds rows from several ``source`` points: one leader, and followers flagged by
    ``follows``. Each follower reading gets a ``leader`` struct with the ``t`` and ``value`` of the latest leader
    reading at or before it.
    """
    blocked_df = to_bounded_blocks(df)
    leaders_df = blocked_df.filter(IS_SPLIT_RECORD).withColumn(
        "t", expr("IF(follows, NULL, t)")
    )
    latest_df = leaders_df.groupBy(*BLOCK_KEY).agg(
        F.max("t").alias("t"), max_by("value", "t").alias("value")
    )
    carryover_df = latest_df.withColumns(
        {
            name: last(name, True).over(_preceding_blocks_window())
            for name in ("t", "value")
        }
    )

    tiebreakers = ("follows", "source")
    deduped_df = _deduplicate_in_block(
        _add_carryover_rows(blocked_df, carryover_df.withColumn("follows", lit(False))),
        tiebreakers,
    )
    leader = last(expr("IF(follows, NULL, (t, value))"), ignorenulls=True).over(
        cumulative_window(block_window(*tiebreakers))
    )
    return (
        deduped_df.withColumn("leader", leader)
        .filter("follows")
        .drop("_handed", "follows", "block")
    )


def with_running_totals(blocked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with their running totals per point, including all rows with the current timestamp."""
    block_sums = (
        blocked_df.filter(IS_SPLIT_RECORD)
        .groupBy(*BLOCK_KEY)
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
    carryover_df = block_sums.withColumns(
        {name: F.sum(name).over(_preceding_blocks_window()) for name in columns}
    )
    running_totals = {name: F.sum(name).over(block_window()) for name in columns}
    return _drop_carryover_rows(
        _add_carryover_rows(blocked_df, carryover_df).withColumns(running_totals)
    )


def aggregate_long_records(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each long record into a ``record`` struct, replicated per block for joining on the block key."""
    record_struct = struct(*(agg.alias(name) for name, agg in aggregates.items()))
    records_df = (
        df.filter(IS_SPLIT_RECORD)
        .groupBy("point_id")
        .agg(F.max("block").alias("block"), record_struct.alias("record"))
    )
    return records_df.withColumn("block", expr("explode(sequence(1, block))"))


def with_record_aggregates(
    blocked_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates computed over each row's entire record.

    Short records use a window over their single block; long records use :func:`aggregate_long_records`.
    """
    windowed_df = blocked_df.withColumns(
        {
            name: agg.over(Window.partitionBy(*BLOCK_KEY))
            for name, agg in aggregates.items()
        }
    )
    joined_df = windowed_df.join(
        aggregate_long_records(blocked_df, aggregates), list(BLOCK_KEY), "left"
    )
    return joined_df.withColumns(
        {
            name: expr(f"IF({IS_SPLIT_RECORD}, record.{name}, {name})")
            for name in aggregates
        }
    ).drop("record")


def _deduplicate_in_block(
    blocked_df: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`readings`, but reuse the sort that the block window already requires."""
    window = block_window(*tiebreakers, "value")
    is_duplicate = lead("t").over(window) == col("t")
    for name in tiebreakers:
        is_duplicate &= lead(name).over(window) == col(name)
    return (
        blocked_df.withColumn("_repeated", is_duplicate)
        .filter("_repeated IS NOT TRUE")
        .drop("_repeated")
    )


def _preceding_blocks_window() -> WindowSpec:
    return before(Window.partitionBy("point_id").orderBy("block"))


def _add_carryover_rows(blocked_df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    """Append carryover rows, flagged by ``_handed``. Those with a null ``t`` sort before the block's own rows."""
    return blocked_df.unionByName(
        carryover_df.withColumn("_handed", lit(True)), allowMissingColumns=True
    )


def _drop_carryover_rows(df: DataFrame) -> DataFrame:
    return df.filter("_handed IS NULL").drop("_handed")
