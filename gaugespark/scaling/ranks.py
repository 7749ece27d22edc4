"""Row numbers and exact order statistics for groups too large for one task to sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugespark.functions import ColumnOrName, div
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    weight: str | None = None,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the group's size.

    The rows are range-partitioned, so a large group spans many tasks, and each partition's row numbers are offset
    by the group's row count in the preceding partitions. With ``weight``, each row counts as that many rows, and
    ``row_no`` is the number of the last of them. ``group_cols`` may be empty; its columns must not contain nulls,
    and ``order_cols`` must have no ties within a group.
    """
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    keys = [*group_cols, "_range"]
    size_expr = F.sum(weight) if weight else F.count("*")
    sizes_df = partitioned_df.groupBy(*keys).agg(
        size_expr.alias("_size"), F.min("_place").alias("_first")
    )
    running_window = Window.partitionBy(*group_cols).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = sizes_df.select(
        *keys,
        "_first",
        (F.sum("_size").over(running_window) - col("_size")).alias("_before"),
        F.sum("_size").over(group_window).alias("group_rows"),
    )
    if weight:
        local_row_no = F.sum(weight).over(Window.partitionBy(*keys).orderBy("_place"))
    else:
        local_row_no = col("_place") - col("_first") + 1
    numbered_df = join_lookup(partitioned_df, offsets_df, keys).withColumn(
        "row_no", col("_before") + local_row_no
    )
    return numbered_df.drop("_range", "_place", "_first", "_before")


def order_statistic(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_fn: Callable[[Column], tuple[Column, Column]],
) -> DataFrame:
    """Return each group's mean of the two non-null values at the given ranks, in a column named ``value_col``.

    ``rank_fn`` maps the group's value count to two equal or adjacent 1-based ranks in ascending order.
    Duplicate values are counted before the shuffle, so only distinct values are sorted.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    low_rank, high_rank = rank_fn(col("group_rows"))
    selected_df = with_row_numbers(
        value_counts_df, group_cols, [value_col], weight="_copies"
    ).filter((col("row_no") >= low_rank) & (col("row_no") - col("_copies") < high_rank))
    return selected_df.groupBy(*group_cols).agg(avg(value_col).alias(value_col))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact median, averaging the two middle values when the count is even."""
    return order_statistic(
        df, group_cols, value_col, lambda count: (div(count + 1, 2), div(count, 2) + 1)
    )


def percentile_rank(percent: Column | int, count: Column) -> Column:
    """Compute ``ceil(percent * count / 100)`` using exact integer arithmetic."""
    return div(count * percent + 99, 100)


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's nearest-rank percentile: the smallest value >= at least ``percent`` percent of the values."""
    return order_statistic(
        df, group_cols, value_col, lambda count: (percentile_rank(percent, count),) * 2
    )
