"""Gaps-and-islands helpers for tables with at most one row per key and date.

The date range bounds the rows per key (36,525 in a century) regardless of raw data volume,
so a window partitioned by key is safe here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
)


def with_run_id(days: DataFrame, key: Sequence[str], max_step: int = 1) -> DataFrame:
    """Add a per-key ``run`` id that increments when a date is more than ``max_step`` days after the previous one."""
    date_window = Window.partitionBy(*key).orderBy("date")
    with_break_flags = days.withColumn(
        "run", datediff("date", lag("date").over(date_window)) > max_step
    )
    return with_break_flags.withColumn("run", count_if("run").over(date_window))


def summarise_runs(
    days: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each :func:`with_run_id` run to its ``start_date``, ``end_date``, ``day_count`` and ``extra_aggs``."""
    base_aggs = [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("day_count"),
    ]
    return days.groupBy(*key, "run").agg(*base_aggs, *extra_aggs).drop("run")


def fill_calendar(days: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return every date between each key's first and last non-null value, filling gaps by linear interpolation.

    ``gap_start`` and ``gap_days`` describe the gap containing a date; they are null and 0 on observed days.
    """
    date_window = Window.partitionBy(*key).orderBy("date")
    # Drop nulls after the window. Filtering before it would make Spark recompute the value for the predicate.
    next_non_null = expr(
        f"lead(IF({value_col} IS NULL, NULL, (date, {value_col} AS value))) IGNORE NULLS"
    ).over(date_window)
    segments = (
        days.select(*key, "date", value_col, next_non_null.alias("_next"))
        .filter(col(value_col).isNotNull())
        .withColumn("_days", coalesce(datediff("_next.date", "date"), lit(1)))
    )
    return segments.withColumn(
        "_day", expr("explode(sequence(0, _days - 1))")
    ).selectExpr(
        *key,
        "date_add(date, _day) AS date",
        f"IF(_day = 0, {value_col}, {value_col} + (_next.value - {value_col}) * _day / _days) AS {value_col}",
        "IF(_day = 0, NULL, date_add(date, 1)) AS gap_start",
        "IF(_day = 0, 0, _days - 1) AS gap_days",
    )
