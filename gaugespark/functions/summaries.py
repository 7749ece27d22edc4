"""Pre-aggregations applied to samples before any join: per-bucket summaries and periods of record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugespark.functions import exact, finite_or_null
from gaugespark.functions.clock import Step

SUMMARY_COLUMNS = (*exact.SUM_PART_COLUMNS, "min_value", "max_value")


def summary_aggs(value_col: str) -> list[Column]:
    """Return the aggregates for ``SUMMARY_COLUMNS``: the column's exact partial sums and its finite min and max."""
    return [
        *exact.partial_sum_aggs(value_col),
        F.min(finite_or_null(value_col)).alias("min_value"),
        F.max(finite_or_null(value_col)).alias("max_value"),
    ]


def summarise(samples: DataFrame, step: Step) -> DataFrame:
    """Summarise values by point and time bucket. The output ``ts`` is the start of the bucket."""
    return _aggregate_by_bucket(samples, step, summary_aggs("value"))


def roll_up(summaries: DataFrame, step: Step) -> DataFrame:
    """Roll up summaries to ``step``, matching :func:`summarise`. The input buckets must evenly divide the step."""
    return _aggregate_by_bucket(summaries, step, merge_summaries())


def _aggregate_by_bucket(
    df: DataFrame, step: Step, aggregates: list[Column]
) -> DataFrame:
    return (
        df.groupBy("point_id", step.bucket("ts").alias("ts"))
        .agg(*aggregates)
        .withColumn("ts", step.start("ts"))
    )


def merge_summaries() -> list[Column]:
    """Return aggregates that merge the summaries of finer buckets."""
    return [
        *exact.merge_partial_sums(),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def record_periods(samples: DataFrame) -> DataFrame:
    """Return each point's first and last timestamp and row count, including rows with null values."""
    return samples.groupBy("point_id").agg(
        F.min("ts").alias("from_ts"),
        F.max("ts").alias("to_ts"),
        count("*").alias("row_count"),
    )
