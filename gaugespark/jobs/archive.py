"""An archive of raw readings, partitioned by month and readable by any Parquet reader."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull
from pyspark.sql.types import DateType, StructField, StructType

from gaugespark.functions import clock, finite_or_null
from gaugespark.sources.folders import Folder
from gaugespark.sources.schemas import SCHEMAS

_MONTH_COLUMN = "month_start"
_ARCHIVE_SCHEMA = StructType(
    [*SCHEMAS["samples"], StructField(_MONTH_COLUMN, DateType())]
)


class ReconciliationError(RuntimeError):
    """Raised when an archived month contains rows that are no longer in the source."""


def archive_samples(
    samples: DataFrame,
    path: str,
    max_months: int | None = None,
    before: dt.date | None = None,
) -> list[dt.date]:
    """Archive missing rows for up to ``max_months`` months, oldest first, and return the months processed.

    Rows are written to a staging directory, reconciled with the source by row count, and then renamed into place.
    A new month is published atomically. Late-arriving rows for an archived month are appended as new files; existing
    files are never modified. If the source is missing some rows of an archived month, :class:`ReconciliationError`
    is raised after the other months are stored. The month containing ``before`` and all later months are treated as
    incomplete and left for a later run.
    """
    spark = samples.sparkSession
    archive = Folder(spark, path)
    source_df = samples.select(
        *SCHEMAS["samples"].names, clock.month_of("ts").alias(_MONTH_COLUMN)
    )
    source_counts = _count_rows_by_month(source_df)
    stored_counts = (
        _count_rows_by_month(read_archive(spark, path))
        if archive.find(f"{_MONTH_COLUMN}=*")
        else Counter()
    )
    missing_months = sorted(source_counts - stored_counts)
    pending_months = [
        month
        for month in missing_months
        if before is None or month < before.replace(day=1)
    ][:max_months]

    if pending_months:
        late_months = [month for month in pending_months if month in stored_counts]
        pending_df = source_df.filter(
            clock.in_months("ts", set(pending_months) - set(late_months))
        )
        if late_months:
            archived_df = read_archive(spark, path).filter(
                col(_MONTH_COLUMN).isin(late_months)
            )
            pending_df = pending_df.union(
                source_df.filter(clock.in_months("ts", late_months)).exceptAll(
                    archived_df
                )
            )
        # Readers skip directories whose name starts with an underscore.
        staging = archive.temporary("_staging") / "months"
        # Rebalance for even file sizes despite skewed days; sort so that reads of a few points can skip most data.
        rebalanced_df = (
            pending_df.withColumn("day", clock.day_of("ts"))
            .hint("rebalance", "day")
            .drop("day")
        )
        rebalanced_df.sortWithinPartitions(
            _MONTH_COLUMN, "point_id", "ts"
        ).write.parquet(str(staging), partitionBy=_MONTH_COLUMN)
        stored_counts += _count_rows_by_month(read_archive(spark, str(staging)))
        for month in pending_months:
            if stored_counts[month] == source_counts[month]:
                partition_dir = f"{_MONTH_COLUMN}={month}"
                for name in (
                    staging.find(f"{partition_dir}/*.parquet")
                    if month in late_months
                    else [partition_dir]
                ):
                    (staging / name).publish_as(archive / name)

    excess_counts = sorted((stored_counts - source_counts).items())
    if errors := [
        f"the source lacks {count} rows of {month:%Y-%m}"
        for month, count in excess_counts
        if month in source_counts
    ]:
        raise ReconciliationError("; ".join(errors))
    return pending_months


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived samples, including ``month_start``. Filtering on that column prunes partitions."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)


def archive_report(archived_df: DataFrame) -> DataFrame:
    """Return summary statistics for each archived month."""
    return archived_df.groupBy(_MONTH_COLUMN).agg(
        F.count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_values"),
        count_distinct("point_id").alias("point_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(finite_or_null("value")).alias("min_value"),
        F.max(finite_or_null("value")).alias("max_value"),
    )


def _count_rows_by_month(df: DataFrame) -> Counter[dt.date]:
    return Counter(dict(df.groupBy(_MONTH_COLUMN).count().collect()))
