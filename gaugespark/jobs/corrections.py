"""Merge uploaded corrections and late-arriving readings into the stored samples and the derived daily table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugespark.functions import clock, exact
from gaugespark.operators import uploads
from gaugespark.operators.quality import FAULT_CODES
from gaugespark.operators.resample import resample
from gaugespark.scaling.joins import Lookup, semi_join_keys
from gaugespark.scaling.lineage import materialize
from gaugespark.scaling.tasks import materialize_in_small_tasks
from gaugespark.sources.stored import KeyedTable

_READING_KEY = ["point_id", "ts"]


def samples_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the samples table, partitioned by month. An upsert replaces all rows with the same point and timestamp."""
    return KeyedTable(spark, path, _READING_KEY, month_of="ts")


def daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily series values."""
    return KeyedTable(spark, path, ["ext_site_id", "point_id", "ts"])


def lines_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of imported or quarantined upload lines. Reprocessing a line overwrites its existing row."""
    return KeyedTable(spark, path, ["line_id"])


def import_lines(
    lines: DataFrame, readings: KeyedTable, quarantine: KeyedTable
) -> DataFrame:
    """Store valid lines as typed rows, quarantine invalid ones with a reason, and return all with their status."""
    parsed = materialize(uploads.parse_lines(lines))
    readings.upsert(parsed.filter("status = 'ok'").select("line_id", *uploads.FIELDS))
    quarantine.upsert(uploads.get_rejected_lines(parsed))
    return parsed


def merge_uploads(
    lines: DataFrame, series: DataFrame, samples: KeyedTable, quarantine: KeyedTable
) -> DataFrame:
    """Upsert uploaded readings for known points, quarantine the other lines, and return the deduplicated readings."""
    matched = materialize(
        uploads.match_lines(
            uploads.parse_lines(lines), uploads.build_series_lookup(series)
        )
    )
    quarantine.upsert(uploads.get_rejected_lines(matched))
    deduplicated = materialize_in_small_tasks(
        uploads.deduplicate_readings(matched).sortWithinPartitions(*_READING_KEY)
    )
    samples.upsert(deduplicated)
    return deduplicated


def purge_fault_codes(
    samples: KeyedTable, codes: Collection[float] = FAULT_CODES
) -> None:
    """Delete stored rows whose value is a logger fault code, keeping valid readings with the same point and timestamp.

    Raises :class:`~gaugespark.ConcurrentWriteError` rather than overwrite a concurrent correction.
    """
    version = samples.version()
    is_fault = col("value").isin(list(codes)).eqNullSafe(True)
    snapshot_df = samples.read(version=version)
    affected_df = semi_join_keys(
        snapshot_df,
        materialize(snapshot_df.filter(is_fault).select(*_READING_KEY).distinct()),
    )
    samples.upsert(affected_df.withColumn("_removed", is_fault), if_version=version)


def merge_report(before: DataFrame, after: DataFrame, upserted: DataFrame) -> DataFrame:
    """Return each point's row count, insert and update counts, latest timestamp and value sum after a merge."""
    keys = upserted.select(*_READING_KEY)
    updated_keys = semi_join_keys(before.select(*_READING_KEY), keys).distinct()
    change_counts = (
        keys.withColumn("uploaded", lit(1))
        .unionByName(
            updated_keys.withColumn("updated", lit(1)), allowMissingColumns=True
        )
        .groupBy("point_id")
        .agg(
            (count("uploaded") - count("updated")).alias("inserted"),
            count("updated").alias("updated"),
        )
    )
    point_stats = after.groupBy("point_id").agg(
        count("*").alias("row_count"),
        F.max("ts").alias("to_ts"),
        *exact.partial_sum_aggs(),
    )
    return (
        point_stats.join(change_counts, "point_id", "left")
        .fillna(0, ["inserted", "updated"])
        .select(
            "point_id",
            "row_count",
            "inserted",
            "updated",
            "to_ts",
            exact.total().alias("value_sum"),
        )
    )


def build_daily_table(samples: DataFrame, series: DataFrame, daily: KeyedTable) -> None:
    """Write the default daily values of every series, unless the table has already been built."""
    daily.upsert(_compute_daily_rows(samples, series, refreshed=False), "initial")


def refresh_daily_table(
    samples: KeyedTable, changed: DataFrame, series: DataFrame, daily: KeyedTable
) -> None:
    """Recompute and upsert only the (point, day) pairs that contain a ``changed`` reading."""
    day = clock.day_of("ts").alias("day")
    changed_days = Lookup(
        changed.select("point_id", day).distinct(), ["point_id", "day"]
    )
    months = {
        month
        for (month,) in changed_days.rows.select(clock.month_of("day"))
        .distinct()
        .collect()
    }
    affected_samples = changed_days.attach_to(
        samples.read(months.__contains__).select("*", day), "left_semi"
    )
    daily.upsert(_compute_daily_rows(affected_samples, series, refreshed=True))


def _compute_daily_rows(
    samples: DataFrame, series: DataFrame, refreshed: bool
) -> DataFrame:
    return (
        resample(samples, series).drop("rule").withColumn("refreshed", lit(refreshed))
    )
