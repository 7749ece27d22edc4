"""Plans that run table maintenance jobs in scratch folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from gaugespark.functions.clock import Step
from gaugespark.jobs import archive, corrections
from gaugespark.jobs.sample_store import SampleStore
from gaugespark.jobs.tiers import TIERS, SummaryTiers
from gaugespark.operators import catalog, uploads
from gaugespark.operators.read_requests import serve_reads
from gaugespark.operators.resample import read_series
from gaugespark.operators.weather import VALUE_KEY
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.stored import KeyedTable
from gaugespark.sources.tables import Telemetry, read_table


def series_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid uploaded lines, quarantine invalid ones, and return each line's status and parsed fields."""
    folder = create_scratch_folder(spark, "import")
    readings_table, quarantine_table = (
        corrections.lines_table(spark, f"{folder}/{name}")
        for name in ("readings", "quarantine")
    )
    parsed_df = corrections.import_lines(
        read_table(spark, data_dir, "upload_lines"), readings_table, quarantine_table
    )
    return parsed_df.select("line_id", "status", *uploads.FIELDS)


def samples_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the samples in two runs, the first limited to six months, and summarize the archive by month."""
    samples = read_table(spark, data_dir, "samples")
    path = create_scratch_folder(spark, "archive")
    archive.archive_samples(samples, path, max_months=6)
    archive.archive_samples(samples, path)
    return archive.archive_report(archive.read_archive(spark, path))


def upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded corrections and late readings into the stored samples and return a report per point."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    samples_table, quarantine_table = _copy_samples(
        telemetry, create_scratch_folder(spark, "merge")
    )
    before_df = samples_table.read()
    lines_df = read_table(spark, data_dir, "upload_lines")
    upserted_df = corrections.merge_uploads(
        lines_df, catalog.resolve_series(telemetry), samples_table, quarantine_table
    )
    return corrections.merge_report(before_df, samples_table.read(), upserted_df)


def daily_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily table after incrementally refreshing the days affected by uploads."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    folder = create_scratch_folder(spark, "refresh")
    series = materialize(catalog.resolve_series(telemetry))
    samples_table, quarantine_table = _copy_samples(telemetry, folder)
    daily_table = corrections.daily_table(spark, f"{folder}/daily")
    corrections.build_daily_table(samples_table.read(), series, daily_table)
    upserted_df = corrections.merge_uploads(
        read_table(spark, data_dir, "upload_lines"),
        series,
        samples_table,
        quarantine_table,
    )
    corrections.refresh_daily_table(samples_table, upserted_df, series, daily_table)
    return daily_table.read()


def _copy_samples(telemetry: Telemetry, folder: str) -> tuple[KeyedTable, KeyedTable]:
    """Copy the samples to a table under ``folder`` and return it along with an empty quarantine table."""
    spark = telemetry.samples.sparkSession
    samples_table = corrections.samples_table(spark, f"{folder}/samples")
    samples_table.upsert(telemetry.samples)
    return samples_table, corrections.lines_table(spark, f"{folder}/quarantine")


def stored_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each series' period and row count from a sample store's index after corrections and a fault code purge."""
    telemetry = _apply_corrections(
        _build_sample_store(spark, data_dir), data_dir
    ).telemetry()
    series = catalog.series_catalog(telemetry)
    series_with_counts = series.join(
        telemetry.periods.select("point_id", "row_count"), "point_id", "left"
    )
    return series_with_counts.select(
        *series.columns, coalesce("row_count", lit(0)).alias("row_count")
    )


def stored_series_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrected hourly flow for the second half of 2023 from a sample store, pruning by month and bucket."""
    telemetry = _apply_corrections(
        _build_sample_store(spark, data_dir), data_dir
    ).telemetry()
    return read_series(
        telemetry,
        catalog.FLOW,
        from_date="2023-07-01",
        to_date="2024-01-01",
        resample_code="H",
    )


def _build_sample_store(spark: SparkSession, data_dir: str) -> SampleStore:
    """Create a sample store in a scratch folder and load all samples into it."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    store = SampleStore(
        spark, f"{create_scratch_folder(spark, 'store')}/samples", telemetry
    )
    store.upsert(telemetry.samples)
    return store


def _apply_corrections(store: SampleStore, data_dir: str) -> SampleStore:
    """Merge the uploads into the store, purge fault codes, and return the store."""
    lines_df = read_table(store.spark, data_dir, "upload_lines")
    quarantine_table = corrections.lines_table(
        store.spark, create_scratch_folder(store.spark, "rejects")
    )
    corrections.merge_uploads(
        lines_df, catalog.resolve_series(store.network), store, quarantine_table
    )
    corrections.purge_fault_codes(store)
    return store


def summary_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly, daily and monthly summary tiers for every point."""
    tiers = SummaryTiers(spark, create_scratch_folder(spark, "tiers"))
    tiers.build(read_table(spark, data_dir, "samples"))
    return reduce(DataFrame.union, map(tiers.read, TIERS))


def weekly_series_from_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily tier to weekly values for every series; results exactly match those from raw samples."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    tiers = SummaryTiers(spark, create_scratch_folder(spark, "tiers"), ["day"])
    tiers.build(telemetry.samples)
    return tiers.read_series(catalog.resolve_series(telemetry), Step("W"))


def tiered_series_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monthly flow, water level and rainfall for a date range from tiers synced with a store's corrections."""
    store = _build_sample_store(spark, data_dir)
    tiers = SummaryTiers(spark, create_scratch_folder(spark, "tiers"), ["day", "month"])
    tiers.catch_up(store)
    tiers.catch_up(_apply_corrections(store, data_dir))
    return read_series(
        tiers.telemetry(store),
        catalog.HYDROMETRIC_MTYPES,
        None,
        "2022-11-15",
        "2024-02-10",
        "M",
    )


def tiered_read_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all valid read requests, scanning raw samples only when the step is not a whole number of hours."""
    telemetry = Telemetry.from_folder(spark, data_dir)
    tiers = SummaryTiers(spark, create_scratch_folder(spark, "tiers"), ["hour", "day"])
    tiers.build(telemetry.samples)
    return (
        serve_reads(
            tiers.telemetry(telemetry), read_table(spark, data_dir, "read_requests")
        )
        .report_rejected()
        .rows
    )
