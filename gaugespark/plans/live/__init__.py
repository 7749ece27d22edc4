"""Plans that replay a stored table through a streaming job in several batches, restarting the job between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.tables import read_table
from gaugespark.streaming.launch import create_job


def _replay_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = create_job(spark, name, create_scratch_folder(spark, name), data_dir)
    return job.replay(read_table(spark, data_dir, job.source))


def stream_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily series after all readings have been ingested."""
    return _replay_job(spark, data_dir, "daily_series")


def stream_point_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's period of record and latest value, as maintained from the stream."""
    return _replay_job(spark, data_dir, "point_status")


def stream_dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested stream with resent readings deduplicated."""
    return _replay_job(spark, data_dir, "dedup_samples")


def stream_sample_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into a sample store and return its catalog, read from the index only."""
    return _replay_job(spark, data_dir, "sample_store")


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the lines of each uploaded file were stored or quarantined during ingestion."""
    return _replay_job(spark, data_dir, "upload_ingest")


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each gauge's rainfall into events separated by dry gaps of more than six hours."""
    return _replay_job(spark, data_dir, "rain_events")


def stream_rolling_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall totals per gauge over 24-hour windows that slide every six hours."""
    return _replay_job(spark, data_dir, "rolling_rain")


def stream_backup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between backup and primary sensor readings taken within two minutes of each other."""
    return _replay_job(spark, data_dir, "backup_check")


def stream_high_flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per gauge and hour in which flow exceeded that gauge's 95th percentile."""
    return _replay_job(spark, data_dir, "high_flow_alerts")


def stream_silent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past and ongoing reporting gaps of more than 48 hours, after accounting for late-arriving rows."""
    return _replay_job(spark, data_dir, "silent_points")


def stream_daily_eto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both evapotranspiration estimates, updated as climate values and revisions arrive."""
    return _replay_job(spark, data_dir, "daily_eto")
