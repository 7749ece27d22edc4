"""Registry and factory for the streaming jobs and the static tables they need."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugespark.sources.tables import Telemetry, read_table
from gaugespark.streaming import alerts, climate, rain, series, uploads
from gaugespark.streaming.job import StreamingJob


def _thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.compute_high_flow_thresholds(Telemetry.from_folder(spark, data_dir))


# Maps each job name to its class and the loader for its static input, if any.
STREAMING_JOBS: dict[
    str,
    tuple[
        type[StreamingJob], Callable[[SparkSession, str], DataFrame | Telemetry] | None
    ],
] = {
    "daily_series": (series.DailySeries, Telemetry.from_folder),
    "point_status": (series.PointStatus, None),
    "dedup_samples": (series.DistinctSamples, None),
    "sample_store": (series.SampleStoreIngest, Telemetry.from_folder),
    "upload_ingest": (uploads.UploadIngest, Telemetry.from_folder),
    "rain_events": (rain.RainEvents, Telemetry.from_folder),
    "rolling_rain": (rain.RollingRain, Telemetry.from_folder),
    "backup_check": (alerts.BackupSensorCheck, partial(read_table, name="points")),
    "high_flow_alerts": (alerts.HighFlowAlerts, _thresholds),
    "silent_points": (alerts.PointOutages, None),
    "daily_eto": (
        climate.DailyEvapotranspiration,
        partial(read_table, name="stations"),
    ),
}


def create_job(
    spark: SparkSession, name: str, folder: str, data_dir: str
) -> StreamingJob:
    """Create the named job, writing to ``folder``. Static tables in ``data_dir`` are not refreshed until a restart."""
    job_cls, load_static_input = STREAMING_JOBS[name]
    return (
        job_cls(spark, folder, load_static_input(spark, data_dir))
        if load_static_input
        else job_cls(spark, folder)
    )
