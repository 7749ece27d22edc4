"""Spark jobs for environmental telemetry: rivers, wells, rain gauges and climate stations."""

from gaugespark.functions.clock import Step
from gaugespark.jobs.mirror import mirror_samples
from gaugespark.jobs.sample_store import BucketLayout, SampleStore
from gaugespark.jobs.tiers import SummaryTiers
from gaugespark.operators.catalog import mtype_counts, series_catalog
from gaugespark.operators.read_requests import serve_reads, serve_wide_reads
from gaugespark.operators.resample import read_series
from gaugespark.session import create_session
from gaugespark.sources.tables import Network, Telemetry, read_table
from gaugespark.sources.write_log import ConcurrentWriteError

__all__ = [
    "BucketLayout",
    "ConcurrentWriteError",
    "Network",
    "SampleStore",
    "Step",
    "SummaryTiers",
    "Telemetry",
    "create_session",
    "mirror_samples",
    "mtype_counts",
    "read_series",
    "read_table",
    "series_catalog",
    "serve_reads",
    "serve_wide_reads",
]
