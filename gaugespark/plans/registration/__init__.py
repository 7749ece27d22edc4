"""Plans for registering new series, run against copies of the objects and points tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from gaugespark.jobs.backfill import Backfill
from gaugespark.operators import catalog
from gaugespark.sources.folders import create_scratch_folder
from gaugespark.sources.stored import StoredTable
from gaugespark.sources.tables import Network, Telemetry, read_table
