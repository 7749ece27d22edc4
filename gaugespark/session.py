"""SparkSession factory with the recommended configuration for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Splitting a skewed join partition is worth the extra shuffle it may cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to about four bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # A larger cache lets job iterations and streaming micro-batches reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("gaugespark").config(
        map={**RECOMMENDED_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
