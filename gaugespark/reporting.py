"""Reporting of rejected input records to job operators."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugespark.scaling.lineage import materialize_with_metrics
from gaugespark.sources.folders import get_persistent_root

logger = logging.getLogger("gaugespark")

# Config key for the report folder. If unset, reports are written next to the application's checkpoints, or to the temp
# folder on a single machine with no checkpoint folder configured. Either way they persist after the application exits.
REPORT_DIR_KEY = "spark.gaugespark.reportDir"


def write_report(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new Parquet table in ``<report folder>/<name>``, warn if it has rows, and return the path."""
    spark = df.sparkSession
    folder = (
        spark.conf.get(REPORT_DIR_KEY, None) or f"{get_persistent_root(spark)}/reports"
    )
    path = f"{folder}/{name}/run={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df, metrics = materialize_with_metrics(df, count=F.count("*"))
    df.write.parquet(path)
    if count := metrics["count"]:
        logger.warning("%s: %d, listed in %s", name.replace("_", " "), count, path)
    return path
