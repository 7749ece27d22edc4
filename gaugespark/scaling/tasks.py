"""Partition sizing, so that a larger table uses more tasks rather than more memory per task.

Spark sizes tasks by compressed bytes. A reading takes about 4 bytes compressed but about 100 in a sort or an
aggregation, so default-sized tasks need gigabytes of memory and spill.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.settings import TASK_BYTES, TASK_ROWS
from gaugespark.sources.folders import Folder

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maximum number of files sampled to estimate the total input size.
_MAX_SAMPLED_FILES = 16
# Lower bound on the ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH = 2


def estimate_partitions_from_rows(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed for ``row_count`` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / TASK_ROWS.of(spark)),
    )


def estimate_partitions_from_files(rows: DataFrame, growth: int = 1) -> int:
    """Estimate the number of partitions from the input file size multiplied by ``growth``.

    Falls back to ``spark.sql.shuffle.partitions`` if there are no input files.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    if not files:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    total_bytes = (
        growth
        * sum(Folder(spark, unquote(uri)).size() for uri in sampled_files)
        * len(files)
        / len(sampled_files)
    )
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(_SHUFFLE_GROWTH * total_bytes / TASK_BYTES.of(spark)),
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes for computing ``rows``. Smaller session values are kept."""
    spark = rows.sparkSession
    max_bytes = TASK_BYTES.of(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: max_bytes
        for key in _PARTITION_SIZE_KEYS
        if parse_bytes(spark.conf.get(key)) > max_bytes
    }
    num_partitions = estimate_partitions_from_files(rows)
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a table under :func:`small_tasks`."""
    with small_tasks(rows):
        return materialize_as_table(rows)


def repartition_by_keys(
    rows: DataFrame, *keys: str | Column, growth: int = 1
) -> DataFrame:
    """Materialize ``rows`` with :func:`materialize_in_small_tasks` and repartition by ``keys``, sized by row count.

    Later windows and aggregations within those keys need no further shuffle. ``growth`` is the expected number of
    downstream rows per input row.
    """
    materialized_df = materialize_in_small_tasks(rows)
    return materialized_df.repartition(
        estimate_partitions_from_rows(
            rows.sparkSession, growth * materialized_df.count()
        ),
        *keys,
    )
