"""Size thresholds that control how work is partitioned. Each is a Spark config, and none affects exact results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = Setting("spark.gaugespark.broadcastRows", 1_000_000)

# Maximum size in bytes for broadcasting a lookup table, regardless of row count.
BROADCAST_BYTES = Setting("spark.gaugespark.broadcastBytes", 64 << 20)

# Maximum file or shuffle bytes per task when sorting or aggregating readings.
TASK_BYTES = Setting("spark.gaugespark.taskBytes", 8 << 20)

# Target rows per task when the row count is known.
TASK_ROWS = Setting("spark.gaugespark.taskRows", 500_000)

# Row count above which a single key is split across multiple tasks.
BLOCK_ROWS = Setting("spark.gaugespark.blockRows", 10_000)

# Maximum number of elements per key that may be collected into an array.
ARRAY_ROWS = Setting("spark.gaugespark.arrayRows", 250_000)

# Maximum number of keys pushed down to a source filter as a literal list.
PUSHDOWN_KEYS = Setting("spark.gaugespark.pushdownKeys", 1_000)

# Number of salt buckets per key when hot keys cannot be identified in advance.
SALT_BUCKETS = Setting("spark.gaugespark.salts", 32)
