"""Collect scan and shuffle metrics from the Spark stages run by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Total rows scanned, total rows and bytes shuffled, and the highest mean shuffle-read rows per task of any stage."""

    scanned_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_rows: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield the metrics of the jobs run inside the ``with`` block. They are populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.scanned_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.task_rows = max(
                metrics.task_rows, stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            )
