"""Incremental sessionization of each point's readings, where late rows may merge existing sessions.

Spark's session window would send all rows of a point to one task, and without a watermark it must re-emit every
session in every batch. Instead, each batch is pre-aggregated to one partial session per point and time bucket, and
these are merged with the stored sessions. Sessions are partitioned by end month, so a batch skips the months that
are too old for its rows to affect, and only changed sessions are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from gaugespark.functions import clock, div
from gaugespark.scaling.timeline import before, cumulative_window
from gaugespark.streaming.job import StreamingJob


class SessionWindowJob(StreamingJob):
    """Stores ``(point_id, start_ts, end_ts)`` and measures per session. A gap longer than ``pause`` starts a new one."""

    key = ("point_id", "start_ts", "end_ts")
    month_of = "end_ts"
    #: Maps each additional column of :meth:`changes` to the aggregate function that merges it.
    measures: Mapping[str, Callable[[str], Column]] = {}

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int) -> None:
        super().__init__(spark, folder)
        self.pause = gap_hours * clock.HOUR

    def store(self, batch_df: DataFrame, label: str) -> None:
        table = self.table(batch_df.sparkSession)
        partials_df = self._pieces(batch_df)
        if table.exists():
            cutoffs_df = partials_df.groupBy("point_id").agg(
                (F.min(clock.to_micros("start_ts")) - self.pause).alias("reach")
            )
            candidates_df = (
                self.reachable(batch_df)
                .join(cutoffs_df, "point_id")
                .filter(clock.to_micros("end_ts") >= col("reach"))
            )
            partials_df = partials_df.unionByName(
                candidates_df.drop("reach").withColumn("stored", lit(True))
            )

        # Upsert each changed session under its new bounds and write tombstones for the stored sessions merged into it.
        changed_df = (
            self._spans(partials_df)
            .filter("NOT stored")
            .withColumn("own", struct("start_ts", "end_ts"))
        )
        keyed_df = changed_df.withColumn(
            "ends", explode(array_union(array("own"), "absorbed"))
        )
        table.append(
            keyed_df.selectExpr(
                "point_id", "ends.*", *self.measures, "ends != own AS _removed"
            ),
            label,
        )

    def reachable(self, batch_df: DataFrame) -> DataFrame:
        """Read stored sessions from the month partitions that may hold a session this batch could merge with."""
        (min_month,) = batch_df.agg(
            clock.month_of(F.min("ts") - dt.timedelta(microseconds=self.pause))
        ).first()
        return self.table(batch_df.sparkSession).read(
            lambda month: min_month is not None and month >= min_month
        )

    def _pieces(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate by point and time bucket. Buckets are ``pause`` wide, so a bucket's rows share a session."""
        buckets = batch_df.groupBy(
            "point_id", div(clock.to_micros("ts"), self.pause).alias("slot")
        )
        partials_df = buckets.agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            *self._merged_measures(),
        )
        return partials_df.drop("slot").withColumn("stored", lit(False))

    def _spans(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are at most ``pause`` apart; ``stored`` means no new rows were added."""
        window = Window.partitionBy("point_id").orderBy("start_ts", "stored")
        gap_micros = clock.to_micros("start_ts") - clock.to_micros(
            F.max("end_ts").over(before(window))
        )
        return (
            partials_df.withColumn("starts", gap_micros > self.pause)
            .withColumn("span", count_if("starts").over(cumulative_window(window)))
            .groupBy("point_id", "span")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                *self._merged_measures(),
                collect_list(when(col("stored"), struct("start_ts", "end_ts"))).alias(
                    "absorbed"
                ),
                bool_and("stored").alias("stored"),
            )
        )

    def _merged_measures(self) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in self.measures.items()]
