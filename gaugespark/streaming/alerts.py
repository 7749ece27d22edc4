"""Streaming alerts for high flows, logger outages and backup sensor drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, sequence

from gaugespark.functions import clock, div, is_finite
from gaugespark.operators import catalog
from gaugespark.scaling.joins import Lookup, with_group_aggregates
from gaugespark.scaling.ranks import exact_percentile
from gaugespark.sources.tables import Telemetry
from gaugespark.streaming.job import StreamingJob
from gaugespark.streaming.spans import SessionWindowJob


def compute_high_flow_thresholds(
    telemetry: Telemetry, percentile: int = 95
) -> DataFrame:
    """Compute each flow point's ``threshold`` as an exact percentile of all its stored finite values."""
    flows_df = catalog.get_samples_for_mtype(telemetry, catalog.FLOW).filter(
        is_finite("value")
    )
    return exact_percentile(
        flows_df, ["point_id"], "value", percentile
    ).withColumnRenamed("value", "threshold")


class HighFlowAlerts(StreamingJob):
    """Emits one alert per point and clock hour with a value above the point's threshold; later rows update it."""

    key = ("point_id", "hour_start")

    def __init__(self, spark: SparkSession, folder: str, thresholds: DataFrame) -> None:
        super().__init__(spark, folder)
        self._thresholds = Lookup(thresholds, ["point_id"])

    def changes(self, feed: DataFrame) -> DataFrame:
        high_flow_df = self._thresholds.attach_to(
            feed.filter(is_finite("value"))
        ).filter("value > threshold")
        hour_start = clock.HOURLY.start(clock.HOURLY.bucket("ts"))
        return high_flow_df.groupBy("point_id", hour_start.alias("hour_start")).agg(
            F.min("threshold").alias("threshold"),
            count("*").alias("rows_above"),
            F.min("ts").alias("first_ts"),
            F.max("value").alias("peak_flow"),
        )


class PointOutages(SessionWindowJob):
    """Detects gaps of more than ``gap_hours`` in a point's readings, using event time rather than processing time.

    The table stores the sessions in which a point was reporting, and outages are the gaps between
    them. A late row therefore closes, splits or removes an outage simply by updating a session.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 48) -> None:
        super().__init__(spark, folder, gap_hours)

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.select("point_id", "ts")

    def result(self) -> DataFrame:
        """Return each outage as ``last_seen`` and ``resumed_ts``, which is null while the outage is ongoing."""
        sessions_df = super().result()
        max_event_micros = sessions_df.agg(F.max(clock.to_micros("end_ts"))).scalar()
        resumed_ts = lead("start_ts").over(
            Window.partitionBy("point_id").orderBy("start_ts")
        )
        gaps_df = sessions_df.select(
            "point_id", col("end_ts").alias("last_seen"), resumed_ts.alias("resumed_ts")
        )
        return gaps_df.filter(
            max_event_micros - clock.to_micros("last_seen") > self.pause
        )


class BackupSensorCheck(StreamingJob):
    """Pairs each backup sensor reading with the readings of its object's main sensor within ``tolerance_minutes``.

    This is a stream-stream self-join. The join key is the object and a time bucket, so the state of a skewed
    object is spread across all tasks and each reading is compared only with those close in time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        tolerance_minutes: int = 2,
    ) -> None:
        super().__init__(spark, folder)
        self._within = tolerance_minutes * clock.MINUTE
        object_aggs = {"main": F.min("point_id"), "points": count("*")}
        roles_df = with_group_aggregates(
            points.select("point_id", "object_id"), ["object_id"], object_aggs
        ).filter("points > 1")
        self._roles = Lookup(
            roles_df.selectExpr("point_id", "object_id", "point_id = main AS is_main"),
            ["point_id"],
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        readings_df = self._roles.attach_to(feed.filter(is_finite("value")))
        ts_micros = clock.to_micros("ts")
        bucket_width = 2 * self._within
        main_df = readings_df.filter("is_main").select(
            "object_id",
            div(ts_micros, bucket_width).alias("slot"),
            col("ts").alias("main_ts"),
            col("value").alias("main_value"),
        )
        backup_df = readings_df.filter("NOT is_main").select(
            "object_id",
            explode(
                sequence(
                    div(ts_micros - self._within, bucket_width),
                    div(ts_micros + self._within, bucket_width),
                )
            ).alias("slot"),
            *(
                col(name).alias(f"backup_{name}")
                for name in ("point_id", "ts", "value")
            ),
        )
        time_diff_micros = F.abs(
            clock.to_micros("backup_ts") - clock.to_micros("main_ts")
        )
        return (
            backup_df.join(main_df, ["object_id", "slot"])
            .filter(time_diff_micros <= self._within)
            .select(
                "object_id",
                "backup_point_id",
                "main_ts",
                "main_value",
                "backup_ts",
                "backup_value",
            )
            .withColumn("difference", col("backup_value") - col("main_value"))
        )
