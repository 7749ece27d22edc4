"""Streaming rainfall jobs: rain events and rolling totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from gaugespark.functions import is_finite
from gaugespark.operators import catalog
from gaugespark.scaling.joins import Lookup
from gaugespark.sources.tables import Network
from gaugespark.streaming.job import StreamingJob
from gaugespark.streaming.spans import SessionWindowJob


def _gauges(network: Network) -> Lookup:
    return Lookup(catalog.get_points_for_mtype(network, catalog.RAINFALL), ["point_id"])


class RainEvents(SessionWindowJob):
    """Sessionizes positive rainfall readings into events, separated by dry gaps of more than ``gap_hours``."""

    measures = {"wet_rows": F.sum, "depth": F.sum, "peak_value": F.max}

    def __init__(
        self, spark: SparkSession, folder: str, network: Network, gap_hours: int = 6
    ) -> None:
        super().__init__(spark, folder, gap_hours)
        self._gauges = _gauges(network)

    def changes(self, feed: DataFrame) -> DataFrame:
        rainfall_df = self._gauges.attach_to(
            feed.filter(is_finite("value") & (col("value") > 0)), "left_semi"
        )
        return rainfall_df.selectExpr(
            "point_id", "ts", "1L AS wet_rows", "value AS depth", "value AS peak_value"
        )


class RollingRain(StreamingJob):
    """Sums rainfall depth over sliding windows of ``window_hours`` that start every ``slide_hours`` from midnight."""

    key = ("point_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        network: Network,
        window_hours: int = 24,
        slide_hours: int = 6,
    ) -> None:
        super().__init__(spark, folder)
        self._gauges = _gauges(network)
        self._window = window("ts", f"{window_hours} hours", f"{slide_hours} hours")

    def changes(self, feed: DataFrame) -> DataFrame:
        rainfall_df = self._gauges.attach_to(
            feed.filter(is_finite("value") & (col("value") >= 0)), "left_semi"
        )
        return (
            rainfall_df.groupBy("point_id", self._window)
            .agg(count("*").alias("value_count"), F.sum("value").alias("depth"))
            .selectExpr(
                "point_id",
                "window.start AS window_start",
                "window.end AS window_end",
                "value_count",
                "depth",
            )
        )
