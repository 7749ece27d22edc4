"""Streaming evapotranspiration estimates from daily climate values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugespark.operators import evapotranspiration, weather
from gaugespark.streaming.job import StreamingJob


class DailyEvapotranspiration(StreamingJob):
    """Computes both evapotranspiration estimates per station and day.

    The state holds the running mean of each parameter, so a day is emitted once it has both temperatures,
    and a late measurement replaces the estimate used until then.
    """

    source = "daily_values"
    key = ("station_id", "date")

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(spark, folder)
        self._stations = stations

    def changes(self, feed: DataFrame) -> DataFrame:
        return evapotranspiration.compute_eto_estimates(
            weather.build_weather_table(feed), self._stations
        )
