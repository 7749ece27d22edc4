"""Streaming versions of the core tables: daily series, point status and raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from gaugespark.functions import clock, exact, is_finite
from gaugespark.jobs.sample_store import BucketLayout, SampleStore
from gaugespark.operators import catalog, resample
from gaugespark.scaling.joins import Lookup
from gaugespark.scaling.sieve import KeyBloomFilter
from gaugespark.scaling.tasks import estimate_partitions_from_rows
from gaugespark.sources.tables import Network
from gaugespark.streaming.job import StreamingJob

# Prefilter stored rows with a Bloom filter of the batch's keys when they outnumber the batch by more than this factor.
_PREFILTER_RATIO = 4


class DailySeries(StreamingJob):
    """Default daily aggregation. State holds exact sums per point and day, so a late row updates only its own day."""

    key = ("ext_site_id", "point_id", "ts")

    def __init__(self, spark: SparkSession, folder: str, network: Network) -> None:
        super().__init__(spark, folder)
        self._series = Lookup(
            catalog.resolve_series(network).select("ext_site_id", "mtype", "point_id"),
            ["point_id"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        daily_df = stream_df.groupBy("point_id", clock.day_of("ts").alias("day")).agg(
            *exact.partial_sum_aggs()
        )
        return resample.with_aggregated_value(self._series.attach_to(daily_df)).select(
            "ext_site_id",
            "mtype",
            "point_id",
            col("day").cast("timestamp_ntz").alias("ts"),
            "value",
            "value_count",
        )


class PointStatus(StreamingJob):
    """Tracks each point's time range, row count and latest finite value."""

    key = ("point_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reading = struct(
            col("ts").alias("latest_ts"), col("value").alias("latest_value")
        )
        status_df = stream_df.groupBy("point_id").agg(
            F.min("ts").alias("from_ts"),
            F.max("ts").alias("to_ts"),
            count("*").alias("row_count"),
            F.max(when(is_finite("value"), reading)).alias("latest"),
        )
        return status_df.select("point_id", "from_ts", "to_ts", "row_count", "latest.*")


class DistinctSamples(StreamingJob):
    """Deduplicates the sample stream.

    Rows are checked against the output table, which avoids a second copy of the data in a state store and a state
    lookup per row. Each batch is compared with the stored rows for the months it covers, regardless of their age.
    """

    month_of = "ts"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, label: str) -> None:
        table = self.table(batch_df.sparkSession)
        month = clock.month_of("ts")
        month_counts = dict(batch_df.groupBy(month).count().collect())
        combined_df = batch_df.withColumn("_held", lit(False))
        row_count = sum(month_counts.values())
        if table.exists():
            stored_df = table.read(
                None if None in month_counts else month_counts.__contains__
            )
            stored_count = stored_df.count()
            if stored_count > _PREFILTER_RATIO * row_count:
                stored_df, _ = KeyBloomFilter(
                    batch_df.select("point_id", "ts"), row_count
                ).split(stored_df)
                stored_count = stored_df.count()
            combined_df = combined_df.unionByName(
                stored_df.withColumn("_held", lit(True))
            )
            row_count = row_count + stored_count
        # Flag negative zeros, because groupBy normalizes -0.0 to 0.0.
        is_negative_zero = expr("IF(value = 0, startswith(string(value), '-'), false)")
        flagged_df = combined_df.withColumns(
            {"_month": month, "_minus_zero": is_negative_zero}
        )
        # Range partitioning spreads a hot point across tasks and limits the number of months each task writes.
        partitioned_df = flagged_df.repartitionByRange(
            estimate_partitions_from_rows(batch_df.sparkSession, row_count),
            "_month",
            *batch_df.columns,
        )
        deduplicated_df = partitioned_df.groupBy(
            "_month", *batch_df.columns, "_minus_zero"
        ).agg(bool_or("_held").alias("_held"))
        new_df = deduplicated_df.filter("NOT _held").withColumn(
            "value", expr("IF(_minus_zero, -abs(value), value)")
        )
        table.append(new_df.select(*batch_df.columns), label)


class SampleStoreIngest(StreamingJob):
    """Upserts the stream into a :class:`SampleStore`, where a resent reading replaces those from earlier batches.

    The stream is stateless. The result is the series catalog, kept up to date by the store's extents.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        network: Network,
        layout: BucketLayout = BucketLayout(),
    ):
        super().__init__(spark, folder)
        self._network, self._layout = network, layout

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def table(self, spark: SparkSession) -> SampleStore:
        return SampleStore(spark, f"{self.folder}/table", self._network, self._layout)

    def result(self) -> DataFrame:
        return catalog.series_catalog(self.table(self.spark).telemetry())
