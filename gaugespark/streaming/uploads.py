"""Streaming ingestion of uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugespark.operators import catalog, uploads
from gaugespark.sources.stored import StoredTable
from gaugespark.sources.tables import Network
from gaugespark.streaming.job import StreamingJob


class UploadIngest(StreamingJob):
    """Appends matched lines to ``readings`` and rejected lines to ``quarantine``. The result is a per-file report."""

    source = "upload_lines"

    def __init__(self, spark: SparkSession, folder: str, network: Network) -> None:
        super().__init__(spark, folder)
        self.readings = StoredTable(spark, f"{folder}/readings")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self._addresses = uploads.build_series_lookup(catalog.resolve_series(network))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return uploads.match_lines(uploads.parse_lines(stream_df), self._addresses)

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            self.readings.append(
                batch_df.filter("status = 'ok'").select(
                    "line_id", "point_id", "ts", "value"
                ),
                label,
            )
            self.quarantine.append(uploads.get_rejected_lines(batch_df), label)
            # Write the report last, because it marks the batch as committed.
            super().store(uploads.build_file_report(batch_df), label)
        finally:
            batch_df.unpersist()
        for table in (self.readings, self.quarantine):
            table.compact_newest(self.compact_every)

    def result(self) -> DataFrame:
        batch_reports_df = super().result()
        sum_aggs = (
            F.sum(name).alias(name)
            for name in batch_reports_df.columns
            if name != "file_name"
        )
        return batch_reports_df.groupBy("file_name").agg(*sum_aggs)
