"""Register new series and backfill each with the daily history of its template."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit

from gaugespark.jobs.registration import FileRegistry, add_series
from gaugespark.operators import catalog
from gaugespark.operators.registration import check_add_requests
from gaugespark.operators.resample import resample
from gaugespark.scaling.joins import Lookup, join_many_to_one, with_group_aggregates
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.stored import StoredTable

_TEMPLATE_KEY = ["ext_site_id", "ref_point_id"]


@dataclass(frozen=True)
class Backfill:
    """A named batch of registrations in which each new point is backfilled with its template's daily values.

    A request is rejected once its point exists, so a retry after a failure before the samples were written could
    not tell which points still need backfilling. Validation results are therefore written to ``journal`` first.
    """

    registry: FileRegistry
    samples: StoredTable
    journal: StoredTable
    batch: str

    def run(self, requests: DataFrame) -> None:
        """Run the batch, resuming it if it was interrupted. Does nothing if it is already complete."""
        label = f"backfill-{self.batch}"
        if self.samples.has(label):
            return
        checked_requests = check_add_requests(
            requests, catalog.resolve_series(self.registry.network())
        )
        self.journal.append(
            checked_requests.withColumn("batch", lit(self.batch)), self.batch
        )
        existing_samples = self.samples.read()
        add_series(replace(self.registry, samples=existing_samples), requests)
        self.samples.append(
            _build_backfill_samples(existing_samples, materialize(self._new_points())),
            label,
        )

    def report(self) -> DataFrame:
        """Return the new point of each accepted request, with summary statistics of its stored samples."""
        new_points = Lookup(
            self._new_points().select("request_id", "mtype", "point_id"), ["point_id"]
        )
        backfilled = new_points.narrow(self.samples.read())
        point_stats = backfilled.groupBy("point_id").agg(
            count("*").alias("row_count"),
            F.min("ts").alias("from_ts"),
            F.max("ts").alias("to_ts"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        report = new_points.rows.join(point_stats, "point_id", "left").fillna(
            {"row_count": 0}
        )
        return report.select("request_id", "mtype", *point_stats.columns)

    def _new_points(self) -> DataFrame:
        accepted = self.journal.read().filter(
            (col("batch") == self.batch) & (col("verdict") == "accepted")
        )
        series = catalog.resolve_series(self.registry.network())
        templates = series.selectExpr(
            "ext_site_id", "point_id AS ref_point_id", "mtype AS ref_mtype"
        )
        return join_many_to_one(
            accepted.join(series, ["ext_site_id", "site_id", "mtype"]),
            templates,
            _TEMPLATE_KEY,
        )


def _build_backfill_samples(samples: DataFrame, new_points: DataFrame) -> DataFrame:
    """Copy template daily values to the new points. A template shared by several requests is resampled only once."""
    templates = new_points.selectExpr(
        "ext_site_id", "ref_mtype AS mtype", "ref_point_id AS point_id"
    ).distinct()
    daily_df = resample(Lookup(templates, ["point_id"]).narrow(samples), templates)
    non_null_df = daily_df.filter("value IS NOT NULL").selectExpr(
        "ext_site_id", "point_id AS ref_point_id", "(ts, value) AS day"
    )
    target_points = new_points.select(*_TEMPLATE_KEY, "point_id")
    histories = with_group_aggregates(
        target_points, _TEMPLATE_KEY, {"days": collect_list("day")}, also=non_null_df
    )
    return histories.select("point_id", inline("days"))
