"""Tests for late data, restarts and failures in streaming jobs. Final outputs are checked with the other plans."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from gaugespark import read_table
from gaugespark.streaming import alerts, rain, series, uploads
from gaugespark.streaming.job import read_feed
from tests.comparison import assert_same_table, run_reference_query


def hour(offset):
    return dt.datetime(2023, 9, 23) + dt.timedelta(hours=offset)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the inbox, runs a job on all available data and returns sorted results."""

    def run_job(job, df=None):
        if df is not None:
            df.write.parquet(f"{tmp_path}/inbox", mode="append")
        job.start(read_feed(spark, f"{tmp_path}/inbox", job.source)).awaitTermination()
        return list(map(tuple, job.result().orderBy(*job.result().columns).collect()))

    return run_job


def test_late_rows_merge_rain_events_and_update_start_time(
    spark, table, awkward_telemetry, tmp_path, deliver
):
    job = rain.RainEvents(spark, str(tmp_path), awkward_telemetry)
    job.compact_every = 2
    assert deliver(
        job,
        table("samples", [(3, hour(10), 1.0), (3, hour(22), 2.0), (3, hour(16), 0.0)]),
    ) == [
        (3, hour(10), hour(10), 1, 1.0, 1.0),
        (3, hour(22), hour(22), 1, 2.0, 2.0),
    ]
    assert deliver(job, table("samples", [(3, hour(16), 4.0)])) == [
        (3, hour(10), hour(22), 3, 7.0, 4.0)
    ]
    assert deliver(job, table("samples", [(3, hour(4), 0.5)] * 2)) == [
        (3, hour(4), hour(22), 5, 8.0, 4.0)
    ]


def test_micro_batch_reads_only_affected_month_partitions(
    spark, table, tmp_path, deliver
):
    job = alerts.PointOutages(spark, str(tmp_path))
    new_month_df = table("samples", [(1, hour(8 * 24), 1.0)])
    deliver(job, table("samples", [(1, hour(24 * day), 1.0) for day in (-100, -40, 7)]))
    scanned_dirs = {
        path.split("/")[-2] for path in job.reachable(new_month_df).inputFiles()
    }
    assert scanned_dirs == {"columns", "month_start=2023-09-01"}
    deliver(job, new_month_df)
    assert [tuple(span) for span in job.reachable(new_month_df).collect()] == [
        (1, hour(7 * 24), hour(8 * 24))
    ]


def test_outage_is_opened_closed_and_retracted_by_late_data(
    spark, table, tmp_path, deliver
):
    job = alerts.PointOutages(spark, str(tmp_path))
    assert (
        deliver(job, table("samples", [(1, hour(0), None), (2, hour(48), 1.0)])) == []
    )
    assert deliver(job, table("samples", [(2, hour(49), 1.0)])) == [(1, hour(0), None)]
    assert deliver(job, table("samples", [(1, hour(60), 1.0)])) == [
        (1, hour(0), hour(60))
    ]
    assert deliver(job, table("samples", [(1, hour(12), 1.0)])) == []


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (series.DailySeries, "stream_daily_series"),
        (rain.RainEvents, "stream_rain_events"),
        (uploads.UploadIngest, "stream_upload_ingest"),
    ],
)
def test_batch_written_before_crash_is_applied_exactly_once(
    spark, awkward_dir, awkward_telemetry, tmp_path, deliver, kind, statement
):
    class CrashingJob(kind):
        def store(self, batch, label):
            super().store(batch, label)
            raise InterruptedError

    first_df, second_df = read_table(spark, awkward_dir, kind.source).randomSplit(
        [1.0, 1.0], seed=1
    )
    with pytest.raises(StreamingQueryException):
        deliver(CrashingJob(spark, str(tmp_path), awkward_telemetry), first_df)
    restarted_job = kind(spark, str(tmp_path), awkward_telemetry)
    deliver(restarted_job, second_df)
    assert_same_table(
        restarted_job.result(), run_reference_query(statement, awkward_dir)
    )


def test_redelivered_input_is_deduplicated(
    spark, awkward_dir, awkward_telemetry, tmp_path, deliver
):
    job = series.DistinctSamples(spark, str(tmp_path))
    for _ in range(2):
        deliver(job, awkward_telemetry.samples)
    assert_same_table(
        job.result(), run_reference_query("stream_dedup_samples", awkward_dir)
    )


def test_deduplicates_against_target_table_without_state_store(spark, tmp_path):
    job = series.DistinctSamples(spark, str(tmp_path))
    inbox = f"{tmp_path}/inbox"
    first = [(1, hour(24 * day), 1.0) for day in range(-60, 60)] + [
        (1, None, 2.0),
        (None, hour(0), None),
    ]
    later = [(1, hour(0), 0.0), (1, hour(0), -0.0), (1, hour(0), float("nan"))]
    for rows in (
        first,
        [first[60], first[-1], *later, *later],
        [first[0], first[-2], *later],
    ):
        spark.createDataFrame(
            rows, "point_id long, ts timestamp_ntz, value double"
        ).write.parquet(inbox, "append")
        job.start(read_feed(spark, inbox, job.source)).awaitTermination()
    assert sorted(repr(tuple(row)) for row in job.result().collect()) == sorted(
        map(repr, first + later)
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_ingest_report_matches_stored_and_quarantined_counts(
    spark, awkward_dir, awkward_telemetry, tmp_path
):
    job = uploads.UploadIngest(spark, str(tmp_path), awkward_telemetry)
    report = job.replay(read_table(spark, awkward_dir, "upload_lines")).collect()
    assert job.readings.read().filter("point_id IS NOT NULL").count() == sum(
        row.stored for row in report
    )
    assert job.quarantine.read().count() == sum(
        row.bad_lines + row.unmatched + row.ambiguous for row in report
    )


def test_running_job_processes_new_files(spark, table, tmp_path):
    job = series.PointStatus(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(read_feed(spark, str(inbox), "samples"), every="100 milliseconds")
    try:
        for row in ((1, hour(5), 2.0), (1, hour(1), 9.0)):
            table("samples", [row]).coalesce(1).write.parquet(str(inbox), mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert list(map(tuple, job.result().collect())) == [
        (1, hour(1), hour(5), 2, hour(5), 2.0)
    ]


def test_replay_of_empty_input_returns_no_rows(spark, awkward_telemetry, tmp_path):
    assert (
        alerts.PointOutages(spark, str(tmp_path))
        .replay(awkward_telemetry.samples.limit(0))
        .collect()
        == []
    )
