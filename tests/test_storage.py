"""Tests for stored tables, CSV files and the batch jobs that write them."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from hypothesis import strategies as st

from gaugespark import ConcurrentWriteError, Step, read_series, read_table
from gaugespark.jobs import archive, corrections
from gaugespark.jobs.tiers import SummaryTiers
from gaugespark.operators import catalog
from gaugespark.sources.folders import Folder
from gaugespark.sources.stored import KeyedTable, StoredTable
from gaugespark.sources.write_log import Commit, CommitLog
from tests import awkward
from tests.comparison import assert_same_table

# A duplicate of an existing row, a late-arriving row, and a row in a new month.
LATE_SAMPLES = [
    (26, dt.datetime(2023, 7, 1), 0.1),
    (1, dt.datetime(2023, 7, 9), 2.5),
    (1, dt.datetime(2025, 3, 1), 4.0),
]


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_labelled_writes_are_idempotent_and_atomic(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.append(spark.range(2), "first")
    stored.append(spark.range(5), "second")
    # Simulate a crash just before commit, which leaves orphaned data files and a draft log entry.
    (tmp_path / ".log/00000002").rename(tmp_path / ".log/draft-lost")
    reopened = StoredTable(spark, str(tmp_path))
    assert reopened.read().count() == 2
    for label in ("first", "second", "second"):
        reopened.append(spark.range(3), label)
    assert reopened.read().count() == 5


def test_write_with_stale_version_is_rejected(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    first_version = stored.append(spark.range(2), if_version=0)
    stored.append(spark.range(3), if_version=first_version)
    with pytest.raises(ConcurrentWriteError):
        stored.append(spark.range(7), if_version=first_version)
    stored.compact()
    assert (
        stored.version(),
        stored.read().count(),
        stored.read(version=first_version).count(),
    ) == (3, 5, 2)


@pytest.mark.parametrize(
    ("label", "if_version", "text"),
    [(None, None, "slow"), ("load", None, "fast"), (None, 0, None)],
)
def test_conflicting_commit_is_retried_skipped_or_rejected(
    spark, tmp_path, label, if_version, text
):
    fast_writer = KeyedTable(spark, str(tmp_path), ["key"])

    class ConflictingTable(KeyedTable):
        def _store(self, *args):
            super()._store(*args)
            fast_writer.upsert(spark.sql("SELECT 1 AS key, 'fast' AS text"), "load")

    slow_writer = ConflictingTable(spark, str(tmp_path), ["key"])
    df = spark.sql("SELECT 1 AS key, 'slow' AS text")
    if text is None:
        with pytest.raises(ConcurrentWriteError):
            slow_writer.upsert(df, label, if_version)
    else:
        slow_writer.upsert(df, label, if_version)
    assert list(map(tuple, fast_writer.read().collect())) == [(1, text or "fast")]


def test_exactly_one_concurrent_commit_succeeds_per_version(spark, tmp_path):
    log = CommitLog(Folder(spark, str(tmp_path)))
    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 9):
            futures = [
                pool.submit(log.commit, Commit.of_rows(version, None)) for _ in range(8)
            ]
            outcomes = [type(future.exception()) for future in futures]
            assert (
                outcomes.count(type(None)),
                outcomes.count(ConcurrentWriteError),
            ) == (1, 7)
    assert [commit.number for commit in log.history().live()] == list(range(1, 9))


def test_legacy_table_without_commit_log_supports_read_and_append(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/00000001.rows.first")
    stored = StoredTable(spark, str(tmp_path))
    for label in ("first", "second"):
        stored.append(spark.range(3), label)
    assert (stored.version(), stored.read().count()) == (2, 5)


def test_upserts_deletes_and_compaction(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), ["key"])
    stored.upsert(
        spark.createDataFrame(
            [("a", 1), ("b", 1), ("c", 2), ("c", 2), ("d", 3)], "text string, key int"
        ),
        "all",
    )
    initial_df = stored.read()
    stored.upsert(spark.createDataFrame([(1, "e"), (4, "f")], "key int, text string"))
    stored.upsert(
        spark.createDataFrame(
            [(3, None, True), (4, None, False)],
            "key int, text string, _removed boolean",
        )
    )
    expected = spark.createDataFrame(
        [("e", 1), ("c", 2), ("c", 2), (None, 4)], "text string, key int"
    )
    assert_same_table(stored.read(), expected)
    assert initial_df.count() == 5

    assert len(stored.compact()) == 3
    assert all(
        ".snapshot." in path for path in stored.read().inputFiles()
    ) and stored.has("all")
    assert_same_table(stored.read(), expected)


def test_compaction_limits_directory_count_and_preserves_deletes(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for write_id in range(10):
        key, removed = write_id % 4, write_id % 5 == 4
        stored.upsert(
            spark.sql(
                f"SELECT {key} AS key, {write_id} AS write, {removed} AS _removed"
            )
        )
        stored.compact_newest(3)
        expected[key] = None if removed else write_id
        assert (
            len({path.rpartition("/")[0] for path in stored.read().inputFiles()}) <= 2
        )
        assert dict(stored.read().collect()) == {
            key: value for key, value in expected.items() if value is not None
        }


def test_month_filter_prunes_other_partitions(
    spark, table, awkward_telemetry, tmp_path
):
    corrections.samples_table(spark, str(tmp_path)).upsert(awkward_telemetry.samples)
    corrections.samples_table(spark, str(tmp_path)).upsert(
        table("samples", LATE_SAMPLES)
    )
    july_df = corrections.samples_table(spark, str(tmp_path)).read(
        dt.date(2023, 7, 1).__eq__
    )
    assert {path.split("/")[-2] for path in july_df.inputFiles()} == {
        "columns",
        "month_start=2023-07-01",
    }
    assert july_df.filter("point_id = 26").count() == 1
    assert (
        corrections.samples_table(spark, str(tmp_path))
        .read(lambda month: False)
        .collect()
        == []
    )


edge_case_text_strategy = st.none() | st.text(
    st.sampled_from("a0 ,\"\\\r\n\t#é \0\ufeff'"), max_size=4
)


def test_archive_resumes_without_rewriting_completed_months(
    spark, awkward_telemetry, tmp_path
):
    samples = awkward_telemetry.samples
    path = str(tmp_path)
    assert archive.archive_samples(samples, path, max_months=2) == [
        dt.date(1899, 12, 1),
        dt.date(2022, 11, 1),
    ]
    initial_mtimes = get_parquet_mtimes(tmp_path)
    # Simulate the staging files left by a run that crashed mid-write.
    samples.write.parquet(f"{path}/_staging-lost/months/month_start=2023-07-01")
    archive.archive_samples(samples, path)
    assert archive.archive_samples(samples, path) == []
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_table(archive.read_archive(spark, path).drop("month_start"), samples)
    with pytest.raises(
        archive.ReconciliationError, match="the source lacks 60 rows of 2023-07"
    ):
        archive.archive_samples(samples.filter("point_id != 26"), path)


def test_archive_appends_late_rows_as_new_files(
    spark, table, awkward_telemetry, tmp_path
):
    archive.archive_samples(awkward_telemetry.samples, str(tmp_path))
    mtimes = get_parquet_mtimes(tmp_path)
    combined_df = awkward_telemetry.samples.union(table("samples", LATE_SAMPLES))
    assert archive.archive_samples(combined_df, str(tmp_path)) == [
        dt.date(2023, 7, 1),
        dt.date(2025, 3, 1),
    ]
    assert archive.archive_samples(combined_df, str(tmp_path)) == []
    assert mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_table(
        archive.read_archive(spark, str(tmp_path)).drop("month_start"), combined_df
    )


def test_merge_and_refresh_are_idempotent(
    spark, awkward_dir, awkward_telemetry, tmp_path
):
    series = catalog.resolve_series(awkward_telemetry)
    lines = read_table(spark, awkward_dir, "upload_lines")
    samples = corrections.samples_table(spark, f"{tmp_path}/samples")
    daily = corrections.daily_table(spark, f"{tmp_path}/daily")
    quarantine = corrections.lines_table(spark, f"{tmp_path}/quarantine")
    samples.upsert(awkward_telemetry.samples)
    snapshots = []
    for _ in range(2):
        corrections.build_daily_table(samples.read(), series, daily)
        upserted_df = corrections.merge_uploads(lines, series, samples, quarantine)
        corrections.refresh_daily_table(samples, upserted_df, series, daily)
        snapshots.append(
            [stored.read().toArrow() for stored in (samples, daily, quarantine)]
        )
    for first, second in zip(*snapshots):
        assert_same_table(second, first)

    reasons = {row.line_text: row.status for row in quarantine.read().collect()}
    assert (
        reasons["X9,flow,2023-07-04,1"] == "ambiguous"
        and reasons["80001,Rainfall,2023-07-04,1"] == "unmatched"
    )
    assert (
        reasons["70105,flow,2023-02-30,1"] == "bad_time"
        and awkward.CSV_LINES[0] not in reasons
    )
    rewritten_df = spark.read.parquet(str(max((tmp_path / "daily").iterdir())))
    assert rewritten_df.count() == daily.read().filter("refreshed").count() < 10


def test_tier_reads_match_raw_sample_reads(spark, awkward_telemetry, tmp_path):
    tiers = SummaryTiers(spark, str(tmp_path))
    series = catalog.resolve_series(awkward_telemetry)
    tiers.build(awkward_telemetry.samples)
    for code, periods in (("H", 5), ("W", 1), ("Q", 1)):
        expected = read_series(
            awkward_telemetry,
            resample_code=code,
            n_periods=periods,
            val_round=7,
            rules={"flow": "max"},
        )
        assert_same_table(
            tiers.read_series(series, Step(code, periods), 7, {"flow": "max"}), expected
        )
    with pytest.raises(ValueError, match="raw samples"):
        tiers.read_series(series, Step("T", 90))


@pytest.mark.parametrize("knows_changes", [False, True])
def test_tiers_reflect_new_late_and_deleted_samples(
    spark, table, awkward_telemetry, tmp_path, knows_changes
):
    tiers = SummaryTiers(spark, str(tmp_path), ["day", "month"])
    samples = awkward_telemetry.samples
    tiers.build(samples)
    late_df = table("samples", LATE_SAMPLES)
    deleted_df = samples.filter("point_id = 12")
    current = replace(
        awkward_telemetry, samples=samples.filter("point_id != 12").union(late_df)
    )
    if knows_changes:
        tiers.refresh(current.samples, late_df.union(deleted_df))
    else:
        tiers.build(current.samples)
    for code in ("W", "Q"):
        actual = tiers.read_series(catalog.resolve_series(current), Step(code))
        assert_same_table(actual, read_series(current, resample_code=code))
    assert spark.read.parquet(f"{tmp_path}/day/00000002-*").count() == 5
