"""Tests for the sample store: partition pruning on read and extent maintenance on write."""

import datetime as dt
import random
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gaugespark import (
    BucketLayout,
    Network,
    SampleStore,
    read_series,
    series_catalog,
    serve_reads,
)
from gaugespark.functions.summaries import record_periods
from gaugespark.jobs import corrections
from gaugespark.operators import catalog
from tests import awkward
from tests.comparison import assert_same_table, get_physical_plan

LAYOUT = BucketLayout(shards=2)
FLOW_BUCKETS = ("bucket=0", "bucket=1")


@pytest.fixture(scope="module")
def filled_folder(spark, table, awkward_telemetry, tmp_path_factory):
    """Return a store directory loaded with all edge-case samples in two upserts."""
    store_dir = tmp_path_factory.mktemp("store")
    samples = awkward_telemetry.samples
    store = SampleStore(spark, str(store_dir), awkward_telemetry, LAYOUT)
    store.upsert(samples.filter("day(ts) != 2"))
    store.upsert(samples.filter("day(ts) <= 2"))
    return store_dir


@pytest.fixture
def store(spark, awkward_telemetry, filled_folder, tmp_path):
    shutil.copytree(filled_folder, tmp_path, dirs_exist_ok=True)
    return SampleStore(spark, str(tmp_path), awkward_telemetry, LAYOUT)


def corrupt_sample_files(store_dir, exclude=lambda path: False):
    """Overwrite sample files not matching `exclude` with invalid bytes so that reading them fails."""
    target_paths = [
        path for path in store_dir.glob("*/rows/*/*/*.parquet") if not exclude(path)
    ]
    for path in target_paths:
        path.write_bytes(b"?" * path.stat().st_size)
    assert target_paths


@pytest.mark.parametrize(
    "limits",
    [{}, awkward.TINY_LIMITS],
    ids=["few points", "too many to list or broadcast"],
)
def test_mtype_filter_prunes_other_buckets(
    store, awkward_telemetry, table, tmp_path, configure, limits
):
    configure(limits)
    corrupt_sample_files(tmp_path, lambda path: path.parent.name in FLOW_BUCKETS)
    stored = store.telemetry()
    requests = table(
        "read_requests",
        [(1, ["flow"], None, "2023-07-01", None, "H", 5, None, None, None)],
    )
    for operator in (
        lambda telemetry: read_series(
            telemetry, "FLOW", resample_code="T", n_periods=15
        ),
        lambda telemetry: serve_reads(telemetry, requests).rows,
        lambda telemetry: catalog.get_samples_for_mtype(telemetry, "flow"),
    ):
        assert_same_table(operator(stored), operator(awkward_telemetry))
    assert {
        path.split("/")[-2] for path in read_series(stored, "flow").inputFiles()
    } == set(FLOW_BUCKETS)
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        read_series(stored, "rainfall").collect()


def test_site_and_date_filters_prune_to_one_month_and_bucket(
    store, awkward_telemetry, tmp_path
):
    (bucket,) = (
        store.telemetry().source.extents.filter("point_id = 1").select("bucket").first()
    )
    corrupt_sample_files(
        tmp_path,
        lambda path: path.parts[-3:-1]
        == ("month_start=2023-07-01", f"bucket={bucket}"),
    )
    args = ("flow", "70105", "2023-07-01", "2023-07-31", "H")
    assert_same_table(
        read_series(store.telemetry(), *args), read_series(awkward_telemetry, *args)
    )


@pytest.fixture
def two_records(spark, awkward_telemetry, table, tmp_path):
    """Return a store with two points in one bucket: site 70105 (March and April) and site X8 (all year)."""
    point_months = [(1, 3), (1, 4), *((13, month) for month in range(1, 13))]
    rows = [
        (point, dt.datetime(2023, month, day), 1.0)
        for point, month in point_months
        for day in (1, 9)
    ]
    store = SampleStore(
        spark, str(tmp_path), awkward_telemetry, BucketLayout(mtypes=[], mixed_groups=1)
    )
    store.upsert(table("samples", rows))
    return store


def test_read_prunes_months_outside_record_period(two_records, tmp_path):
    corrupt_sample_files(
        tmp_path, lambda path: path.parts[-3][-5:] in ("03-01", "04-01")
    )
    assert read_series(two_records.telemetry(), sites="70105").count() == 4
    corrupt_sample_files(tmp_path)
    assert (
        read_series(
            two_records.telemetry(), sites="70105", from_date="2023-04-10"
        ).collect()
        == []
    )


def test_batch_read_scans_only_requested_months_per_point(two_records, table, tmp_path):
    corrupt_sample_files(
        tmp_path,
        lambda path: path.parts[-3][-5:] in ("03-01", "04-01", "10-01", "11-01"),
    )
    reads = [
        (1, None, ["70105"], None, None),
        (2, None, ["X8"], "2023-10-05", "2023-11-01"),
    ]
    df = serve_reads(
        two_records.telemetry(),
        table("read_requests", [(*read, *[None] * 5) for read in reads]),
    ).rows
    days = sorted((row.request_id, f"{row.ts:%m-%d}") for row in df.collect())
    assert days == [
        (1, "03-01"),
        (1, "03-09"),
        (1, "04-01"),
        (1, "04-09"),
        (2, "10-09"),
        (2, "11-01"),
    ]


def test_date_filtered_batch_read_matches_plain_parquet(
    store, awkward_telemetry, dated_requests
):
    actual, expected = (
        serve_reads(source, dated_requests).rows
        for source in (store.telemetry(), awkward_telemetry)
    )
    assert_same_table(actual, expected)


def test_series_catalog_does_not_scan_samples(store, awkward_telemetry, tmp_path):
    corrupt_sample_files(tmp_path)
    for filters in ((), ("flow", ["70105", "X9"])):
        catalog_df = series_catalog(store.telemetry(), *filters)
        assert "/rows" not in get_physical_plan(catalog_df)
        assert_same_table(catalog_df, series_catalog(awkward_telemetry, *filters))


def test_upsert_outside_existing_extents_does_not_scan_samples(store, table, tmp_path):
    corrupt_sample_files(tmp_path)
    early = dt.datetime(1990, 1, 1)
    late = dt.datetime(2030, 1, 1)
    store.upsert(
        table(
            "samples",
            [(26, early, 1.0), (26, late, None), (26, late, None), (777, late, 1.0)],
        )
    )
    periods = store.telemetry().periods.filter("point_id IN (26, 777)")
    assert sorted(map(tuple, periods.collect())) == [
        (26, early, late, 63),
        (777, late, late, 1),
    ]


def test_extents_match_full_scan_after_late_rows_deletes_and_compaction(
    spark, awkward_telemetry, tmp_path
):
    store, rng, expected_state = (
        SampleStore(spark, str(tmp_path), awkward_telemetry, LAYOUT),
        random.Random(4),
        {},
    )
    keys = [
        (point, dt.datetime(2023, month, 1, 2, 30))
        for point in (1, 2, 3, 6, 12, 99)
        for month in (1, 2, 3)
    ]
    for step in range(5):
        changes = {
            key: [rng.random()] * rng.choice((0, 0, 1, 3))
            for key in rng.sample(keys, 9)
        }
        changes |= {key: [] for key in keys if step == 2 and key[0] == 1}
        rows = [
            (*key, value, not values)
            for key, values in changes.items()
            for value in values or [None]
        ]
        store.upsert(
            spark.createDataFrame(
                rows, "point_id long, ts timestamp_ntz, value double, _removed boolean"
            )
        )
        store.compact_newest(3)
        expected_state |= changes
        stored = store.telemetry()
        expected = sorted(
            (*key, value) for key, values in expected_state.items() for value in values
        )
        assert sorted(map(tuple, stored.samples.collect())) == expected
        assert_same_table(stored.periods, record_periods(stored.samples))
    store.compact()
    assert_same_table(store.read(), stored.samples)
    assert_same_table(store.telemetry().periods, stored.periods)


def test_deleting_all_rows_of_point_clears_period_but_preserves_previous_version(
    store, awkward_telemetry
):
    previous_version = store.version()
    store.remove(awkward_telemetry.samples.filter("point_id = 13"))
    assert series_catalog(store.telemetry(), sites="X8").first().to_ts is None
    assert series_catalog(
        store.telemetry(previous_version), sites="X8"
    ).first().to_ts == dt.datetime(2024, 2, 29)


def test_failed_extents_write_leaves_store_unchanged(
    store, awkward_telemetry, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(SampleStore, "_store_extents", raise_interrupted)
    with pytest.raises(InterruptedError):
        store.upsert(table("samples", [(1, dt.datetime(2030, 1, 1), 1.0)]))
    assert_same_table(store.read(), awkward_telemetry.samples)
    assert_same_table(
        store.telemetry().periods, record_periods(awkward_telemetry.samples)
    )


def test_point_is_readable_after_mtype_and_layout_change(
    spark, store, awkward_telemetry, table, tmp_path
):
    objects = awkward_telemetry.objects.replace({"Wind Speed": "Flow"}, subset="name")
    reopened = SampleStore(
        spark,
        str(tmp_path),
        Network(awkward_telemetry.sites, objects, awkward_telemetry.points),
    )
    reopened.upsert(table("samples", [(12, dt.datetime(2023, 7, 1), 8.0)]))

    def read_values():
        return sorted(
            row.value
            for row in read_series(reopened.telemetry(), "flow")
            .filter("point_id = 12")
            .collect()
        )

    assert read_values() == [3.001, 8.0]
    reopened.compact()
    corrupt_sample_files(
        tmp_path,
        lambda path: ".snapshot." in str(path) and path.parent.name == "bucket=0",
    )
    assert read_values() == [3.001, 8.0]


def test_purge_keeps_valid_reading_sharing_timestamp_with_fault_code(
    spark, awkward_telemetry, table, tmp_path
):
    store = SampleStore(spark, str(tmp_path), awkward_telemetry)
    rows = [
        (1, dt.datetime(2023, 1, day), value)
        for day, value in ((1, -9999.0), (2, -9999.0), (2, 4.0), (3, None))
    ]
    store.upsert(table("samples", rows))
    corrections.purge_fault_codes(store)
    assert (
        sorted(map(tuple, store.read(dt.date(2023, 1, 1).__eq__).collect())) == rows[2:]
    )
    assert store.read(lambda month: False).isEmpty()
    assert tuple(store.telemetry().periods.first()) == (
        1,
        dt.datetime(2023, 1, 2),
        dt.datetime(2023, 1, 3),
        2,
    )


def test_empty_store_returns_no_rows(spark, awkward_telemetry, table, tmp_path):
    store = SampleStore(spark, str(tmp_path), awkward_telemetry)
    for _ in range(2):
        store.upsert(table("samples", []))
    assert read_series(store.telemetry(), "flow", from_date="2023-01-01").isEmpty()
    assert series_catalog(store.telemetry()).filter("from_ts IS NOT NULL").isEmpty()
