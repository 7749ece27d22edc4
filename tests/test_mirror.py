"""Keeping a sample store equal to files, to another store, or to a database."""

import datetime as dt
from dataclasses import replace

import pytest

from gaugespark import (
    ConcurrentWriteError,
    SampleStore,
    Telemetry,
    mirror_samples,
    settings,
)
from gaugespark.jobs import mirror
from gaugespark.sources import checksums
from tests.comparison import assert_same_table


def at(month, day, hour=0, *time_parts):
    return dt.datetime(2023, month, day, hour, *time_parts)


# 02:30 on 24 September falls in a daylight saving gap in the session time zone.
UNCHANGED_SAMPLES = [
    (point_id, at(9, day, hour, 30), hour / 8)
    for point_id in (1, 6)
    for day in range(20, 28)
    for hour in range(24)
]
UNCHANGED_SAMPLES += [
    (2, at(9, 1, 23, 59, 59, 999_999), value)
    for value in (None, 3.4e38, -3.4e38, 5e-10, -999_999_999.999)
]

# Maps (point_id, ts) to (values before, values after). Each type of change is isolated in its own point-day.
EDITS = {
    (1, at(1, 5)): ([], [1.0]),
    (1, at(2, 5)): ([1.0], []),
    (1, at(3, 5)): ([1.0], [1.000000001]),
    (1, at(4, 5)): ([None], [0.0]),
    (1, at(5, 5)): ([2.0], [2.0] * 3),
    (1, at(6, 30, 23, 59, 59, 999_999)): ([1.0, 1.0], [2.0, 2.0]),
    (6, at(1, 5, 1)): ([1.0], [2.0]),
    (6, at(1, 5, 2)): ([2.0], [1.0]),
    (6, at(2, 5, 1, 0, 0)): ([0.0], []),
    (6, at(2, 5, 1, 0, 1)): ([], [0.0]),
    (6, at(3, 5, 1)): ([0.0], [1.0]),
    (6, at(3, 5, 2)): ([3.0], [1.0]),
    (6, at(3, 5, 3)): ([0.0], [1.0]),
    (13, at(9, 24, 2, 30)): ([7.0], []),
    (777, at(9, 24, 2, 30)): ([], [None]),
}
BEFORE, AFTER = (
    UNCHANGED_SAMPLES
    + [(*key, value) for key, versions in EDITS.items() for value in versions[i]]
    for i in (0, 1)
)
CHANGED_DAYS = sorted({(point_id, ts.date()) for point_id, ts in EDITS})


@pytest.fixture(scope="module")
def files(awkward_telemetry, table):
    dimensions = (
        awkward_telemetry.sites,
        awkward_telemetry.objects,
        awkward_telemetry.points,
    )
    return lambda rows: Telemetry(*dimensions, table("samples", rows))


@pytest.fixture
def store(spark, files, tmp_path):
    sample_store = SampleStore(spark, f"{tmp_path}/mirror", files([]))
    assert mirror_samples(files(BEFORE), sample_store).version == 1
    return sample_store


def test_mirror_ignores_readings_outside_date_range_or_with_null_keys(
    files, table, store
):
    start, end = at(1, 5, 2), at(3, 5)
    mirror_samples(
        files([*AFTER, (None, at(2, 1), 1.0), (1, None, 1.0)]), store, start, end
    )
    expected = [row for row in AFTER if start <= row[1] <= end] + [
        row for row in BEFORE if not start <= row[1] <= end
    ]
    assert_same_table(store.read(), table("samples", expected))


def test_mirror_aborts_without_changes_on_concurrent_write(
    files, table, store, monkeypatch
):
    concurrent_rows = [(1, at(12, 1), 9.0)]

    def compare_with_concurrent_write(
        old, new, original_compare=mirror.compare_samples
    ):
        store.upsert(table("samples", concurrent_rows))
        return original_compare(old, new)

    monkeypatch.setattr(mirror, "compare_samples", compare_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        mirror_samples(files(AFTER), store)
    assert_same_table(store.read(), table("samples", BEFORE + concurrent_rows))
