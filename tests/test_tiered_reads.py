"""Compare catalogs and reads served from summary tiers with those computed from raw samples."""

import datetime as dt
import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from gaugespark import (
    SampleStore,
    SummaryTiers,
    read_series,
    series_catalog,
    serve_reads,
)
from gaugespark.functions.clock import DAILY, HOURLY, MONTHLY, TIME_RESOLUTION, Period
from gaugespark.sources.tiered import split_into_bucket_ranges
from tests.comparison import assert_same_table

at = dt.datetime.fromisoformat

STEPS = [HOURLY, DAILY, MONTHLY]
AGGREGATION_RULES = {"rainfall": "sum", "water level": "max", "battery voltage": "min"}


@pytest.fixture(scope="module")
def tiers(spark, awkward_telemetry, tmp_path_factory):
    summary_tiers = SummaryTiers(spark, str(tmp_path_factory.mktemp("tiers")))
    summary_tiers.build(awkward_telemetry.samples)
    return summary_tiers


@pytest.fixture(scope="module")
def without_samples(tiers, awkward_telemetry, table):
    return tiers.telemetry(awkward_telemetry.with_samples(table("samples", [])))


def read(telemetry, *args):
    return read_series(telemetry, *args, val_round=9, rules=AGGREGATION_RULES)


def test_period_is_split_into_coarsest_buckets_that_fit():
    ranges = list(
        split_into_bucket_ranges(at("2023-01-30 22:00"), at("2023-04-02 03:00"), STEPS)
    )
    assert [step for step, _ in ranges] == [HOURLY, DAILY, MONTHLY, DAILY, HOURLY]
    assert ranges[2][1] == Period(at("2023-02-01"), at("2023-04-01") - TIME_RESOLUTION)
    assert list(split_into_bucket_ranges(None, None, STEPS)) == [(MONTHLY, Period())]


def test_ranges_are_contiguous_and_bucket_aligned():
    rng = random.Random(4)
    for _ in range(2_000):
        start = at("1899-06-01") + dt.timedelta(hours=rng.randrange(60_000))
        stop = start + dt.timedelta(
            hours=rng.randint(1, rng.choice([30, 1_000, 20_000]))
        )
        ranges = list(split_into_bucket_ranges(start, stop, STEPS))
        assert (ranges[0][1].start, ranges[-1][1].end + TIME_RESOLUTION) == (
            start,
            stop,
        )
        assert all(
            earlier.end + TIME_RESOLUTION == later.start
            for (_, earlier), (_, later) in pairwise(ranges)
        )
        assert all(
            step.floor(ts) == ts
            for step, period in ranges
            for ts in (period.start, period.end + TIME_RESOLUTION)
        )


@pytest.mark.parametrize(
    "arguments",
    [
        (None, None, None, None, "A"),
        (None, None, "2023-06-30", "2024-01-01", "Q"),
        (None, None, "2023-07-01", None, "W"),
        (None, None, None, "2023-07-02", "H", 5),
        ("flow", ["70105"], "2023-07-02", "2023-07-02", "D"),
    ],
    ids=str,
)
def test_date_aligned_reads_do_not_require_raw_samples(
    without_samples, awkward_telemetry, arguments
):
    expected = read(awkward_telemetry, *arguments).toArrow()
    assert expected.num_rows
    assert_same_table(read(without_samples, *arguments), expected)


@pytest.mark.parametrize(
    "arguments",
    [
        ("2023-06-29 22:10", "2023-09-24 05:00", "M"),
        ("2023-07-02 00:00:00.000001", "2024-01-01 00:30", "D"),
        ("2023-09-23 20:05", "2023-09-23 20:50", "H"),
        ("2023-09-25", "2023-07-01", "D"),
        ("2023-07-01", "2023-09-24", "T", 90),
    ],
    ids=str,
)
def test_reads_fall_back_to_raw_samples_where_no_tier_applies(
    tiers, awkward_telemetry, arguments
):
    sources = (tiers.telemetry(awkward_telemetry), awkward_telemetry)
    assert_same_table(*(read(source, None, None, *arguments) for source in sources))


def test_read_prunes_month_partitions_in_each_tier(without_samples):
    summaries = without_samples.source.summarise(
        MONTHLY, period=Period.between("2023-06-30", "2023-09-24")
    )
    scanned = {
        (file.split("/")[-4], file.split("/")[-2][-10:-3])
        for file in summaries.inputFiles()
        if "=" in file
    }
    monthly_partitions = {("month", "2023-07"), ("month", "2023-08")}
    assert scanned == {
        ("day", "2023-06"),
        *monthly_partitions,
        ("day", "2023-09"),
        ("hour", "2023-09"),
    }


def test_catalog_does_not_require_raw_samples(without_samples, awkward_telemetry):
    assert_same_table(
        series_catalog(without_samples), series_catalog(awkward_telemetry)
    )


def test_batch_requires_raw_samples_only_for_unaligned_steps(
    tiers, without_samples, awkward_telemetry, dated_requests
):
    expected = serve_reads(awkward_telemetry, dated_requests).rows.cache()
    assert_same_table(
        serve_reads(tiers.telemetry(awkward_telemetry), dated_requests).rows, expected
    )
    coarse_df = dated_requests.filter("resample_code != 'T'")
    assert_same_table(
        serve_reads(without_samples, coarse_df).rows,
        expected.join(coarse_df, "request_id", "left_semi"),
    )
    assert serve_reads(
        without_samples, coarse_df.filter("request_id < 0")
    ).rows.isEmpty()


def test_tiers_sync_with_store_across_changes_interruptions_and_compaction(
    spark, table, awkward_telemetry, tmp_path, monkeypatch
):
    store = SampleStore(spark, f"{tmp_path}/store", awkward_telemetry)
    tiers = SummaryTiers(spark, f"{tmp_path}/tiers", ["day", "month"])

    def assert_tiers_match(samples):
        sources = (tiers.telemetry(store), awkward_telemetry.with_samples(samples))
        assert_same_table(
            *(
                read(source, None, None, "2023-05-25", "2023-07-09", "M")
                for source in sources
            )
        )

    store.upsert(awkward_telemetry.samples)
    with pytest.raises(FileNotFoundError):
        tiers.telemetry(store)
    assert tiers.catch_up(store) == tiers.catch_up(store) == 1
    assert store.changes(1).isEmpty()

    late_df = table(
        "samples",
        [
            (2, at("2023-06-10"), 7.5),
            (13, at("2023-07-09"), 1.0),
            (13, at("2023-07-03"), 2.0),
        ],
    )
    store.upsert(late_df)
    store.remove(awkward_telemetry.samples.filter("point_id = 12"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "gaugespark.jobs.tiers.tier_of_finer", Mock(side_effect=InterruptedError)
        )
        tiers.catch_up(store)
    assert_tiers_match(awkward_telemetry.samples)

    # Deliberately corrupt an unchanged month partition to verify that it is not read.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("store/*/rows/*=2023-09-01/*/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"not parquet")
    assert backups and tiers.catch_up(store) == 3
    current_df = awkward_telemetry.samples.filter("point_id != 12").union(late_df)
    assert_tiers_match(current_df)
    for file, content in backups.items():
        file.write_bytes(content)

    store.remove(current_df.filter("point_id = 2"))
    store.compact()
    assert store.changes(3) is None and tiers.catch_up(store) == 5
    assert_tiers_match(current_df.filter("point_id != 2"))
    with pytest.raises(ValueError, match="another store"):
        tiers.catch_up(SampleStore(spark, f"{tmp_path}/other", awkward_telemetry))
