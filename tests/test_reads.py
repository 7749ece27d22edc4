import datetime as dt
from dataclasses import replace

import pytest

from gaugespark import Telemetry, read_series, read_table, serve_reads, serve_wide_reads
from gaugespark.functions.summaries import record_periods
from gaugespark.operators import catalog
from gaugespark.operators.read_requests import validate_read_requests, plan_series_reads
from gaugespark.reporting import REPORT_DIR_KEY, write_report
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.demand import SliceDemand, materialize_with_period
from gaugespark.sources.folders import get_checkpoint_root
from gaugespark.sources.samples import SampleSource
from tests import awkward
from tests.comparison import assert_same_table, get_physical_plan

at = dt.datetime.fromisoformat


@pytest.fixture(scope="module")
def network(table):
    sites = [(1, "River", "70105"), (2, "M35/0002 bore", "80001")]
    objects = [
        (1, 1, None, "Flow", None, 1),
        (2, 2, None, "Rainfall", None, 1),
        (3, 1, None, "Rainfall Depth", None, 2),
        (4, 1, None, "Flow", "X.9", 3),
    ]
    points = [
        (1, 1, None),
        (2, 2, None),
        (3, 3, None),
        (4, 4, "main"),
        (5, 4, "backup"),
    ]
    samples = [
        (1, at("2018-01-01 00:00:00"), 1.0),
        (1, at("2018-01-01 00:14:59"), 2.0),
        (1, at("2018-01-01 00:15:00"), 4.0),
        (1, at("2018-01-02 00:00:00"), 10.0),
        (1, at("2018-01-02 12:00:00"), 20.0),
        *(
            (point, at(f"2018-01-01 0{hour}:00"), hour - 0.5)
            for point in (2, 3)
            for hour in (1, 2)
        ),
        (2, at("2018-01-03"), None),
        (4, at("2018-01-01 06:00"), 1.0),
        (5, at("2018-01-01 07:00"), 3.0),
        (99, at("2018-01-01"), 7.0),
    ]
    return Telemetry(
        table("sites", sites),
        table("objects", objects),
        table("points", points),
        table("samples", samples),
    )


@pytest.mark.parametrize(
    ("mtype", "site", "options", "values"),
    [
        ("flow", "70105", {}, [2.333, 15.0]),
        ("flow", "70105", {"val_round": 0}, [2.0, 15.0]),
        (
            "Flow",
            "70105",
            {"resample_code": "T", "n_periods": 15},
            [1.5, 4.0, 10.0, 20.0],
        ),
        ("flow", "70105", {"to_date": "2018-01-02"}, [2.333, 10.0]),
        ("flow", "70105", {"from_date": dt.date(2018, 1, 2)}, [15.0]),
        ("flow", "70105", {"to_date": "2018-01-01"}, []),
        ("flow", "70105", {"from_date": at("2018-01-02 12:00")}, []),
        ("flow", "X.9", {}, [1.0, 3.0]),
        ("rainfall", None, {}, [2.0, 2.0, None, None]),
        ("rainfall", "80001", {"min_count": 1}, [2.0, None]),
        ("rainfall", "80001", {"min_count": 2}, []),
        ("rainfall depth", None, {}, [1.0]),
        ("rainfall depth", None, {"rules": {"Rainfall Depth": "max"}}, [1.5]),
        ("snow", None, {}, []),
    ],
)
def test_read_series_returns_expected_values(network, mtype, site, options, values):
    df = read_series(network, mtype, site, **options)
    assert df.columns == ["ext_site_id", "mtype", "point_id", "ts", "value"]
    assert [
        row.value
        for row in sorted(df.collect(), key=lambda row: (row.ts, row.point_id))
    ] == values


@pytest.mark.parametrize(
    "options",
    [
        {"val_round": 10},
        {"from_date": "today"},
        {"to_date": "2018-01-01T00:00+13:00"},
        {"rules": {"flow": "median"}},
    ],
)
def test_read_series_rejects_invalid_arguments(network, options):
    with pytest.raises(ValueError):
        read_series(network, **options)


def test_wide_read_has_one_column_per_series(network):
    wide_df = read_series(
        network, ["flow", "rainfall"], ["70105", "M35/0002"], wide=True
    )
    assert wide_df.columns == ["ts", "70105__flow", "M35/0002__rainfall"]
    assert sorted(map(tuple, wide_df.collect())) == [
        (at("2018-01-01"), 2.333, 2.0),
        (at("2018-01-02"), 15.0, None),
        (at("2018-01-03"), None, None),
    ]


def test_empty_wide_read_has_only_timestamp_column(network):
    wide_df = read_series(network, "snow", wide=True)
    assert wide_df.columns == ["ts"] and wide_df.isEmpty()


def test_precomputed_periods_avoid_scanning_outside_date_range(awkward_telemetry):
    precomputed = replace(
        awkward_telemetry,
        periods=materialize(record_periods(awkward_telemetry.samples)),
    )
    actual, expected = (
        read_series(source, from_date="2023-07-01")
        for source in (precomputed, awkward_telemetry)
    )
    assert get_physical_plan(actual).count("samples.parquet") == 1
    assert_same_table(actual, expected)


def test_wide_read_raises_when_pivot_limit_is_exceeded(network, configure):
    configure({"spark.sql.pivotMaxValues": 1})
    with pytest.raises(ValueError, match="long form"):
        read_series(network, "rainfall", wide=True)


def test_batch_read_matches_individual_reads(spark, awkward_dir, awkward_telemetry):
    batch_df = materialize(
        serve_reads(
            awkward_telemetry, read_table(spark, awkward_dir, "read_requests")
        ).rows
    )
    for request_id, *args, _ in (
        awkward.READ_REQUESTS[index] for index in (1, 2, 5, 8, 10)
    ):
        result_df = batch_df.filter(batch_df.request_id == request_id).drop(
            "request_id"
        )
        assert_same_table(read_series(awkward_telemetry, *args), result_df)


def test_batch_min_count_uses_non_null_buckets_at_each_request_interval(table, network):
    cases = [
        ("D", None),
        ("D", 0),
        ("D", 1),
        ("D", 2),
        ("H", 2),
        ("H", 3),
        ("M", 1),
        ("M", 2),
    ]
    requests = [
        (["rainfall"], ["80001"], None, None, code, None, None, min_count, None)
        for code, min_count in cases
    ]
    df = serve_reads(
        network,
        table("read_requests", [(i, *request) for i, request in enumerate(requests)]),
    ).rows
    assert dict(df.groupBy("request_id").count().collect()) == {
        0: 2,
        1: 2,
        2: 2,
        4: 3,
        6: 1,
    }


def test_batch_read_reports_rejected_requests(
    spark, awkward_dir, awkward_telemetry, configure, tmp_path, caplog
):
    configure({REPORT_DIR_KEY: str(tmp_path)})
    requests = read_table(spark, awkward_dir, "read_requests")
    reasons = [
        "bad_date",
        "bad_date",
        "bad_date",
        "bad_code",
        "bad_period",
        "bad_round",
    ]
    assert dict(serve_reads(awkward_telemetry, requests).rejected.collect()) == dict(
        enumerate(reasons, 12)
    )
    serve_wide_reads(awkward_telemetry, requests).report_rejected()
    assert [
        row[:2] for row in spark.read.parquet(f"{tmp_path}/reads_not_served").collect()
    ] == [(16, "bad_period")]
    assert [
        row[:3] for row in spark.read.parquet(f"{tmp_path}/reads_not_pivoted").collect()
    ] == [(7, "X9", "flow")]
    assert f"reads not served: 1, listed in {tmp_path}" in caplog.text


def test_report_includes_all_rejected_requests(
    spark, table, network, configure, tmp_path
):
    configure({REPORT_DIR_KEY: str(tmp_path)})
    requests = table(
        "read_requests",
        [(request_id, None, None, "never", *[None] * 6) for request_id in range(25)],
    )
    assert serve_reads(network, requests).report_rejected().rows.isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/reads_not_served")
        .filter("verdict = 'bad_date'")
        .count()
        == 25
    )


def test_reports_are_written_outside_session_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    report_path = write_report(spark.range(0), "nothing")
    assert (
        not report_path.startswith(get_checkpoint_root(spark))
        and spark.read.parquet(report_path).isEmpty()
    )


def test_date_filter_is_pushed_down_to_scan(awkward_telemetry, monkeypatch):
    monkeypatch.delattr(SampleSource, "record_periods")
    plan = get_physical_plan(
        read_series(awkward_telemetry, "flow", None, "2023-09-23 12:00", "2023-09-25")
    )
    assert (
        plan.count("samples.parquet")
        == plan.count("GreaterThanOrEqual(ts,2023-09-23T12:00)")
        == 1
    )


def test_batch_read_aggregates_only_requested_slices_without_window(
    table, awkward_telemetry
):
    periods = {
        "R1": ("2023-06-01", "2023-06-02"),
        "L37/0024": ("2022-11-05", "2023-10-01"),
    }
    requests = table(
        "read_requests",
        [(1, None, [site], *dates, *[None] * 5) for site, dates in periods.items()],
    )
    reads = plan_series_reads(
        validate_read_requests(requests), catalog.resolve_series(awkward_telemetry)
    )
    slices = awkward_telemetry.source.slices(
        SliceDemand.of_reads(*materialize_with_period(reads))
    )
    assert (
        "GreaterThanOrEqual(ts,2022-11-05T00:00), LessThanOrEqual(ts,2023-10-01T00:00)"
        in get_physical_plan(slices)
    )
    assert 0 < slices.filter("point_id = 6").select("slice").distinct().count() <= 28
    assert "Window" not in get_physical_plan(
        serve_reads(awkward_telemetry, requests).rows
    )


def test_boundary_reading_is_included_only_if_record_extends_into_range(table):
    days = {1: (1, 5), 2: (5, 20), 3: (9, 20), 4: (1, 9), 5: (5, 9), 6: (1, 20)}
    telemetry = Telemetry(
        table("sites", []),
        table("objects", [(1, 1, None, "Flow", "A", 1)]),
        table("points", [(point, 1, None) for point in days]),
        table(
            "samples",
            [
                (point, dt.datetime(2023, 1, day), 1.0)
                for point in days
                for day in days[point]
            ],
        ),
    )
    args = (None, None, "2023-01-05", "2023-01-09")
    batch_df = serve_reads(
        telemetry, table("read_requests", [(1, *args, *[None] * 5)])
    ).rows
    for df in (read_series(telemetry, *args), batch_df):
        assert sorted((row.point_id, row.ts.day) for row in df.collect()) == [
            (2, 5),
            (4, 9),
            (5, 5),
            (5, 9),
        ]
