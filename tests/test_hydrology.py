"""Tests comparing recurrences with reference loops, and evapotranspiration with the FAO-56 worked examples."""

import datetime as dt

import numpy as np
import pytest

from gaugespark.operators import evapotranspiration, rainfall, rivers
from gaugespark.operators.quality import find_outliers
from gaugespark.plans import climate, hydrology, quality
from tests import awkward
from tests.comparison import run_reference_query


def run_baseflow_filter_pass(flows):
    baseflow = [flows[0]]
    for day in range(1, len(flows)):
        baseflow.append(
            min(
                flows[day],
                0.925 * baseflow[-1] + 0.0375 * (flows[day] + flows[day - 1]),
            )
        )
    return baseflow


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_baseflow(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sort_cols = ["ext_site_id", "point_id", "date"]
    daily_flows = (
        run_reference_query("daily_flows", data_dir)
        .to_pandas()
        .query("value >= 0")
        .sort_values(sort_cols)
    )
    run_id = daily_flows.date.map(dt.date.toordinal) - np.arange(len(daily_flows))
    expected = daily_flows.groupby([*sort_cols[:2], run_id]).value.transform(
        lambda flows: run_baseflow_filter_pass(
            run_baseflow_filter_pass(run_baseflow_filter_pass(list(flows))[::-1])[::-1]
        )
    )
    result = (
        hydrology.baseflow_separation(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(sort_cols)
    )
    assert result[[*sort_cols, "flow"]].values.tolist() == daily_flows.values.tolist()
    np.testing.assert_allclose(result.baseflow, expected, rtol=1e-13)
    np.testing.assert_allclose(
        result.baseflow + result.quickflow, result.flow, rtol=1e-13
    )


def count_segment_endpoints(values, tolerance):
    count, bounds = 0, []
    for value in values:
        if bounds and max(*bounds, value) - min(*bounds, value) > tolerance:
            count, bounds = count + len(bounds), []
        bounds = [min(*bounds, value), max(*bounds, value)] if bounds else [value]
    return count + len(bounds)


def check_thinning(spark, data_dir):
    thinned = (
        quality.series_thinning(spark, data_dir).toArrow().to_pandas().assign(kept=True)
    )
    readings = (
        run_reference_query("readings", data_dir)
        .to_pandas()
        .merge(thinned, how="left")
        .sort_values("t")
    )
    assert readings.kept.count() == len(thinned) == len(thinned.drop_duplicates())
    reference_count = 0
    for _, series in readings.groupby("point_id"):
        tolerance = 0.02 * np.ptp(series.value)
        endpoints = series.dropna(subset="kept")
        assert (endpoints.t.min(), endpoints.t.max()) == (
            series.t.min(),
            series.t.max(),
        )
        assert (
            np.abs(
                np.interp(series.t, endpoints.t, endpoints.value) - series.value
            ).max()
            <= tolerance + 1e-9
        )
        reference_count += count_segment_endpoints(series.value, tolerance)
    assert len(thinned) <= 1.1 * reference_count


def test_thinned_series_interpolate_within_tolerance(spark, small_dir):
    check_thinning(spark, small_dir)


def test_thinning_handles_series_split_into_blocks(
    spark, awkward_dir, at_scale, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    check_thinning(spark, awkward_dir)


def test_daily_rain_is_derived_from_cumulative_totals(table):
    totals = [
        10.0,
        10.0,
        10.0,
        14.0,
        14.0,
        700.0,
        14.0,
        13.8,
        -9999.0,
        13.8,
        13.8,
        2.0,
        2.0,
        5.0,
        5.0,
    ]
    samples = table(
        "samples",
        [
            (1, dt.datetime(2023, 1, day, 9), total)
            for day, total in enumerate(totals, 1)
        ],
    )
    wet_days = rainfall.daily_rain_from_totals(samples).where("rain > 0").collect()
    assert sorted((row.date.day, row.rain, row.emptied) for row in wet_days) == [
        (4, 4.0, 0),
        (12, 2.0, 1),
        (14, 3.0, 0),
    ]


@pytest.mark.parametrize(
    ("totals", "rain"),
    [
        ([0, 10, 20, 30, 40, 50], 50),
        ([0, 10, 20], 20),
        ([100, 100, 100, 100, 130, 0, 0, 0, 0], 30),
        ([100, 100, 0, 100, 105, 9_000, 1, 4, 9_000], 9),
    ],
)
def test_rain_is_preserved_at_series_boundaries_and_gauge_resets(table, totals, rain):
    samples = table(
        "samples",
        [
            (1, dt.datetime(2023, 1, 1, hour), float(total))
            for hour, total in enumerate(totals)
        ],
    )
    assert rainfall.daily_rain_from_totals(samples).first().rain == rain


@pytest.mark.parametrize("large", [False, True])
def test_jitter_and_transient_spikes_are_not_counted_as_rain(table, request, large):
    if large:
        request.getfixturevalue("at_scale")
    cases = {
        1: ([100.0, 100.1] * 480, 0.1),
        2: (([100.1] + [100.0] * 150) * 6, 0),
        3: ([0.0, 0.1] * 50, 0.1),
        4: ([100, 100, 300, 300, 100, 100], 0),
        5: ([100, 100, 0, 0, 100, 100], 0),
        6: ([900, 0, 0, 3, 0, 904], 4),
        7: ([*(100 - step / 10 for step in range(100)), 100.1], 9.7),
    }
    start = dt.datetime(2023, 1, 1)
    step = dt.timedelta(minutes=15)
    rows = [
        (point_id, start + n * step, float(total))
        for point_id in cases
        for n, total in enumerate(cases[point_id][0])
    ]
    gauge_totals = (
        rainfall.daily_rain_from_totals(table("samples", rows))
        .groupBy("point_id")
        .sum("rain", "emptied")
    )
    assert {
        point_id: (round(rain, 6), emptied)
        for point_id, rain, emptied in gauge_totals.collect()
    } == {point_id: (rain, 0) for point_id, (_, rain) in cases.items()}


def test_daily_rain_is_recovered_despite_resets_spikes_and_outage(table, at_scale):
    rng = np.random.default_rng(7)
    start = dt.datetime(2023, 1, 1)
    total = 0.0
    rows = []
    true_rain = np.round(rng.exponential(3, (200, 4)) * (rng.random((200, 4)) < 0.3), 1)
    true_rain[0, 0] = 0
    for step, rain in enumerate(true_rain.ravel().tolist()):
        in_outage = 400 <= step < 640
        total = rain if step % 100 == 50 and not in_outage else total + rain
        if not in_outage:
            # A spike defers its rain to the next reading, so never inject one at the last reading of a day.
            rows.append(
                (
                    1,
                    start + dt.timedelta(hours=6 * step),
                    total + 300 * (step % 100 in (20, 74)),
                )
            )
    result = rainfall.daily_rain_from_totals(table("samples", rows)).collect()
    rows_by_day = {(row.date - start.date()).days: row for row in result}
    after_outage = rows_by_day.pop(160)
    assert (after_outage.rain, after_outage.accumulated_days) == (
        pytest.approx(true_rain[100:161].sum()),
        61,
    )
    assert after_outage.accumulated_rain == pytest.approx(
        true_rain.ravel()[400:641].sum()
    )
    assert {day: row.rain for day, row in rows_by_day.items()} == pytest.approx(
        {day: true_rain[day].sum() for day in (*range(100), *range(161, 200))}
    )
    assert not any(row.accumulated_days for row in rows_by_day.values())


def test_outliers_are_detected_in_short_series_and_at_boundaries(table):
    def make_series(size, spike_indices):
        return [5_000.0 if i in spike_indices else 10 + i % 3 / 10 for i in range(size)]

    spikes = {24: {11}, 500: {0, 499}, 3: {1}, 10: {1, 7, 8}}
    series = {size: make_series(size, indices) for size, indices in spikes.items()}
    series |= {1: [*[1.0] * 50, 3, 20, 70, 100, 80, 50, 30, 20], 2: [10, 5_000]}
    start = dt.datetime(2023, 1, 1)
    rows = [
        (point_id, start + dt.timedelta(day), value)
        for point_id in series
        for day, value in enumerate(series[point_id])
    ]
    outliers = find_outliers(table("samples", rows)).collect()
    assert sorted((point_id, (ts - start).days) for point_id, ts in outliers) == sorted(
        (point_id, i) for point_id in spikes for i in spikes[point_id]
    )


def test_low_flow_spell_matches_manual_calculation(spark):
    flows = [9.0] * 10 + [2.0, 1.0, 1.0, 2.0, 3.0, 4.0] + [9.0] * 5
    rows = [("A", 1, dt.date(2023, 1, day), flow) for day, flow in enumerate(flows, 1)]
    (spell,) = rivers.find_low_flow_spells(
        spark.createDataFrame(
            rows, "ext_site_id string, point_id long, date date, value double"
        )
    ).collect()
    assert spell[2:] == (
        dt.date(2023, 1, 11),
        dt.date(2023, 1, 15),
        5,
        4.0,
        1.0,
        (2 + 3 + 3 + 2 + 1) * 86_400,
    )


def test_implausible_weather_returns_one_row_per_invalid_value(spark, tmp_path):
    invalid_values = {15: -20.0, 20: -9999.0, 18: 300.0, 45: 140.0, 46: -5.0, 52: -3.0}
    valid_values = {15: 20.0, 20: -9.0, 18: 30.0, 45: 40.0, 46: 55.0, 52: 3.0}
    values_by_day = {
        dt.date(2001, 1, 1): invalid_values,
        dt.date(2001, 1, 2): valid_values,
    }
    rows = [
        (1, code, day, value, 600, None)
        for day in values_by_day
        for code, value in values_by_day[day].items()
    ]
    flagged = climate.implausible_weather(
        spark, awkward.write_input_tables(tmp_path, {"daily_values": rows})
    ).collect()
    assert sorted(row.value for row in flagged) == sorted(invalid_values.values())


def test_evapotranspiration_matches_fao56_examples(spark, table):
    stations = table("stations", [(8, -20.0, 0.0), (18, 50.8, 100.0)])
    weather = spark.createDataFrame(
        [
            (8, dt.date(2001, 9, 3), 20.0, 10.0, None, None, None, None),
            (18, dt.date(2001, 7, 6), 21.5, 12.3, 84.0, 63.0, 9.25, 2.778),
        ],
        "station_id long, date date, t_max double, t_min double, "
        "rh_max double, rh_min double, sunshine double, wind double",
    )
    eto_df = evapotranspiration.with_hargreaves(
        evapotranspiration.penman_monteith(weather, stations), "hargreaves"
    )
    tropics, brussels = eto_df.orderBy("station_id").collect()
    assert tropics.r_a == pytest.approx(32.19, abs=0.005)
    expected = {
        "e_a": 1.409,
        "r_a": 41.09,
        "r_s": 22.07,
        "u_2": 2.078,
        "r_n": 13.28,
        "eto": 3.88,
        "hargreaves": 4.06,
    }
    assert {name: brussels[name] for name in expected} == pytest.approx(
        expected, abs=0.005
    )
