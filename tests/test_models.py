"""Tests that evaluate each model on held-out data or on injected faults and gaps."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr

from gaugespark import Telemetry
from gaugespark.models import (
    anomalies,
    donors,
    forecast,
    radiation,
    rating_curves,
    regions,
)
from gaugespark.operators import resample
from gaugespark.plans import learning
from gaugespark.plans.climate import load_standard_inputs
from gaugespark.plans.index import discover_plans
from tests import awkward
from tests.comparison import assert_same_table, run_reference_query

START = dt.datetime(2023, 1, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_rating_curves_report_correct_held_out_error(spark, medium_dir):
    fits = to_pandas(learning.rating_curve_fit(spark, medium_dir)).set_index("point_id")
    pairs = (
        run_reference_query("level_flow_pairs", medium_dir)
        .to_pandas()
        .query("flow > 0")
        .dropna(subset="water_level")
    )
    series_by_point = {
        point_id: series
        for point_id, series in pairs.sort_values("ts").groupby("point_id")
        if len(series) >= 50
    }
    assert sorted(fits.index) == sorted(series_by_point)
    for point_id, series in series_by_point.items():
        fit, test = fits.loc[point_id], series[4::5]
        predicted = (
            fit.factor
            * (test.water_level - fit.zero_level).clip(lower=0) ** fit.exponent
        )
        assert (fit.train_count, fit.test_count) == (len(series) - len(test), len(test))
        assert fit.test_error == pytest.approx(
            (predicted / test.flow - 1).abs().median()
        )
        assert fit.baseline_error == pytest.approx(
            (series.drop(test.index).flow.median() / test.flow - 1).abs().median()
        )
    assert fits.test_error.median() < 0.1 * fits.baseline_error.median()


def test_rating_curve_is_robust_to_faults_and_stuck_level(spark, at_scale):
    rng, rows = np.random.default_rng(4), []
    for step, level in enumerate(rng.uniform(100.5, 102, 400).tolist()):
        flow = 3 * (level - 100.2) ** 1.8
        ts = START + dt.timedelta(hours=step)
        rows.append(
            (
                1,
                ts,
                flow * (40 if step % 13 == 0 else 1),
                -9999.0 if step % 11 == 0 else level,
            )
        )
        rows.append((2, ts, flow, 1.0))
    pairs = spark.createDataFrame(
        rows, "point_id long, ts timestamp_ntz, flow double, water_level double"
    )
    faulty_fit, stuck_fit = sorted(rating_curves.fit_rating_curves(pairs).collect())
    assert faulty_fit.test_error < 0.01 and faulty_fit.zero_level == pytest.approx(
        100.2, abs=0.1
    )
    assert (
        0 < stuck_fit.factor < math.inf
        and stuck_fit.exponent > 0
        and math.isfinite(stuck_fit.test_error)
    )


def test_radiation_model_beats_baseline_without_test_set_leakage(spark, medium_dir):
    result = learning.solar_radiation_model(spark, medium_dir)
    predictions = to_pandas(result)
    test = predictions.query("subset == 'test'")
    assert predictions.predicted_r_s.between(0, 60).all() and set(
        predictions.subset
    ) == {"train", "test", "fill"}
    mse = (
        test[["predicted_r_s", "baseline_r_s"]].sub(test.measured_r_s, axis=0) ** 2
    ).mean()
    assert mse.predicted_r_s < 0.8 * mse.baseline_r_s

    weather, stations = load_standard_inputs(spark, medium_dir, {"rain": 15})
    perturbed_result = radiation.predict_solar_radiation(
        weather.withColumn("r_s", expr("IF(month(date) % 3 = 0, -r_s, r_s)")), stations
    )
    assert_same_table(
        perturbed_result.drop("measured_r_s"), result.drop("measured_r_s")
    )


def test_radiation_model_fits_small_training_set(spark, medium_dir):
    weather, stations = load_standard_inputs(spark, medium_dir, {"rain": 15})
    measured_df = weather.where("r_s IS NOT NULL AND t_max >= t_min").join(
        stations.dropna(), "station_id", "left_semi"
    )
    train_df = (
        measured_df.where("month(date) % 3 != 0")
        .orderBy(F.hash("station_id", "date"))
        .limit(79)
    )
    predictions = to_pandas(
        radiation.predict_solar_radiation(
            train_df.union(measured_df.where("month(date) % 3 = 0")), stations
        )
    )
    test = predictions.query("subset == 'test'")
    mse = (
        test[["predicted_r_s", "baseline_r_s"]].sub(test.measured_r_s, axis=0) ** 2
    ).mean()
    assert (
        predictions.subset == "train"
    ).sum() == 79 and mse.predicted_r_s < 0.9 * mse.baseline_r_s


def test_flow_forecast_beats_persistence_without_lookahead(spark, medium_dir):
    result = learning.flow_forecast(spark, medium_dir)
    forecasts = to_pandas(result)
    assert (
        len(forecasts) > 500
        and forecasts.date.min() == dt.date(2024, 1, 1)
        and (forecasts.predicted_flow > 0).all()
    )
    log_mse = (
        np.log(
            forecasts[["predicted_flow", "previous_flow"]].div(forecasts.flow, axis=0)
        )
        ** 2
    ).mean()
    assert log_mse.predicted_flow < log_mse.previous_flow

    daily_df = resample.build_site_day_table(Telemetry.from_folder(spark, medium_dir))
    perturbed_df = daily_df.withColumns(
        {
            name: expr(f"{name} * IF(date >= '2024-02-01', 3, 1)")
            for name in daily_df.columns[2:]
        }
    )
    expected, actual = (
        df.where("date <= '2024-02-01'")
        for df in (result, forecast.forecast_flow(perturbed_df, "2024-01-01"))
    )
    assert_same_table(actual.drop("flow"), expected.drop("flow"))


def test_variant_classifier_is_accurate_on_held_out_objects(spark, medium_dir):
    points = to_pandas(learning.variant_classifier(spark, medium_dir))
    test = points.query("subset == 'test'")
    assert (
        len(test) >= 30 and (test.predicted_variant_id == test.variant_id).mean() >= 0.8
    )
    assert set(points.predicted_variant_id) <= set(
        points.query("subset == 'train'").variant_id
    )
    assert (points.variant_id.isna() == (points.subset == "unlabelled")).all()


def test_cluster_count_does_not_exceed_distinct_climates(spark):
    weather = spark.range(500).selectExpr(
        "id % 5 AS station_id",
        "IF(id % 5 < 2, 20D, 30D) AS t_max",
        "t_max - 8 AS t_min",
    )
    stations = to_pandas(regions.cluster_stations_by_climate(weather))
    assert sorted(stations.cluster_no.value_counts()) == [2, 3] and set(
        stations.cluster_no
    ) == {0, 1}
    assert stations.distance.max() < 1e-9


def test_empty_clusters_are_reinitialised(spark):
    stations = spark.createDataFrame(
        [(0.0,), (1.0,), (10.0,), (11.0,), (30.0,)], "trait double"
    )
    centroids = regions.refine_centroids(
        stations, [col("trait")], [[5.0], [500.0], [900.0]], 3
    )
    assert sorted(centroids) == [[0.5], [10.5], [30.0]]


def get_gap_fill_flags(spark, data_dir: str) -> np.ndarray:
    """Return two flags for each day in a long gap: whether a donor filled it, and whether any eligible donor exists."""
    days = to_pandas(learning.donor_gap_fill(spark, data_dir)).drop_duplicates(
        ["point_id", "date"]
    )
    days = days.assign(day=days.date.map(dt.date.toordinal)).sort_values(
        ["point_id", "day"]
    )
    positive_flows = days.query("status == 'measured' and flow > 0")
    log_flows = np.log(
        positive_flows.pivot(index="day", columns="point_id", values="flow")
    )
    days["gap"] = (days.status == "measured").cumsum()
    flags = []
    for (point_id, _), gap in days.query("status in ('donor', 'missing')").groupby(
        ["point_id", "gap"]
    ):
        window = log_flows.loc[gap.day.min() - 120 : gap.day.max() + 120]
        overlap = window.dropna(subset=point_id).dropna(axis=1, thresh=30)
        x = overlap - overlap.mean()
        y = (0 * overlap).add(window[point_id], axis=0)
        correlations = (x * y).mean() / x.std(ddof=0) / y.std(ddof=0)
        eligible_donors = log_flows[
            correlations.index[correlations.between(0.7, 1 + 1e-9)]
        ]
        flags += zip(
            gap.status == "donor", eligible_donors.reindex(gap.day).notna().any(axis=1)
        )
    return np.array(flags).T


def test_donor_gap_fill_has_high_recall_and_no_false_positives(spark, large_dir):
    filled, fillable = get_gap_fill_flags(spark, large_dir)
    assert filled[fillable].mean() >= 0.9 and not filled[~fillable].any()


def test_candidate_donor_count_is_bounded_as_network_grows(spark):
    gap = spark.sql(
        "SELECT 0L AS point_id, DATE '2023-02-01' AS gap_start, 28 AS gap_days"
    )
    unfilled_days = gap.withColumn("date", col("gap_start"))
    months = gap.withColumn("month", add_months("gap_start", -1))
    for num_gauges in (200, 2_000):
        log_flows = spark.range(num_gauges * 40).selectExpr(
            "id DIV 40 AS point_id",
            "DATE '2023-01-01' + int(id % 40) AS date",
            "hash(id) / 1e9 AS log_flow",
        )
        assert (
            0
            < donors.find_candidate_donors(unfilled_days, months, log_flows).count()
            <= 40
        )


def test_sparse_donor_is_found_without_similarity_hashing(spark, monkeypatch):
    original_similar_gauges = donors.similar_gauges
    monkeypatch.setattr(
        donors, "similar_gauges", lambda df: original_similar_gauges(df).limit(0)
    )
    flows = np.random.default_rng(8).lognormal(size=(2, 240)).tolist()
    rows = [(1, day, flows[0][day]) for day in range(240) if not 100 <= day < 120]
    rows += [(2, day, 3 * flows[0][day]) for day in range(0, 240, 4)] + [
        (3, day, flows[1][day]) for day in range(240)
    ]
    dated_rows = [
        (point_id, START.date() + dt.timedelta(day), flow)
        for point_id, day, flow in rows
    ]
    filled_df = donors.fill_from_donors(
        spark.createDataFrame(dated_rows, "point_id long, date date, value double")
    )
    estimates = [
        row.flow for row in sorted(filled_df.where("status = 'donor'").collect())
    ]
    assert estimates == pytest.approx(flows[0][100:120:4])


def test_masked_flows_are_imputed_from_the_same_catchment(spark):
    rng = np.random.default_rng(5)
    hydrographs = [
        np.convolve(rng.exponential(size=300) ** 3, 0.7 ** np.arange(20))[:300] + 1
        for _ in range(5)
    ]
    # Four catchments have six gauges each, and gauge 24 is the only one in the fifth.
    flows = {
        gauge: hydrographs[gauge // 6] ** rng.uniform(0.6, 1.2)
        * rng.lognormal(gauge % 3, 0.03, 300)
        for gauge in range(25)
    }
    masked_days = {
        gauge: range(100 + 3 * gauge, 125 + 3 * gauge) for gauge in (0, 1, 7, 20, 24)
    } | {13: range(50, 53)}
    rows = [
        (
            gauge,
            START.date() + dt.timedelta(day),
            -9999.0 if day in masked_days.get(gauge, ()) else flow,
        )
        for gauge, series in flows.items()
        for day, flow in enumerate(series.tolist())
    ]
    result = to_pandas(
        donors.fill_from_donors(
            spark.createDataFrame(rows, "point_id long, date date, value double")
        )
    )
    result["truth"] = [
        flows[row.point_id][(row.date - START.date()).days]
        for row in result.itertuples()
    ]

    assert result.status.value_counts().to_dict() == {
        "measured": 7500 - 128,
        "donor": 100,
        "missing": 25,
        "interpolated": 3,
    }
    filled = result.query("status == 'donor'")
    assert (filled.donor_point_id // 6 == filled.point_id // 6).all()
    assert (filled.flow / filled.truth - 1).abs().median() < 0.04
    assert result.query("status == 'measured' and flow != truth").empty


def test_only_injected_faults_are_flagged_for_inspection(table):
    rng = np.random.default_rng(6)
    hours = np.arange(200 * 24)
    values = (
        12
        + 0.002 * hours
        + 4 * np.sin(hours * math.tau / 24)
        + rng.normal(0, 0.2, len(hours))
    )
    values_by_day = values.reshape(200, 24)
    values_by_day[30, 5] += 15
    values_by_day[60:64] += 12
    values_by_day[90] = values_by_day[90].mean()
    values_by_day[120, 3] = -9999
    values_by_day[150, 1::2] = np.nan
    values_by_day[180] = values_by_day[180, ::-1].copy()
    samples = [
        (1, START + dt.timedelta(hours=hour), value)
        for hour, value in enumerate(values.tolist())
    ]
    telemetry = Telemetry(
        *(table(name, []) for name in ("sites", "objects", "points")),
        table("samples", samples),
    )

    scores = anomalies.sensor_anomaly_scores(telemetry).collect()
    assert len(scores) == 200
    assert {
        (row.date - START.date()).days: row.likely_fault
        for row in scores
        if row.needs_visit
    } == {
        30: "spike",
        **dict.fromkeys(range(60, 64), "level"),
        90: "stuck",
        120: "fault_code",
        150: "dropout",
        180: "cycle",
    }


def find_days_to_inspect(
    table, series_by_point: dict[int, np.ndarray]
) -> dict[int, list[int]]:
    """Return the flagged day offsets for each point, given hourly series of a single measurement type."""
    samples = [
        (point_id, START + dt.timedelta(hours=hour), value)
        for point_id, values in series_by_point.items()
        for hour, value in enumerate(values.ravel().tolist())
    ]
    telemetry = Telemetry(
        *(table(name, []) for name in ("sites", "objects", "points")),
        table("samples", samples),
    )
    flagged = sorted(
        anomalies.sensor_anomaly_scores(telemetry).where("needs_visit").collect()
    )
    return {
        point_id: [
            (row.date - START.date()).days
            for row in flagged
            if row.point_id == point_id
        ]
        for point_id in series_by_point
    }


def test_multi_week_offsets_are_flagged_but_adjacent_days_are_not(table):
    rng, series = np.random.default_rng(9), {}
    faults = {
        365: range(59, 80),
        500: range(200, 242),
        150: range(40, 82),
        200: range(158, 200),
    }
    for num_days, fault_days in faults.items():
        hours = np.arange(num_days * 24).reshape(num_days, 24)
        seasonal = (
            12 + 6 * np.sin(hours * math.tau / 8766) + 4 * np.sin(hours * math.tau / 24)
        )
        series[num_days] = (
            seasonal + rng.normal(0, 1, (num_days, 1)) + rng.normal(0, 0.2, hours.shape)
        )
        series[num_days][fault_days] += 50
    assert find_days_to_inspect(table, series) == {
        num_days: list(fault_days) for num_days, fault_days in faults.items()
    }


@pytest.mark.parametrize("has_peers", [False, True])
def test_anomalies_are_detected_in_short_series(table, has_peers):
    rng = np.random.default_rng(10)
    series = {
        point_id: rng.normal(10, 0.3, (num_days, 24))
        for point_id, num_days in enumerate((6, 6, 1, 100)[: 3 + has_peers])
    }
    series[0][3, 5] = series[2][0, 5] = 1e6
    assert {
        point_id: days
        for point_id, days in find_days_to_inspect(table, series).items()
        if days
    } == {0: [3], 2: [0]}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, plan in discover_plans().items()
        if plan.__module__ == learning.__name__
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, tmp_path, name):
    float_values = [
        value
        for row in discover_plans()[name](spark, awkward_dir).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))
    assert (
        discover_plans()[name](
            spark, awkward.write_input_tables(tmp_path, {})
        ).collect()
        == []
    )
