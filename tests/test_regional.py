"""Check long-record jobs that cannot be expressed in SQL against NumPy and pandas reference calculations."""

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from gaugespark.operators import long_records, rain_network
from gaugespark.plans import learning, regional
from tests.comparison import run_reference_query


def month(offset: int) -> dt.date:
    return dt.date(1990 + offset // 12, offset % 12 + 1, 1)


def reference_spi(rain: np.ndarray) -> np.ndarray:
    wet = rain[rain > 0]
    if len(wet) < 10 or np.ptp(wet) <= 1e-6:
        return np.full(len(rain), np.nan)
    mean_log = np.log(wet / wet.mean()).mean()
    shape = max(
        np.geomspace(0.02, 1e5, 8_000),
        key=lambda a: a * (math.log(a) + mean_log - 1) - math.lgamma(a),
    )
    log_grid = np.linspace(
        -12 / shape - 8 / shape**0.5, math.log1p(12 / shape + 8 / shape**0.5), 40_000
    )
    density = np.exp(shape * (log_grid - np.exp(log_grid) + 1))
    gamma_cdf = np.interp(
        rain / wet.mean(), np.exp(log_grid), density.cumsum() / density.sum(), left=0
    )
    probabilities = 1 - (1 - gamma_cdf) * len(wet) / len(rain)
    return np.array([NormalDist().inv_cdf(p) for p in probabilities.clip(0.001, 0.999)])


def check_spi(result: pd.DataFrame) -> None:
    for _, group in result.groupby(
        ["point_id", "span_months", result.month_start.map(lambda day: day.month)]
    ):
        assert set(group.peer_count) == {len(group)}
        np.testing.assert_allclose(
            group.spi, reference_spi(group.rain.to_numpy()), atol=0.01
        )


def test_spi_matches_reference_for_arid_and_low_variance_climates(spark):
    rng = np.random.default_rng(11)
    climates = [rng.gamma(0.3, 20, 30) * (rng.random(30) < 0.7), rng.gamma(4, 20, 30)]
    climates += [
        rng.gamma(900, 1, 30),
        np.full(30, 5.0),
        np.zeros(30),
        rng.gamma(4, 20, 9),
    ]
    climates += [np.append(rng.gamma(50, 1, 29), 1e4)]
    records = enumerate(climate.tolist() for climate in climates)
    rows = [
        (point, month(12 * year), rain)
        for point, totals in records
        for year, rain in enumerate(totals)
    ]
    monthly_df = spark.createDataFrame(
        rows, "point_id long, month_start date, rain double"
    )
    check_spi(
        long_records.standardised_precipitation_index(monthly_df, [1])
        .toArrow()
        .to_pandas()
    )


def test_spi_covers_every_complete_rolling_window(spark, awkward_dir):
    totals = run_reference_query("monthly_rain", awkward_dir).to_pylist()
    rain = {
        (row["point_id"], pd.Period(row["month_start"], "M")): row["rain"]
        for row in totals
    }
    windows = {
        (point, end_month, span): [
            rain.get((point, end_month - lag)) for lag in range(span)
        ]
        for point, end_month in rain
        for span in (3, 6, 12)
    }
    result = regional.rain_drought_index(spark, awkward_dir).toArrow().to_pandas()
    actual = {
        (row.point_id, pd.Period(row.month_start, "M"), row.span_months): row.rain
        for row in result.itertuples()
    }
    assert actual == pytest.approx(
        {key: sum(window) for key, window in windows.items() if None not in window}
    )
    assert result.spi.notna().any()
    check_spi(result.query("span_months == 6"))


def test_double_mass_analysis_finds_breakpoint_and_catch_ratio(spark):
    base_rain = np.random.default_rng(12).gamma(4, 20, 60).tolist()
    rows = [
        (
            point,
            month(offset),
            rain * point * (0.8 if point == 1 and offset > 40 else 1),
        )
        for point in (1, 2, 3)
        for offset, rain in enumerate(base_rain)
    ]
    monthly_df = spark.createDataFrame(
        rows, "point_id long, month_start date, rain double"
    )
    gauges = spark.range(1, 4).selectExpr(
        "id AS point_id", "id AS site_id", "id * 9000 AS easting", "-id AS northing"
    )
    (change,) = (
        rain_network.double_mass_analysis(monthly_df, gauges)
        .where("point_id = 1 AND is_break")
        .collect()
    )
    assert (change.month_start, change.neighbour_count, change.catch_ratio) == (
        month(40),
        2,
        pytest.approx(0.8),
    )


def test_rated_flows_match_rating_curve_applied_to_levels(spark, medium_dir):
    result = learning.rated_daily_flow(spark, medium_dir).toArrow().to_pandas()
    readings = (
        run_reference_query("readings", medium_dir)
        .to_pandas()
        .assign(date=lambda df: df.ts.dt.date)
    )
    pairs = (
        run_reference_query("level_flow_pairs", medium_dir)
        .to_pandas()
        .query("flow > 0")
        .dropna(subset="water_level")
    )
    records = {
        point: record
        for point, record in pairs.sort_values("ts").groupby("point_id")
        if len(record) >= 50
    }
    assert set(result.point_id) == set(records) and set(result.source) == {
        "measured",
        "rated",
    }
    for point, record in records.items():
        daily = result[result.point_id == point].set_index("date").sort_index()
        curve = daily.iloc[0]
        train_levels = record.drop(record.index[4::5]).water_level
        flows = (
            readings[(readings.point_id == point) & (readings.value >= 0)]
            .set_index("date")
            .value
        )
        levels = readings[
            (readings.point_id == record.level_point_id.max())
            & (readings.value > -9999)
        ]
        levels = levels.set_index("date").value
        rated = (
            curve.factor * (levels - curve.zero_level).clip(lower=0) ** curve.exponent
        )
        out_of_range = ~levels.between(train_levels.min(), train_levels.max())
        means = pd.concat(
            [s.groupby("date").mean() for s in (flows, rated, out_of_range)], axis=1
        ).sort_index()
        assert daily.index.tolist() == means.index.tolist()
        np.testing.assert_allclose(
            daily[["measured_flow", "rated_flow"]], means.iloc[:, :2]
        )
        np.testing.assert_allclose(
            daily.flow, daily.measured_flow.fillna(daily.rated_flow)
        )
        assert daily.extrapolated.tolist() == (means.iloc[:, 2] > 0).tolist()


def test_low_flow_frequency_accounts_for_zero_flow_years(table):
    annual_lows = [0, 0, *range(1, 11)]
    start = dt.datetime(2000, 7, 1)
    rows = [
        (
            1,
            start.replace(year=2000 + year) + dt.timedelta(day),
            float(low if 40 <= day < 47 else 50),
        )
        for year, low in enumerate(annual_lows)
        for day in range(310)
    ]
    fitted = long_records.low_flow_frequency(table("samples", rows))
    estimates = dict(fitted.select("return_years", "low_flow").collect())
    logs = np.log(annual_lows[2:])
    scale = np.arange(-9, 10, 2) @ logs / (90 * math.log(2))
    log_q = {
        years: logs.mean()
        + scale * (np.euler_gamma + np.log(-np.log(1.2 - 1.2 / years)))
        for years in (2, 5)
    }
    assert estimates == pytest.approx(
        {
            years: np.exp(log_q.get(years, -np.inf))
            for years in long_records.RETURN_PERIOD_YEARS
        }
    )
