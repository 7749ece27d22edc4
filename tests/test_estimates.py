"""Tests that sketch-based estimates stay within their documented error bounds."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gaugespark.plans import estimates
from tests import awkward
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with enough distinct points to switch the sketches from exact to approximate mode."""
    rng, num_rows = np.random.default_rng(3), 60_000
    point_ids = np.where(
        rng.random(num_rows) < 0.5,
        rng.zipf(1.5, num_rows),
        rng.integers(0, 10**6, num_rows),
    )
    timestamps = (
        dt.datetime(2023, 1, 1) + dt.timedelta(days=days)
        for days in rng.uniform(0, 45, num_rows)
    )
    samples = list(
        zip(point_ids.tolist(), timestamps, rng.lognormal(size=num_rows).tolist())
    )
    return awkward.write_input_tables(
        tmp_path_factory.mktemp("crowded"), awkward.tables() | {"samples": samples}
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def samples(data_dir) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        labelled_samples = connection.sql(
            """
            SELECT point_id, ts::DATE AS date, date_trunc('month', ts)::DATE AS month_start, lower(o.name) AS mtype,
                   if(isfinite(value), value, NULL) AS value
            FROM samples LEFT JOIN points USING (point_id) LEFT JOIN objects o USING (object_id)"""
        )
        return labelled_samples.to_arrow_table().to_pandas()


def test_quantiles(spark, data_dir, samples):
    groups = {
        key: np.sort(group.value)
        for key, group in samples.dropna().groupby(["mtype", "month_start"])
    }
    rows = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values, tolerance = groups[row[:2]], 0.01 * row.value_count + 1
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = values.searchsorted(estimate) + 1
            max_rank = values.searchsorted(estimate, "right")
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def test_active_points(spark, data_dir, samples):
    valid_samples = samples.dropna(subset="value")
    rows = estimates.approx_active_points(spark, data_dir).collect()
    assert {
        row.date: row.value_count for row in rows
    } == valid_samples.date.value_counts().to_dict()
    points_by_date = valid_samples.groupby("date").point_id.agg(set)
    for row in rows:
        for window_days, estimate in ((1, row.active_day), (30, row.active_30_days)):
            exact_count = len(
                set().union(
                    *points_by_date[row.date - dt.timedelta(window_days - 1) : row.date]
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_busiest_points(spark, data_dir, samples):
    counts = samples.groupby(["month_start", "point_id"]).size()
    totals = samples.month_start.value_counts().to_dict()
    rows = estimates.approx_busiest_points(spark, data_dir).collect()
    assert {key for key, count in counts.items() if count > 0.002 * totals[key[0]]} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_rows == totals[row.month_start]
        assert (
            counts[row[:2]]
            >= 0.001 * row.total_rows
            >= abs(row.estimated_rows - counts[row[:2]])
        )
