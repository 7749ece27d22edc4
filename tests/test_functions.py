"""Tests comparing column expressions with pure-Python reference implementations on generated input."""

import datetime as dt
import math
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugespark import Step
from gaugespark.functions import clock, exact, trend

reading_strategy = st.one_of(
    st.integers(-(10**7), 10**7).map(lambda n: n / 1000),
    st.integers(-(10**5), 10**5).map(lambda n: n / 2000),
    st.floats(-1e13, 1e13),
    st.sampled_from([None, math.nan, math.inf]),
)


def exact_mean(values, decimals):
    finite_values = [
        Decimal(repr(value))
        for value in values
        if value is not None and math.isfinite(value)
    ]
    if not finite_values:
        return None
    mean = sum(
        Fraction(value.quantize(Decimal("1e-9"), ROUND_HALF_UP))
        for value in finite_values
    ) / len(finite_values)
    return math.copysign(
        math.floor(abs(mean) * 10**decimals + Fraction(1, 2)) / 10**decimals, mean
    )


def spark_means(spark, groups):
    rows = [
        (group_id, decimals, value)
        for group_id, (values, decimals) in enumerate(groups)
        for value in values
    ]
    grouped = spark.createDataFrame(
        rows, "number int, decimals int, value double"
    ).groupBy("number", "decimals")
    means = grouped.agg(*exact.partial_sum_aggs()).select(
        "number", exact.rounded_quotient("value_count", "decimals")
    )
    return [mean for _, mean in sorted(means.collect())]


@given(
    st.lists(
        st.tuples(
            st.lists(reading_strategy, min_size=1, max_size=5), st.integers(0, 9)
        ),
        min_size=40,
        max_size=60,
    )
)
def test_means_match_exact_rational_arithmetic(spark, groups):
    expected = np.array([exact_mean(*group) for group in groups], float)
    np.testing.assert_allclose(
        np.array(spark_means(spark, groups), float), expected, rtol=1e-15
    )


def test_means_round_half_away_from_zero_and_handle_large_values(spark):
    groups = [
        ([1.0005], 3),
        ([-1.0005], 3),
        ([0.001, 0.002], 3),
        ([-0.1, -0.2], 1),
        ([1e17, 0.003, -1e17], 3),
    ]
    assert spark_means(spark, [*groups, ([3.4e38, 1.0], 3)]) == [
        1.001,
        -1.001,
        0.002,
        -0.2,
        0.001,
        1.7e38,
    ]


def bucket_start(ts, step):
    origin = dt.datetime(1900, 1, 1)
    if step.minutes:
        return ts - (ts - origin) % dt.timedelta(minutes=step.minutes)
    months = (ts.year - 1900) * 12 + ts.month - 1
    years, month = divmod(
        months - months % (clock.UNIT_MONTHS[step.code] * step.periods), 12
    )
    return dt.datetime(1900 + years, month + 1, 1)


@given(
    st.lists(
        st.datetimes(dt.datetime(1850, 1, 1), dt.datetime(2100, 1, 1)), min_size=30
    ),
    st.integers(1, 100),
)
def test_bucket_starts_match_reference_for_every_unit(spark, timestamps, periods):
    timestamps = [
        *timestamps,
        dt.datetime(2018, 9, 30, 2, 30),
        dt.datetime(1899, 12, 31, 23, 59, 59, 500_000),
    ]
    steps = [Step(code, periods) for code in clock.STEP_CODES]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp_ntz")
    starts = df.select(
        clock.from_micros(clock.to_micros("ts")),
        *(step.start(step.bucket("ts")) for step in steps),
    )
    assert list(map(list, starts.collect())) == [
        [ts, *(bucket_start(ts, step) for step in steps)] for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("code", "periods"), [("d", 1), ("15T", 1), ("D", 0), ("D", 1.5)]
)
def test_invalid_steps_raise_value_error(code, periods):
    with pytest.raises(ValueError):
        Step(code, periods)


@pytest.mark.parametrize("length", [2, 7, 1101, 1102])
def test_theil_sen_slope_of_short_and_long_series(spark, length):
    rng = np.random.default_rng(length)
    x = np.cumsum(rng.integers(1, 4, length) * 7.0)
    y = np.round(
        -30
        + x * 1e-4
        + rng.normal(0, 0.2, length)
        - 9999 * (rng.random(length) < 0.02),
        1,
    )
    slopes = [
        (y2 - y1) / (x2 - x1)
        for (x1, y1), (x2, y2) in combinations(zip(x.tolist(), y.tolist()), 2)
    ]
    series_df = spark.createDataFrame(
        [(x.tolist(), y.tolist())], "x array<double>, y array<double>"
    ).coalesce(1)
    result = series_df.select(trend.theil_sen(col("x"), col("y"))).first()[0]
    assert result.slope == pytest.approx(statistics.median(slopes), abs=1e-13)
    assert result.score == np.sign(slopes).sum()
