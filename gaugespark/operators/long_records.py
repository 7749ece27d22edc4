"""Long-term statistics: flood and low-flow frequency, seasonal normals and drought indices.

Readings are first aggregated to one row per point and day or month, which bounds the size of later groups and windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    collect_list,
    count_if,
    dayofyear,
    desc,
    exp,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    log,
    map_from_arrays,
    month,
    pmod,
    row_number,
    sequence,
    sort_array,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from gaugespark.functions import clock, is_finite
from gaugespark.functions.distributions import (
    gamma_cdf,
    estimate_gamma_shape,
    normal_quantile,
)
from gaugespark.scaling import timeline
from gaugespark.scaling.tasks import repartition_by_keys

RETURN_PERIOD_YEARS = (2, 5, 10, 20, 50, 100)
SPI_SCALE_MONTHS = (3, 6, 12)

_EULER_GAMMA = 0.5772156649
_DAYS_PER_YEAR = 365
# The standard normal quantile of 0.999. A few decades of data cannot resolve more extreme SPI values.
_SPI_LIMIT = 3.09


def aggregate_daily_readings(samples: DataFrame) -> DataFrame:
    """Compute each point's daily ``mean`` and ``total``, using the largest finite, non-negative value per timestamp.

    The result is partitioned by point, with the partition count scaled to the number of daily rows.
    """
    return repartition_by_keys(_days(samples), "point_id")


def _filter_valid_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(is_finite("value") & (col("value") >= 0))


def _days(samples: DataFrame) -> DataFrame:
    readings = timeline.readings(_filter_valid_samples(samples))
    return readings.groupBy("point_id", clock.day_of("ts").alias("date")).agg(
        avg("value").alias("mean"), F.sum("value").alias("total")
    )


def monthly_rain(samples: DataFrame, min_days: int = 25) -> DataFrame:
    """Compute each gauge's total ``rain`` for calendar months with readings on at least ``min_days`` dates.

    Readings are filtered and deduplicated as in :func:`aggregate_daily_readings`. A window per gauge and date finds
    both duplicates and the day's first reading, so a task holds aggregation state per month rather than per timestamp,
    and a high-volume gauge is still spread across tasks.
    """
    previous_ts = lag("ts").over(
        Window.partitionBy("point_id", "date").orderBy("ts", desc("value"))
    )
    with_date = _filter_valid_samples(samples).withColumn("date", clock.day_of("ts"))
    deduplicated = with_date.withColumn("previous", previous_ts).filter(
        "ts IS DISTINCT FROM previous"
    )
    by_month = deduplicated.groupBy(
        "point_id", trunc("date", "month").alias("month_start")
    )
    monthly = by_month.agg(
        F.sum("value").alias("rain"), count_if(isnull("previous")).alias("days")
    )
    return repartition_by_keys(
        monthly.filter(col("days") >= min_days).drop("days"), "point_id"
    )


def flood_frequency(
    samples: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    min_days: int = 300,
    min_years: int = 10,
) -> DataFrame:
    """Estimate the daily flood flow for each return period from a Gumbel distribution fitted by L-moments.

    The fit uses the annual maxima of water years (July to June) that have at least ``min_days`` daily flows.
    ``flood_flow`` is null for a gauge with fewer than ``min_years`` such years.
    """
    by_water_year = aggregate_daily_readings(samples).groupBy(
        "point_id", year(add_months("date", -6))
    )
    peaks = by_water_year.agg(
        F.max("mean").alias("peak"), F.count("*").alias("days")
    ).filter(col("days") >= min_days)
    ranked = peaks.withColumn(
        "rank", row_number().over(Window.partitionBy("point_id").orderBy("peak"))
    )
    count = F.count("*")
    l2_numerator = greatest(
        2 * F.sum(col("rank") * col("peak")) - (count + 1) * F.sum("peak"), lit(0.0)
    )
    gauge_stats = ranked.groupBy("point_id").agg(
        count.alias("year_count"),
        avg("peak").alias("mean_peak"),
        F.max("peak").alias("highest_peak"),
        when(
            count >= max(min_years, 2),
            l2_numerator / (count * (count - 1) * math.log(2)),
        ).alias("scale"),
    )
    reduced_variate = _EULER_GAMMA + log(-log(1 - 1 / col("return_years")))
    return gauge_stats.withColumn(
        "return_years", explode(lit(list(return_years)))
    ).select(
        *("point_id", "return_years", "year_count", "mean_peak", "highest_peak"),
        (col("mean_peak") - col("scale") * reduced_variate).alias("flood_flow"),
    )


def low_flow_frequency(
    samples: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    window_days: int = 7,
    min_days: int = 300,
    min_years: int = 10,
) -> DataFrame:
    """Estimate the low flow, averaged over ``window_days``, for each return period.

    The annual low is the minimum rolling mean over gap-free windows in a water year with at least ``min_days`` daily
    flows. Zero-flow years give the probability of no flow, and a Weibull distribution is fitted to the other lows by
    the L-moments of their logarithms. ``low_flow`` is null for a gauge with fewer than ``min_years`` annual lows.
    """
    daily = aggregate_daily_readings(samples).withColumn(
        "year", year(add_months("date", -6))
    )
    window = (
        Window.partitionBy("point_id", "year")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_means = daily.withColumn(
        "low", when(F.count("*").over(window) == window_days, avg("mean").over(window))
    )
    annual = rolling_means.groupBy("point_id", "year").agg(
        F.min("low").alias("low"), F.count("*").alias("days")
    )
    lows = annual.filter(col("days") >= min_days).dropna(subset="low")
    rank_desc = row_number().over(Window.partitionBy("point_id").orderBy(desc("low")))
    ranked = lows.withColumns({"rank": rank_desc, "log_low": log("low")})

    nonzero_years = F.count("log_low")
    l2_numerator = greatest(
        (nonzero_years + 1) * F.sum("log_low")
        - 2 * F.sum(col("rank") * col("log_low")),
        lit(0.0),
    )
    gauge_stats = ranked.groupBy("point_id").agg(
        F.count("*").alias("year_count"),
        (F.count("*") - nonzero_years).alias("zero_years"),
        avg("low").alias("mean_low"),
        F.min("low").alias("lowest_low"),
        avg("log_low").alias("centre"),
        try_divide(
            l2_numerator, nonzero_years * (nonzero_years - 1) * math.log(2)
        ).alias("scale"),
    )
    count = col("year_count")
    zero_years = col("zero_years")
    period = col("return_years")
    reduced_variate = _EULER_GAMMA + log(
        -log(1 - (count / period - zero_years) / (count - zero_years))
    )
    estimate = when(zero_years * period >= count, 0.0).otherwise(
        exp(col("centre") + col("scale") * reduced_variate)
    )
    return gauge_stats.withColumn(
        "return_years", explode(lit(list(return_years)))
    ).select(
        *(
            "point_id",
            "return_years",
            "year_count",
            "zero_years",
            "mean_low",
            "lowest_low",
        ),
        when(count >= min_years, estimate).alias("low_flow"),
    )


def compare_flow_to_normal(
    samples: DataFrame, history: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return each current daily flow with the historical median and its percentile rank for that time of year."""
    day_of_year = (dayofyear("date") % _DAYS_PER_YEAR).alias("day")
    historical = (
        _days(history)
        .dropna(subset=["point_id", "date"])
        .selectExpr("point_id", "date", "mean AS past")
    )
    current = _days(samples).selectExpr("point_id", "date", "mean AS flow")
    # Co-partition both inputs by point so the peer arrays, which repeat each flow many times, are never shuffled.
    by_day = repartition_by_keys(
        historical.unionByName(current, allowMissingColumns=True), "point_id"
    ).groupBy("point_id", day_of_year)
    seasonal_flows = (
        by_day.agg(
            expr("collect_list(past) flows"),
            expr("collect_list((date, flow)) FILTER (WHERE flow >= 0) now"),
        )
        .withColumn("shift", explode(sequence(lit(-within_days), lit(within_days))))
        .groupBy("point_id", pmod(col("day") + col("shift"), lit(_DAYS_PER_YEAR)))
        .agg(
            sort_array(flatten(collect_list("flows"))).alias("peers"),
            expr("first(now) FILTER (WHERE shift = 0) AS current"),
        )
    )
    rank_expr = "aggregate(peers, 0D, (below, peer) -> below + IF(abs(peer - flow) <= 1e-9, 0.5D, double(peer < flow)))"
    return seasonal_flows.select("point_id", "peers", inline("current")).selectExpr(
        "point_id",
        "date",
        "flow",
        "coalesce(array_size(peers), 0L) AS peer_count",
        "(get(peers, int((array_size(peers) - 1) / 2)) + get(peers, int(array_size(peers) / 2))) / 2 AS normal_flow",
        f"try_divide(100 * {rank_expr}, array_size(peers)) AS flow_percentile",
    )


def standardised_precipitation_index(
    monthly: DataFrame, spans: Sequence[int] = SPI_SCALE_MONTHS, min_peers: int = 10
) -> DataFrame:
    """Compute the standardised precipitation index for every gap-free window of ``spans`` months (McKee et al., 1993).

    A window's peers are the gauge's windows of the same length that end in the same month of the year. The index is the
    normal quantile of its rainfall total under a mixture of the peers' zero fraction and a gamma distribution fitted to
    their non-zero totals. It is null if fewer than ``min_peers`` totals are non-zero, or if those are all equal.
    """
    month_window = Window.partitionBy("point_id").orderBy(
        clock.months_since_origin("month_start")
    )
    frames = {span: month_window.rangeBetween(1 - span, 0) for span in spans}
    sums = {
        span: when(F.count("*").over(frame) == span, F.sum("rain").over(frame))
        for span, frame in frames.items()
    }
    by_span = monthly.withColumn(
        "sums", map_from_arrays(lit(list(sums)), array(*sums.values()))
    )
    rolling_totals = by_span.select(
        "point_id", "month_start", explode("sums").alias("span_months", "rain")
    ).dropna()

    peer_window = Window.partitionBy("point_id", "span_months", month("month_start"))
    nonzero_rain = expr("IF(rain > 0, rain, NULL)")
    with_stats = rolling_totals.withColumns(
        {
            "peer_count": F.count("*").over(peer_window),
            "wet_count": F.count(nonzero_rain).over(peer_window),
            "wet_mean": avg(nonzero_rain).over(peer_window),
            "varies": F.max(nonzero_rain).over(peer_window)
            - F.min(nonzero_rain).over(peer_window)
            > 1e-6,
        }
    )
    # Compute ln(mean) - mean(ln) from non-negative terms to avoid catastrophic cancellation when totals are similar.
    rel_deviation = nonzero_rain / col("wet_mean") - 1
    term = when(F.abs(rel_deviation) < 1e-4, rel_deviation**2 / 2).otherwise(
        rel_deviation - log(nonzero_rain / col("wet_mean"))
    )
    can_fit = col("varies") & (col("wet_count") >= min_peers)
    fitted = with_stats.withColumn("spread", avg(term).over(peer_window))
    fitted = fitted.withColumn("shape", when(can_fit, estimate_gamma_shape("spread")))

    cdf = gamma_cdf(col("shape"), col("shape") * col("rain") / col("wet_mean"))
    with_probability = fitted.withColumn(
        "chance", 1 - (1 - cdf) * col("wet_count") / col("peer_count")
    )
    spi = least(greatest(normal_quantile("chance"), lit(-_SPI_LIMIT)), lit(_SPI_LIMIT))
    with_spi = with_probability.withColumn("spi", when(can_fit, spi))
    return with_spi.select(
        "point_id", "span_months", "month_start", "rain", "peer_count", "spi"
    )
