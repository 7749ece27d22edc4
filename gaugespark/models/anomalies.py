"""Daily anomaly scores for each sensor, measured against its own baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    log10,
    median,
    percentile,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from gaugespark.functions import clock, finite_or_null, text
from gaugespark.functions.seasons import fit_seasonal_curve
from gaugespark.operators import catalog
from gaugespark.operators.quality import FAULT_CODES
from gaugespark.scaling.joins import with_group_aggregates
from gaugespark.scaling.lineage import materialize, materialize_with_metrics
from gaugespark.scaling.tasks import repartition_by_keys, estimate_partitions_from_rows
from gaugespark.sources.tables import Telemetry

# Minimum daily score that warrants a site visit. A definite fault scores twice this value.
VISIT_SCORE_THRESHOLD = 5.0

_QUARTER_COLUMNS = [f"quarter_{number}" for number in range(4)]
_DEVIATION_COLUMNS = ("level", "spike", "cycle")
# Weight of the mtype-level prior, expressed in days of a point's own history.
_PRIOR_DAYS = 3
# Rainfall and rain-driven measurements vary by orders of magnitude, so they are compared on a log scale in these units.
_FLASHY_MTYPE_SCALES = {catalog.RAINFALL: 0.1, catalog.FLOW: 0.01, "turbidity": 0.1}


def sensor_anomaly_scores(
    telemetry: Telemetry, fault_codes: Sequence[float] = FAULT_CODES
) -> DataFrame:
    """Return a score per fault type, the maximum score and a diagnosis for each point and day with samples.

    Each point's daily cycle, smooth seasonal curve and typical spread are estimated with methods that are robust to
    the faults themselves. The shorter a point's history, the more its spread is shrunk towards that of other points
    with the same mtype. A score of 1 is the upper limit of the normal range.

    * ``level``: the daily mean, adjusted for the hours sampled, deviates from the seasonal curve.
    * ``spike``: the daily minimum or maximum stands out from those of both adjacent days.
    * ``cycle``: the intraday profile differs from the typical daily cycle.
    * ``stuck``: the day is part of a run of identical readings that is improbably long for this sensor.
    * ``dropout``: the fraction of rows with missing values is higher than usual.
    * ``fault_code``: the logger itself reported a failure.
    """
    profiles = repartition_by_keys(
        _build_daily_profiles(telemetry.samples, fault_codes), "point_id"
    )
    daily_df = profiles.join(
        catalog.point_mtypes(telemetry).hint("shuffle_hash"), "point_id", "left"
    )
    unit = text.map_lookup("mtype", _FLASHY_MTYPE_SCALES)
    rescaled = daily_df.withColumns(
        {
            name: coalesce(asinh(col(name) / unit), col(name))
            for name in ("low", "high", *_QUARTER_COLUMNS)
        }
    )
    null_rate = col("nulls") / col("rows")
    scores = {
        name: try_divide(name, f"usual_{name}") for name in _DEVIATION_COLUMNS
    } | {
        "stuck": _flatline_score(),
        "dropout": (null_rate - median(null_rate).over(_point_window()))
        * 2
        * least("rows", lit(VISIT_SCORE_THRESHOLD)),
        "fault_code": when(
            col("rows") > col("readings") + col("nulls"), 2 * VISIT_SCORE_THRESHOLD
        ),
    }
    scored = _with_typical_deviations(
        _with_deviations(_with_spikes_and_repeats(rescaled))
    ).select(
        "point_id",
        "mtype",
        "date",
        col("readings").alias("reading_count"),
        *(
            greatest(score, lit(0.0)).alias(f"{name}_score")
            for name, score in scores.items()
        ),
    )
    top_fault = greatest(
        *(expr(f"({name}_score AS score, '{name}' AS fault)") for name in scores)
    )
    needs_visit = top_fault.score >= VISIT_SCORE_THRESHOLD
    # A failing sensor also deviates in level and cycle, so specific faults take precedence over the highest score.
    specific_faults = (
        when(col(f"{name}_score") >= VISIT_SCORE_THRESHOLD, name)
        for name in ("fault_code", "stuck", "dropout")
    )
    likely_fault = coalesce(*specific_faults, when(needs_visit, top_fault.fault))
    return scored.withColumns(
        {
            "score": top_fault.score,
            "needs_visit": needs_visit,
            "likely_fault": likely_fault,
        }
    )


def _point_window(*extra_keys: str | Column) -> WindowSpec:
    return Window.partitionBy("point_id", *extra_keys)


def _build_daily_profiles(
    samples: DataFrame, fault_codes: Sequence[float]
) -> DataFrame:
    """Aggregate to one row per point and day, so downstream data per point is bounded by the number of days."""
    cleaned = samples.select(
        "point_id",
        clock.day_of("ts").alias("date"),
        expr("hour(ts) div 6 AS quarter"),
        isnull(finite_or_null("value")).alias("is_null"),
        when(~col("value").isin(list(fault_codes)), finite_or_null("value")).alias(
            "value"
        ),
    )
    return cleaned.groupBy("point_id", "date").agg(
        count("*").alias("rows"),
        count_if("is_null").alias("nulls"),
        count("value").alias("readings"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *(
            expr(f"avg(IF(quarter = {number}, value, NULL)) AS {name}")
            for number, name in enumerate(_QUARTER_COLUMNS)
        ),
    )


def _with_spikes_and_repeats(daily_df: DataFrame) -> DataFrame:
    """Add ``spike`` and the number of repeated readings, both per day and per run of constant days."""
    date_window = _point_window().orderBy("date")
    low, high = col("low"), col("high")
    adjacent_lows, adjacent_highs = (
        [lag(name).over(date_window), lead(name).over(date_window)]
        for name in ("low", "high")
    )
    with_spikes = daily_df.withColumns(
        {
            "spike": coalesce(
                greatest(high - greatest(*adjacent_highs), least(*adjacent_lows) - low),
                high - low,
            ),
            "unchanged": (
                (low == high) & (adjacent_lows[0] == low) & (adjacent_highs[0] == low)
            ).eqNullSafe(True),
        }
    )
    # Constant readings are normal at zero for a rain gauge or light sensor, and at any level for a storage gauge.
    is_idle = (low == 0) | col("mtype").eqNullSafe(catalog.RAINFALL_DEPTH)
    repeats = when(
        (low == high) & ~is_idle, col("readings") - 1 + col("unchanged").cast("int")
    ).otherwise(0)
    with_runs = with_spikes.withColumns(
        {"repeats": repeats, "run": count_if(~col("unchanged")).over(date_window)}
    )
    return with_runs.withColumn(
        "run_repeats", F.sum("repeats").over(_point_window("run"))
    )


def _with_deviations(daily_df: DataFrame) -> DataFrame:
    """Add ``level`` and ``cycle``: each day's deviations from the point's baselines, in the sensor's units."""
    # Null unless all four quarters have samples, so the daily cycle is estimated from complete days only.
    full_day_mean = sum(map(col, _QUARTER_COLUMNS)) / len(_QUARTER_COLUMNS)
    cycle_offsets = {
        name: zeroifnull(median(col(name) - full_day_mean).over(_point_window()))
        for name in _QUARTER_COLUMNS
    }
    adjusted = daily_df.withColumns(
        {name: col(name) - offset for name, offset in cycle_offsets.items()}
    )
    mean = try_divide(
        sum(map(zeroifnull, _QUARTER_COLUMNS)),
        sum(isnotnull(name).cast("int") for name in _QUARTER_COLUMNS),
    )
    with_cycle = adjusted.withColumns(
        {"mean": mean, "cycle": greatest(*_QUARTER_COLUMNS) - least(*_QUARTER_COLUMNS)}
    )
    day_struct = struct(
        unix_date("date").alias("day_no"),
        *with_cycle.drop("point_id", *_QUARTER_COLUMNS).columns,
    )
    point_series = with_cycle.groupBy("point_id").agg(
        sort_array(collect_list(day_struct)).alias("day")
    )
    with_baseline = point_series.withColumn(
        "norm", fit_seasonal_curve(col("day.day_no"), col("day.mean"))
    )
    exploded = with_baseline.select("point_id", inline(arrays_zip("day", "norm")))
    return exploded.selectExpr(
        "point_id", "day.*", "norm", "abs(day.mean - norm) AS level"
    )


def _with_typical_deviations(daily_df: DataFrame) -> DataFrame:
    """Add a ``usual_`` scale for each deviation: a weighted geometric mean of the point's and its mtype's scales.

    The point's scale is twice the upper quartile of its non-zero deviations, capped at six times their median for
    robustness to prolonged faults. If no point of the mtype has more than ``_PRIOR_DAYS`` days, the prior falls back
    to a tenth of the point's baseline level.
    """
    materialized, metrics = materialize_with_metrics(daily_df, days=count("*"))
    point_aggs = [median(F.abs("norm")).alias("size")]
    pooled_aggs = {}
    scale_cols = []
    for name in _DEVIATION_COLUMNS:
        deviation = when(col(name) > 1e-9, col(name))
        num_days = col(f"days_{name}")
        scale = col(name)
        quartiles = percentile(deviation, [0.5, 0.75])
        point_aggs += [
            count(deviation).alias(f"days_{name}"),
            least(6 * quartiles[0], 2 * quartiles[1]).alias(name),
        ]
        pooled_aggs[f"pooled_{name}"] = avg(when(num_days > _PRIOR_DAYS, log(scale)))
        prior = coalesce(f"pooled_{name}", log(col("size") / 10), lit(0.0))
        smoothed_log_scale = (
            num_days * zeroifnull(log(scale)) + _PRIOR_DAYS * prior
        ) / (num_days + _PRIOR_DAYS)
        scale_cols.append(exp(smoothed_log_scale).alias(f"usual_{name}"))
    point_stats = materialize(
        materialized.groupBy("point_id", coalesce("mtype", lit("")).alias("mtype")).agg(
            *point_aggs
        )
    )
    scales = with_group_aggregates(point_stats, ["mtype"], pooled_aggs).select(
        "point_id", *scale_cols
    )
    repartitioned = materialized.repartition(
        estimate_partitions_from_rows(daily_df.sparkSession, metrics["days"]),
        "point_id",
    )
    return repartitioned.join(scales.hint("shuffle_hash"), "point_id")


def _flatline_score() -> Column:
    """Score a run by its negative log probability (base 100), given the repeat rate in the point's other readings."""
    run_repeats = col("run_repeats")
    repeat_prob = (F.sum("repeats").over(_point_window()) - run_repeats + 1) / (
        F.sum("readings").over(_point_window()) - run_repeats + 2
    )
    return -run_repeats * log10(greatest(repeat_prob, lit(0.1))) / 2
