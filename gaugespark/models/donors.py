"""Impute long gaps in daily flow records from correlated donor gauges.

Comparing all pairs of gauges would be quadratic. Instead, each gauge's hydrograph is hashed per month using
random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002), so similar gauges tend to share a bucket.
Gauges in a bucket are paired with one high-coverage member, which keeps the number of candidate pairs linear. Each
pair is then evaluated exactly, by regression on the days around the gap that both gauges measured.

Gaps with unfilled days get a second pass that probes additional hash tables, restricted to gauges with data in the
months of those days. Only a few donors are sampled per bucket, so candidates per gap do not grow with the network.

Every table here does grow with the network, so joins use shuffle hints. Spark's size estimates ignore rows exploded
into days or hashes, and it would otherwise collect the largest tables on the driver for a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    max_by,
    min_by,
    pmod,
    regr_intercept,
    regr_slope,
    row_number,
    size,
    struct,
    trunc,
    var_pop,
    xxhash64,
)

from gaugespark.operators import catalog
from gaugespark.operators.calendars import fill_calendar
from gaugespark.operators.resample import read_non_null_values
from gaugespark.scaling.joins import join_lookup, with_group_aggregates
from gaugespark.scaling.lineage import materialize, materialize_with_metrics
from gaugespark.scaling.tasks import repartition_by_keys, estimate_partitions_from_rows
from gaugespark.sources.tables import Telemetry

# Short hashes find matches in a small network; long ones separate gauges in a large one. They total 64 hyperplanes.
_HASH_BITS = (2, 4, 6, 8, 10, 14, 20)
# Second-pass hash lengths. The zero-bit hash matches any gauge, as hashes are unreliable with few days per month.
_PROBE_BITS = (0, 2, 3, 4, 5, 6, 8, 9, 11, 16)
# Second-pass limits: donors sampled per bucket, and candidates per gap for each month with unfilled days.
_BUCKET_OFFERS, _MONTH_TRIES = 8, 40
# Lower bound on a donor's error variance in log flow.
_NOISE_FLOOR = 1e-6

_DAY_KEY = ["point_id", "date"]
_GAP_KEY = ["point_id", "gap_start", "gap_days"]


def fill_flow_gaps(telemetry: Telemetry) -> DataFrame:
    """Apply :func:`fill_from_donors` to every flow series, treating a point listed under two ids as one gauge."""
    daily_flows = repartition_by_keys(
        read_non_null_values(telemetry, catalog.FLOW).select(*_DAY_KEY, "value"),
        "point_id",
    )
    filled = fill_from_donors(
        daily_flows.groupBy(*_DAY_KEY).agg(F.max("value").alias("value"))
    )
    return catalog.label_points(
        _hint_shuffle_join(filled), catalog.resolve_series(telemetry, catalog.FLOW)
    ).drop("mtype")


def fill_from_donors(
    days: DataFrame,
    short_gap_days: int = 7,
    context_days: int = 120,
    min_shared_days: int = 30,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Expand daily flows ``(point_id, date, value)`` to a full calendar and fill gaps, with a ``status`` per day.

    Days are ``measured``, ``interpolated`` across a short gap, estimated from a ``donor``, or ``missing``.
    Negative flows are faults and are treated as gaps. A donor estimate is the log-space mean of the predictions
    from all qualifying donors, weighted heavily towards the best one, which ``donor_point_id`` and ``correlation``
    describe. Donors are evaluated on the ``context_days`` before and after the gap.
    """
    calendar = materialize(
        fill_calendar(days.filter("value >= 0"), ["point_id"], "value")
    )
    flowing = calendar.filter("gap_days = 0 AND value > 0").select(
        "point_id", "date", log("value").alias("log_flow")
    )
    gaps = calendar.filter(
        (col("gap_days") > short_gap_days) & (col("date") == col("gap_start"))
    ).select(
        *_GAP_KEY,
        date_sub("gap_start", context_days).alias("first"),
        date_add("gap_start", col("gap_days") + context_days - 1).alias("last"),
    )
    gap_months = _explode_months(gaps)
    candidates = (
        gap_months.join(
            _hint_shuffle_join(similar_gauges(flowing)), ["point_id", "month"]
        )
        .drop("month")
        .distinct()
    )
    donor_fits = materialize(
        _fit_donor_regressions(candidates, flowing, min_shared_days, min_correlation)
    )

    covered_days = _hint_shuffle_join(
        donor_fits.select("point_id", explode("offers.date").alias("date"))
    )
    unfilled_days = materialize(
        calendar.filter(col("gap_days") > short_gap_days).join(
            covered_days, _DAY_KEY, "left_anti"
        )
    )
    if not unfilled_days.isEmpty():
        extra_candidates = find_candidate_donors(
            unfilled_days, gap_months, flowing
        ).join(_hint_shuffle_join(gaps), _GAP_KEY)
        donor_fits = donor_fits.unionByName(
            _fit_donor_regressions(
                extra_candidates, flowing, min_shared_days, min_correlation
            )
        )
    return calendar.join(
        _hint_shuffle_join(_blend_donor_estimates(donor_fits)), _DAY_KEY, "left"
    ).selectExpr(
        "point_id",
        "date",
        f"IF(gap_days <= {short_gap_days}, value, estimate) AS flow",
        f"""CASE WHEN gap_days = 0 THEN 'measured' WHEN gap_days <= {short_gap_days} THEN 'interpolated'
                 WHEN estimate IS NOT NULL THEN 'donor' ELSE 'missing' END AS status""",
        "best.donor_point_id",
        "best.correlation",
    )


def _hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast."""
    return rows.hint("merge")


def _explode_months(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``month`` between its ``first`` and ``last`` dates."""
    return rows.withColumn(
        "month",
        expr("explode(sequence(trunc(first, 'month'), last, INTERVAL 1 MONTH))"),
    )


def _fit_donor_regressions(
    candidates: DataFrame,
    flowing: DataFrame,
    min_shared_days: int,
    min_correlation: float,
) -> DataFrame:
    """Regress each gap's gauge on each candidate donor and return the fits that meet the thresholds.

    ``offers`` holds the donor's dates and log flows within the gap.
    """
    # Each candidate explodes into hundreds of rows, so size partitions by that row count rather than by input bytes.
    candidates, metrics = materialize_with_metrics(
        candidates, days=F.sum(datediff("last", "first") + 1)
    )
    num_partitions = estimate_partitions_from_rows(
        candidates.sparkSession, metrics["days"] or 0
    )
    # Join flows as monthly arrays, and explode them into days only in the task that fits the regression.
    by_month = flowing.groupBy("point_id", trunc("date", "month").alias("month"))
    monthly_arrays = by_month.agg(
        expr("sort_array(collect_list((date, log_flow))) AS days")
    )
    flows = _hint_shuffle_join(
        monthly_arrays.select("point_id", "month", "days.date", "days.log_flow")
    )
    paired = (
        _explode_months(candidates)
        .join(
            flows.toDF("donor_point_id", "month", "date", "x"),
            ["donor_point_id", "month"],
        )
        .repartition(num_partitions, "point_id", "month")
        .join(
            flows.toDF("point_id", "month", "own_dates", "own_flows"),
            ["point_id", "month"],
            "left",
        )
        .repartition(num_partitions, *_GAP_KEY)
        .select(
            *candidates.columns,
            "own_dates",
            "own_flows",
            inline(arrays_zip("date", "x")),
        )
        .filter("date BETWEEN first AND last")
        .withColumn(
            "y", expr("get(own_flows, int(array_position(own_dates, date)) - 1)")
        )
    )
    fits = paired.groupBy(*_GAP_KEY, "donor_point_id").agg(
        count("y").alias("shared_days"),
        regr_intercept("y", "x").alias("intercept"),
        regr_slope("y", "x").alias("slope"),
        expr(
            "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x))) AS correlation"
        ),
        var_pop("y").alias("variance"),
        expr(
            "collect_list((date, x)) FILTER (WHERE datediff(date, gap_start) BETWEEN 0 AND gap_days - 1) offers"
        ),
    )
    return fits.filter(
        (col("shared_days") >= min_shared_days)
        & (col("correlation") >= min_correlation)
    )


def find_candidate_donors(
    unfilled_days: DataFrame, gap_months: DataFrame, flowing: DataFrame
) -> DataFrame:
    """Pair gaps with gauges that have data on their unfilled days, ranked by hash similarity in nearby months."""

    def build_day_bitmasks(
        days: DataFrame, key: Sequence[str], mask_col: str
    ) -> DataFrame:
        mask = expr(f"bit_or(shiftleft(1L, day(date))) AS {mask_col}")
        return days.groupBy(*key, trunc("date", "month").alias("open_month")).agg(mask)

    bucket_key = ["open_month", "month", "hash"]
    hashed = _hash_gauge_months(flowing, _PROBE_BITS, seed=1)
    gap_masks = build_day_bitmasks(unfilled_days, _GAP_KEY, "open").join(
        _hint_shuffle_join(gap_months.select(*_GAP_KEY, "month")), _GAP_KEY
    )
    probes = materialize(
        gap_masks.join(
            _hint_shuffle_join(hashed.drop("coverage")), ["point_id", "month"]
        )
    )

    # The date range bounds the number of month pairs, and therefore the number of buckets per gauge.
    bucketed = join_lookup(
        hashed, probes.select("month", "open_month").distinct(), ["month"]
    )
    available = bucketed.join(
        _hint_shuffle_join(build_day_bitmasks(flowing, ["point_id"], "present")),
        ["point_id", "open_month"],
    )
    sample_window = Window.partitionBy(*bucket_key).orderBy(
        (_weighted_sample_key(bucket_key) / bit_count("present")).desc(), "point_id"
    )
    sampled = available.withColumn("place", row_number().over(sample_window)).filter(
        col("place") <= _BUCKET_OFFERS
    )
    donors = sampled.select(
        *bucket_key, "present", col("point_id").alias("donor_point_id")
    )

    matches = join_lookup(probes, donors, bucket_key).filter(
        "donor_point_id != point_id AND (open & present) != 0"
    )
    # Hashes have a leading 1 bit, so log2 approximates the number of hyperplanes on which two gauges agree.
    scored = matches.groupBy(*_GAP_KEY, "open_month", "donor_point_id").agg(
        F.sum(floor(log2("hash"))).alias("planes")
    )
    similarity_window = Window.partitionBy(*_GAP_KEY, "open_month").orderBy(
        desc("planes"), "donor_point_id"
    )
    top_candidates = scored.withColumn(
        "place", row_number().over(similarity_window)
    ).filter(col("place") <= _MONTH_TRIES)
    return top_candidates.select(*_GAP_KEY, "donor_point_id").distinct()


def _blend_donor_estimates(fits: DataFrame) -> DataFrame:
    """Return one estimate per missing day, weighting each donor by the inverse square of its error variance."""
    weight = (
        greatest(col("variance") * (1 - col("correlation") ** 2), lit(_NOISE_FLOOR))
        ** -2
    )
    by_day = fits.select("*", inline("offers")).groupBy("point_id", "date")
    return by_day.agg(
        exp(F.sum(weight * expr("intercept + slope * x")) / F.sum(weight)).alias(
            "estimate"
        ),
        F.max(struct("correlation", "donor_point_id")).alias("best"),
    )


def similar_gauges(flowing: DataFrame) -> DataFrame:
    """Return ``(point_id, month, donor_point_id)`` for gauges whose log flows share an LSH bucket in that month."""
    bucket_key = ["month", "hash"]
    representatives = {
        "won": max_by("point_id", _weighted_sample_key(bucket_key)),
        "lost": min_by("point_id", _weighted_sample_key(bucket_key)),
    }
    hashed = _hint_shuffle_join(_hash_gauge_months(flowing, _HASH_BITS, seed=0))
    matched = with_group_aggregates(hashed, bucket_key, representatives).filter(
        "won != lost"
    )
    return matched.selectExpr(
        "point_id", "month", "IF(point_id = won, lost, won) AS donor_point_id"
    )


def _weighted_sample_key(bucket_key: Sequence[str]) -> Column:
    """Return a coverage-weighted sampling key that favours long records but varies the donors across buckets."""
    uniform = (pmod(xxhash64("point_id", *bucket_key), lit(2**52)) + 1) / 2**52
    return log(uniform) / col("coverage") ** 2


def _hash_gauge_months(flowing: DataFrame, bits: Sequence[int], seed: int) -> DataFrame:
    """Compute one ``hash`` of each bit length per gauge and ``month``, with the gauge's ``coverage`` in days."""
    day_struct = struct(xxhash64("date", lit(seed)).alias("planes"), "log_flow")
    gauge_months = (
        flowing.groupBy("point_id", trunc("date", "month").alias("month"))
        .agg(collect_list(day_struct).alias("days"), avg("log_flow").alias("mean"))
        .withColumn(
            "coverage", F.sum(size("days")).over(Window.partitionBy("point_id"))
        )
    )
    # Each bit is the sign of the month's mean-centred log flows projected onto a random hyperplane's normal.
    bit_expr = "aggregate(days, 0D, (sum, day) -> sum + (bit_get(day.planes, plane) - 0.5D) * (day.log_flow - mean)) > 0"
    hash_exprs = ", ".join(
        (
            f"aggregate(sequence({start}, {end - 1}), 1, (hash, plane) -> 2 * hash + int({bit_expr}))"
            if end > start
            else "1"
        )
        for start, end in pairwise(accumulate(bits, initial=0))
    )
    return materialize(
        gauge_months.selectExpr(
            "point_id", "month", "coverage", f"explode(array({hash_exprs})) AS hash"
        )
    )
