"""Batch processing of a table of catalog searches and series read requests in a single job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lower,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from gaugespark.functions import clock, exact, text
from gaugespark.operators import catalog, resample
from gaugespark.operators.wide import pivot_reads
from gaugespark.reporting import write_report
from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.settings import SALT_BUCKETS
from gaugespark.sources.demand import (
    SLICING_KEY,
    SPAN_MINUTES,
    SliceDemand,
    span_index,
    materialize_with_period,
)
from gaugespark.sources.tables import Telemetry

_SETTING_COLUMNS = ("start_ts", "end_ts", "resample_code", "n_periods", "val_round")
_SERIES_KEY = ("request_id", "ext_site_id", "point_id")


@dataclass(frozen=True)
class LongReads:
    """Long-format results for valid requests, and the ``(request_id, verdict)`` of rejected requests."""

    rows: DataFrame
    rejected: DataFrame

    def report_rejected(self) -> LongReads:
        """Write a report of the rejected requests and their verdicts."""
        write_report(self.rejected, "reads_not_served")
        return self


@dataclass(frozen=True)
class WideReads(LongReads):
    """Wide-format results. ``clashes`` lists series whose multiple points prevented a valid request from being pivoted."""

    clashes: DataFrame

    def report_rejected(self) -> WideReads:
        """Write reports of the rejected requests and the conflicting series."""
        super().report_rejected()
        write_report(self.clashes, "reads_not_pivoted")
        return self


def validate_read_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, parse date strings into ``start_ts`` and ``end_ts``, and add a ``verdict`` column.

    The verdict is the first of ``bad_date``, ``bad_code``, ``bad_period`` or ``bad_round`` that applies,
    otherwise ``ok``. The parsed dates, step and rounding are set to null for rejected requests.
    """
    with_defaults = requests.withColumns(
        {
            "start_ts": clock.parse_date("from_date"),
            "end_ts": clock.parse_date("to_date"),
            "resample_code": coalesce("resample_code", lit(clock.DAILY.code)),
            "n_periods": coalesce("n_periods", lit(clock.DAILY.periods)),
            "val_round": coalesce("val_round", lit(resample.DEFAULT_DECIMALS)),
        }
    )
    has_invalid_date = expr(
        "(from_date IS NOT NULL AND start_ts IS NULL) OR (to_date IS NOT NULL AND end_ts IS NULL)"
    )
    verdict = (
        when(has_invalid_date, "bad_date")
        .when(~col("resample_code").isin(*clock.STEP_CODES), "bad_code")
        .when(col("n_periods") < 1, "bad_period")
        .when(~col("val_round").between(0, exact.MAX_DECIMALS), "bad_round")
        .otherwise("ok")
    )
    validated = with_defaults.withColumn("verdict", verdict)
    return validated.withColumns(
        {name: expr(f"IF(verdict = 'ok', {name}, NULL)") for name in _SETTING_COLUMNS}
    )


def look_up_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Join each request to the catalog rows matching its ``mtypes`` and ``ext_site_ids`` lists.

    A null list applies no filter, and an empty list matches nothing. To keep this an equi-join, each series
    is indexed under three join keys: its site, its mtype and "all". Each request uses the most selective key it can.
    The mtype and "all" keys are salted to avoid skew, because one mtype may cover much of the network.
    """
    num_salts = SALT_BUCKETS.of(requests.sparkSession)
    salt_sql = f"int(pmod(xxhash64(point_id), {num_salts}))"
    indexed_series = series.selectExpr(
        "*",
        f"stack(3, 'site', ext_site_id, 0, 'mtype', mtype, {salt_sql}, 'all', '', {salt_sql}) AS (_kind, _term, _salt)",
    )
    keyed_requests = (
        requests.withColumn("mtypes", transform("mtypes", lambda mtype: lower(mtype)))
        .selectExpr(
            "*",
            "CASE WHEN ext_site_ids IS NOT NULL THEN 'site' WHEN mtypes IS NOT NULL THEN 'mtype' ELSE 'all' END _kind",
            "explode(array_distinct(coalesce(ext_site_ids, mtypes, array('')))) AS _term",
        )
        .withColumn(
            "_salt",
            expr(f"explode(sequence(0, IF(_kind = 'site', 0, {num_salts - 1})))"),
        )
        .drop("ext_site_ids")
    )
    return (
        keyed_requests.join(indexed_series, ["_kind", "_term", "_salt"])
        .filter("mtypes IS NULL OR array_contains(mtypes, mtype)")
        .drop("_kind", "_term", "_salt", "mtypes")
    )


def serve_reads(telemetry: Telemetry, requests: DataFrame) -> LongReads:
    """Serve every valid request in long format, with the same results as :func:`~gaugespark.read_series`.

    Samples are never joined directly to requests, which would duplicate a frequently requested point's readings
    for every request. Instead, the source pre-aggregates the requested samples into time slices aligned with the
    requested steps, and each request aggregates the slices in its own period.
    """
    validated = validate_read_requests(requests)
    reads, period = materialize_with_period(
        plan_series_reads(validated, catalog.resolve_series(telemetry))
    )
    demand = SliceDemand.of_reads(reads, period)
    slices = materialize_as_table(telemetry.source.slices(demand))
    salted_slices = _replicate_slices_by_salt(slices)
    rows = _aggregate_buckets(
        _filter_by_min_count(
            _filter_overlapping_reads(reads, demand, slices, telemetry), salted_slices
        ),
        salted_slices,
    )
    return LongReads(
        rows, validated.filter("verdict != 'ok'").select("request_id", "verdict")
    )


def serve_wide_reads(telemetry: Telemetry, requests: DataFrame) -> WideReads:
    """Serve the requests whose ``wide`` flag is set and pivot the results to wide format."""
    long_reads = serve_reads(telemetry, requests.filter("wide"))
    rows, conflicts = pivot_reads(long_reads.rows)
    return WideReads(rows, long_reads.rejected, conflicts)


def plan_series_reads(validated_requests: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per valid request and matching series, with its step and slice lengths."""
    valid_requests = validated_requests.filter(
        "verdict = 'ok' AND (start_ts > end_ts) IS NOT TRUE"
    )
    periods = col("n_periods").cast("long")
    with_steps = valid_requests.select(
        *(
            "request_id",
            "mtypes",
            "ext_site_ids",
            "start_ts",
            "end_ts",
            "val_round",
            "min_count",
        ),
        (text.map_lookup("resample_code", clock.UNIT_MINUTES) * periods).alias(
            "step_minutes"
        ),
        (text.map_lookup("resample_code", clock.UNIT_MONTHS) * periods).alias(
            "step_months"
        ),
    )
    series_keys = series.select("ext_site_id", "mtype", "point_id")
    return look_up_series(
        with_steps.withColumn("slice_minutes", _slice_minutes()), series_keys
    )


def _slice_minutes() -> Column:
    """Return the greatest common divisor of the step and one day, so no slice straddles a bucket or period boundary."""
    day_minutes = clock.MINUTES_PER_DAY
    divisors = tuple(
        minutes for minutes in range(day_minutes, 0, -1) if day_minutes % minutes == 0
    )
    return expr(
        f"filter(array{divisors}, divisor -> coalesce(step_minutes, {day_minutes}) % divisor = 0)[0]"
    )


def _filter_overlapping_reads(
    reads: DataFrame, demand: SliceDemand, slices: DataFrame, telemetry: Telemetry
) -> DataFrame:
    """Keep reads whose record strictly overlaps the requested period, adding their salt and the span range to aggregate."""
    # Period bounds are midnights, so one second into a slice compares to them the same way as all its later readings.
    representative_ts = clock.minutes_to_timestamp("slice") + expr(
        "INTERVAL '1' SECOND * int(NOT at_midnight)"
    )
    extents = slices.groupBy(*SLICING_KEY, "salts").agg(
        F.min(representative_ts).alias("from_ts"),
        F.max(representative_ts).alias("to_ts"),
    )
    # There is at most one extent per demand row, so the demand's measured size determines whether to broadcast.
    with_extents = reads.join(
        broadcast(extents) if demand.is_small else extents, SLICING_KEY
    ).withColumns(
        {
            "salt": pmod(xxhash64("request_id"), "salts"),
            "first": clock.minutes_since_origin("start_ts"),
            "end": clock.minutes_since_origin("end_ts"),
            "first_span": span_index(greatest("start_ts", "from_ts")),
            "last_span": span_index(least("end_ts", "to_ts")),
        }
    )
    overlapping = with_extents.filter(
        "greatest(start_ts, from_ts) <= least(end_ts, to_ts)"
    )
    return resample.filter_strictly_overlapping(
        overlapping, telemetry, col("start_ts"), col("end_ts")
    )


def _replicate_slices_by_salt(slices: DataFrame) -> DataFrame:
    """Add each slice's span and month, and replicate it once per salt value of its point's reads."""
    return slices.withColumns(
        {
            "span": floor(col("slice") / SPAN_MINUTES),
            "month": clock.months_since_origin(clock.minutes_to_timestamp("slice")),
            "salt": expr("explode(sequence(0, salts - 1))"),
        }
    )


def _join_slices_in_period(reads: DataFrame, salted_slices: DataFrame) -> DataFrame:
    """Join each read to the slices in its period. ``bucket`` is the minute or month at which the slice's step starts."""
    minute_bucket = clock.floor_to_multiple(col("slice"), col("step_minutes"))
    month_bucket = clock.floor_to_multiple(col("month"), col("step_months"))
    return (
        reads.withColumn("span", explode(sequence("first_span", "last_span")))
        .join(salted_slices, [*SLICING_KEY, "span", "salt"])
        .filter(
            "(slice < first OR slice > end OR IF(slice = end, NOT at_midnight, is_copy)) IS NOT TRUE"
        )
        .withColumn("bucket", coalesce(minute_bucket, month_bucket))
    )


def _filter_by_min_count(reads: DataFrame, salted_slices: DataFrame) -> DataFrame:
    """Keep reads with at least ``min_count`` non-empty buckets. Buckets are only counted for reads that set a minimum."""
    non_empty_slices = _join_slices_in_period(
        reads.filter("min_count > 0"), salted_slices.filter("value_count > 0")
    )
    bucket_counts = non_empty_slices.groupBy(*_SERIES_KEY).agg(
        count_distinct("bucket").alias("filled")
    )
    return reads.join(bucket_counts, list(_SERIES_KEY), "left").filter(
        "coalesce(filled, 0) >= coalesce(min_count, 0)"
    )


def _aggregate_buckets(reads: DataFrame, salted_slices: DataFrame) -> DataFrame:
    """Aggregate the slices in each read's period into buckets of the requested step."""
    group_keys = (
        *_SERIES_KEY,
        "mtype",
        "val_round",
        isnull("step_months").alias("by_minutes"),
        "bucket",
    )
    aggregated = (
        _join_slices_in_period(reads, salted_slices)
        .groupBy(*group_keys)
        .agg(*exact.merge_partial_sums())
    )
    return aggregated.withColumn("rule", resample.aggregation_rule_for_mtype()).select(
        "request_id",
        "ext_site_id",
        "mtype",
        "point_id",
        when(col("by_minutes"), clock.minutes_to_timestamp("bucket"))
        .otherwise(clock.month_start("bucket"))
        .alias("ts"),
        resample.sum_or_mean("val_round").alias("value"),
    )
