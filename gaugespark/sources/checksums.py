"""Checksum-based detection of the days on which two copies of the samples differ, without joining their rows.

Each copy is aggregated at its source to a ``checksum`` per ``point_id`` and ``day`` that ignores row order but counts
duplicates. Spark hashes every reading. Database servers share no hash function with Spark, so they sum each value
times a pseudorandom weight based on its second of the day, and Spark applies the same arithmetic to the other copy.

The weighted sum detects any single reading that is inserted, deleted, updated or moved, and any two that swap values.
Multiple changes on one day can cancel out, but only by chance. It does not detect a move within the same second, a
change smaller than 1e-9, or a change between two values that are both above 1e9 or both below -1e9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    shiftright,
    try_sum,
    xxhash64,
)

from gaugespark.functions import clock
from gaugespark.sources.dialects import Dialect
from gaugespark.sources.pushdown import bucket_number

POINT_DAY_KEY = ["point_id", "day"]

# The weight of the nth second of a day is _FACTOR * n * n modulo _PRIME. All weights are distinct and nonzero.
_PRIME, _FACTOR = 999_983, 618_033

# Even codes encode readings in units of 1e-9. Odd codes are sentinels for null and out-of-range values.
_VALUE_CODE_SQL = """CASE
    WHEN reading IS NULL THEN 1 WHEN reading >= 1E9 THEN 3 WHEN reading <= -1E9 THEN 5
    ELSE 2 * CAST(FLOOR(reading * 1E9 + 5E-1) AS BIGINT)
    END"""
_TICK_HASH_SQL = f"tick * tick * {_FACTOR}"
_CHECKSUM_TERMS = (
    f"{_VALUE_CODE_SQL} AS code",
    f"{_TICK_HASH_SQL} - CAST(FLOOR({_TICK_HASH_SQL} / {_PRIME}E0) AS BIGINT) * {_PRIME} AS weight",
)
_CHECKSUM_AGGREGATES = {
    "held": "SUM(CAST(1 AS BIGINT))",
    "weights": "SUM(weight)",
    "weighted": "SUM(CAST(CAST(code AS DECIMAL(19, 0)) * CAST(weight AS DECIMAL(7, 0)) AS DECIMAL(31, 0)))",
}


def compute_hashed_checksums(samples: DataFrame) -> DataFrame:
    """Compute checksums from a 64-bit hash of each reading's exact timestamp and value."""
    digest = xxhash64("ts", "value")
    checksum = concat_ws(
        ":", count("*"), bit_xor(digest), try_sum(shiftright(digest, 32))
    )
    return samples.groupBy("point_id", clock.day_of("ts").alias("day")).agg(
        checksum.alias("checksum")
    )


def build_weighted_sums_query(
    dialect: Dialect, point_col: str, time_col: str, value_col: str, from_clause: str
) -> str:
    """Build the SQL query for weighted sums per point and day. ``from_clause`` is a table name plus any filters."""
    day_expr = bucket_number(dialect, clock.DAILY, time_col)
    readings_sql = f"SELECT {point_col} AS point_key, {day_expr} AS day_key, {', '.join(_build_input_expressions(dialect, time_col, value_col))} FROM {from_clause}"
    terms_sql = f"SELECT point_key, day_key, {', '.join(_CHECKSUM_TERMS)} FROM ({readings_sql}) readings"
    sums_sql = ", ".join(
        f"{agg_sql} AS {name}" for name, agg_sql in _CHECKSUM_AGGREGATES.items()
    )
    return f"SELECT point_key, day_key, {sums_sql} FROM ({terms_sql}) terms GROUP BY point_key, day_key"


def checksums_from_sums(sums_df: DataFrame) -> DataFrame:
    """Convert the result of the :func:`build_weighted_sums_query` query to checksums."""
    return sums_df.select(
        col("point_key").cast("long").alias("point_id"),
        clock.day_of(clock.DAILY.start("day_key")).alias("day"),
        concat_ws(
            ":", *(col(name).cast("decimal(38, 0)") for name in _CHECKSUM_AGGREGATES)
        ).alias("checksum"),
    )


def compute_weighted_checksums(samples: DataFrame) -> DataFrame:
    """Compute in Spark the checksums that a database server would return for these samples."""
    keyed_df = samples.withColumns(
        {"point_key": col("point_id"), "day_key": clock.DAILY.bucket("ts")}
    )
    terms_df = keyed_df.selectExpr(
        "point_key", "day_key", *_build_input_expressions(Dialect(), "ts", "value")
    ).selectExpr("*", *_CHECKSUM_TERMS)
    sum_aggs = (
        expr(agg_sql).alias(name) for name, agg_sql in _CHECKSUM_AGGREGATES.items()
    )
    return checksums_from_sums(terms_df.groupBy("point_key", "day_key").agg(*sum_aggs))


def find_mismatched_days(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each ``point_id`` and ``day`` whose checksum differs or is missing on one side."""
    grouped = (
        left_df.unionByName(right_df)
        .dropna(subset=POINT_DAY_KEY)
        .groupBy(*POINT_DAY_KEY)
    )
    compared_df = grouped.agg(
        expr("count(*) = 2 AND min(checksum) = max(checksum) AS agree")
    )
    return compared_df.filter("NOT agree").select(*POINT_DAY_KEY)


def get_monthly_time_ranges(days: DataFrame) -> DataFrame:
    """Return the ``start_ts`` to ``end_ts`` range that covers all ``days`` of each point and ``month``."""
    return days.groupBy("point_id", clock.month_of("day").alias("month")).agg(
        expr("CAST(min(day) AS timestamp_ntz) AS start_ts"),
        expr(
            "CAST(max(day) AS timestamp_ntz) + INTERVAL '23:59:59.999999' HOUR TO SECOND AS end_ts"
        ),
    )


def _build_input_expressions(
    dialect: Dialect, time_col: str, value_col: str
) -> tuple[str, str]:
    hour, minute, second = (
        dialect.part(unit, time_col) for unit in ("HOUR", "MINUTE", "SECOND")
    )
    second_of_day = (
        f"CAST({hour} * 3600 + {minute} * 60 + FLOOR({second}) + 1 AS BIGINT)"
    )
    return f"{value_col} * 1E0 AS reading", f"{second_of_day} AS tick"
