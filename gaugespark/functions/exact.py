"""Exact sums and means of readings, independent of row order and partitioning.

Each reading is treated as a decimal with scale 9. Summing doubles would round ties in a mean nondeterministically,
and casting every reading to decimal is slow. A sum is therefore stored as partial aggregates:

``value_count``
    the number of finite readings;
``thousandths``
    a 64-bit sum of the readings below one million with at most three decimal places (nearly all readings);
``billionths``
    a decimal sum of the remaining readings, null if there are none;
``outsized``
    a floating-point sum of readings that overflow the decimal type, such as the fault code 3.4e38, null if none.

Partial sums merge by addition, so hours roll up into days, and batches into totals, without loss of precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, when

from gaugespark.functions import ColumnOrName, column

SUM_PART_COLUMNS = ("value_count", "thousandths", "billionths", "outsized")
MAX_DECIMALS = 9

# Readings of at least this magnitude have no fractional digits and overflow the decimal type.
OVERFLOW_THRESHOLD = 1e18
_MAX_DECIMAL_VALUE = 9.99999999999999e17
_DECIMAL_TYPE = "decimal(27, 9)"

_SUM_BILLIONTHS_SQL = (
    "(coalesce(billionths, 0) + cast(thousandths AS decimal(20, 0)) * 1000000)"
)
_SUM_DOUBLE_SQL = "(coalesce(outsized, 0) + thousandths / 1e3 + coalesce(cast(billionths AS double), 0) / 1e9)"


def _fits_thousandths_sql(value: str) -> str:
    return f"(abs({value}) < 1e6 AND rint({value} * 1e3) / 1e3 = {value})"


def _to_billionths_sql(value: str) -> str:
    return f"cast(cast({value} AS {_DECIMAL_TYPE}) * 1000000000 AS decimal(28, 0))"


def partial_sum_aggs(value_col: str = "value") -> list[Column]:
    """Return aggregate expressions for the partial sums of ``value_col``, ignoring null and non-finite values."""
    magnitude = f"abs({value_col})"
    fits_thousandths = _fits_thousandths_sql(value_col)
    is_finite = f"{magnitude} < double('inf')"
    billionths = _to_billionths_sql(value_col)
    return [
        expr(f"count(IF({is_finite}, 1, NULL)) AS value_count"),
        expr(
            f"sum(IF({fits_thousandths}, cast(rint({value_col} * 1e3) AS bigint), 0)) AS thousandths"
        ),
        expr(
            f"sum(IF(NOT {fits_thousandths} AND {magnitude} < {OVERFLOW_THRESHOLD}, {billionths}, NULL)) AS billionths"
        ),
        expr(
            f"sum(IF({magnitude} >= {OVERFLOW_THRESHOLD} AND {is_finite}, {value_col}, NULL)) AS outsized"
        ),
    ]


def partial_sum_aggs_from_totals(
    count_col: str, billionths_col: str, repeated_col: str
) -> list[Column]:
    """Return aggregate expressions for the partial sums of pre-aggregated rows of ``count_col`` readings each.

    A row's readings either sum to ``billionths_col`` or all equal ``repeated_col``. The other column is null.
    """
    magnitude = f"abs({repeated_col})"
    is_finite = f"{magnitude} < double('inf')"
    return [
        expr(
            f"sum(IF({repeated_col} IS NULL OR {is_finite}, {count_col}, 0)) AS value_count"
        ),
        lit(0).cast("long").alias("thousandths"),
        expr(
            f"sum(IF({magnitude} < {OVERFLOW_THRESHOLD}, {_to_billionths_sql(repeated_col)} * {count_col}, {billionths_col})) AS billionths"
        ),
        expr(
            f"sum(IF({magnitude} >= {OVERFLOW_THRESHOLD} AND {is_finite}, {repeated_col} * {count_col}, NULL)) AS outsized"
        ),
    ]


def merge_partial_sums() -> list[Column]:
    """Return aggregate expressions that merge previously computed partial sums."""
    return [F.sum(col_name).alias(col_name) for col_name in SUM_PART_COLUMNS]


def total() -> Column:
    """Combine the partial sums into a total, as the nearest double; null if there are no readings."""
    return expr(f"""
        CASE WHEN value_count = 0 THEN NULL
             WHEN outsized IS NOT NULL THEN {_SUM_DOUBLE_SQL}
             WHEN billionths IS NULL THEN thousandths / 1e3
             ELSE cast(concat({_SUM_BILLIONTHS_SQL}, 'e-9') AS double)
        END""")


def rounded_quotient(divisor: str, decimals: str | int) -> Column:
    """Divide the sum by ``divisor`` and round once, with ties away from zero; null if there are no readings.

    Both arguments are SQL expressions, so they may vary by row. Integer division is used unless the result
    exceeds double precision.
    """
    scale = f"cast(power(10, {decimals}) AS bigint)"
    units = f"(2 * thousandths * {scale} + IF(thousandths < 0, -1000L, 1000L) * {divisor}) div (2000L * {divisor})"
    half_units = f"2 * {_SUM_BILLIONTHS_SQL} div (cast(power(10, 9 - {decimals}) AS decimal(10, 0)) * {divisor})"
    return expr(f"""
        CASE WHEN value_count = 0 THEN NULL
             WHEN billionths IS NULL AND outsized IS NULL AND abs(thousandths) < 4e18 / {scale}
                 THEN ({units}) / {scale}
             WHEN outsized IS NULL AND abs({_SUM_DOUBLE_SQL}) * {scale} < 4e18 * {divisor}
                 THEN round(({half_units}) * 0.5D) / {scale}
             ELSE {_SUM_DOUBLE_SQL} / {divisor}
        END""")


def encode_thousandths(readings: DataFrame) -> DataFrame:
    """Encode each ``value`` with up to three decimal places as a small integer, to reduce shuffle size.

    As a double, such a value uses all eight bytes and compresses poorly.
    """
    # Leave zeros unencoded, since an integer cannot distinguish 0.0 from -0.0.
    is_encodable = expr(f"{_fits_thousandths_sql('value')} AND value != 0")
    encoded = when(is_encodable, rint(col("value") * 1e3).cast("int")).otherwise(0)
    return readings.withColumns(
        {
            "value": when(is_encodable, 0.0).otherwise(col("value")),
            "_thousandths": encoded,
        }
    )


def decode_thousandths(readings: DataFrame) -> DataFrame:
    """Restore the original values; the bit-exact inverse of :func:`encode_thousandths`."""
    return readings.withColumn(
        "value", expr("IF(_thousandths = 0, value, _thousandths / 1e3)")
    ).drop("_thousandths")


def as_decimal(value: ColumnOrName) -> Column:
    """Cast a reading to a decimal with scale 9; null if it overflows or is not finite."""
    return column(value).try_cast(_DECIMAL_TYPE)


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round a reading using decimal arithmetic, with ties away from zero."""
    return coalesce(F.round(as_decimal(value), decimals).cast("double"), column(value))


def distance(left_col: str, right_col: str) -> Column:
    """Return the absolute difference between two columns of finite readings, in integer billionths; null if equal.

    Readings that overflow the decimal type are clamped to its range.
    """
    both_fit_thousandths = (
        f"{_fits_thousandths_sql(left_col)} AND {_fits_thousandths_sql(right_col)}"
    )
    clamped = [
        f"cast(least(greatest({name}, -{_MAX_DECIMAL_VALUE}), {_MAX_DECIMAL_VALUE}) AS {_DECIMAL_TYPE})"
        for name in (left_col, right_col)
    ]
    return expr(f"""
        CASE WHEN {left_col} = {right_col} THEN NULL
             WHEN {both_fit_thousandths} THEN cast(abs(rint({left_col} * 1e3) - rint({right_col} * 1e3)) AS bigint) * 1000000
             ELSE cast(cast(abs({" - ".join(clamped)}) * 1000 AS decimal(28, 6)) * 1000000 AS decimal(28, 0))
        END""")
