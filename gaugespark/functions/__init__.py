"""Column expressions shared by the operators: text, wall-clock time, exact sums and FAO-56 formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero. The ``/`` operator would cast to double."""
    return call_function("div", column(dividend), lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))
