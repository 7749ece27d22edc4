"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert to a time-zone-aware timestamp, which shifts
readings that fall in a daylight saving gap. This module uses only dates and intervals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    datediff,
    expr,
    lit,
    pmod,
    trunc,
    when,
    year,
)

from gaugespark.functions import ColumnOrName, column, div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTES_PER_DAY = DAY // MINUTE

# Smallest possible difference between two sample timestamps.
TIME_RESOLUTION = dt.timedelta(microseconds=1)

# Unit length of each resampling code.
UNIT_MINUTES = {
    "T": 1,
    "min": 1,
    "H": 60,
    "D": MINUTES_PER_DAY,
    "W": 7 * MINUTES_PER_DAY,
}
UNIT_MONTHS = {"M": 1, "Q": 3, "A": 12, "Y": 12}
STEP_CODES = (*UNIT_MINUTES, *UNIT_MONTHS)

# Epoch for bucket numbering. It is both a Monday and the start of a year, so it aligns with every unit.
ORIGIN = dt.date(1900, 1, 1)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown to Parquet and JDBC sources."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(ts: ColumnOrName) -> Column:
    """Return the microseconds since 0001-01-01. Never negative, so ``div`` on the result is floor division."""
    return div(column(ts) - expr(_MIN_TIMESTAMP_SQL), expr(_MICROSECOND_SQL))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds back to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_MIN_TIMESTAMP_SQL) + expr(_MICROSECOND_SQL) * column(micros)


def day_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(ts).cast("date")


def is_midnight(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is exactly midnight."""
    return to_micros(ts) % DAY == 0


def month_of(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(ts), "month")


def in_months(ts: ColumnOrName, months: Iterable[dt.date]) -> Column:
    """Check whether a timestamp is in a month starting on one of these dates, using ranges to allow data skipping."""
    month_indices = {
        (month.year - ORIGIN.year) * 12 + month.month - 1 for month in months
    }
    next_indices = {index + 1 for index in month_indices}
    # Merge consecutive months into a single range.
    ranges = zip(
        sorted(month_indices - next_indices),
        sorted(next_indices - month_indices),
        strict=True,
    )
    ts = column(ts)
    predicates = (
        (ts >= month_start(lit(start))) & (ts < month_start(lit(end)))
        for start, end in ranges
    )
    return reduce(or_, predicates, lit(False))


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd`` to a timestamp at midnight; null if invalid."""
    return _parse_timestamp(column(text), DATE_PATTERN)


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` to a timestamp; null if invalid."""
    return _parse_timestamp(column(text), f"{DATE_PATTERN}( {_TIME_PATTERN})?")


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def minutes_since_origin(ts: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``ORIGIN`` to a timestamp."""
    return div(to_micros(ts), MINUTE) - (ORIGIN - dt.date.min).days * MINUTES_PER_DAY


def months_since_origin(ts: ColumnOrName) -> Column:
    """Return the number of whole calendar months from ``ORIGIN`` to a timestamp."""
    day = day_of(ts)
    return ((year(day) - ORIGIN.year) * 12 + F.month(day) - 1).cast("long")


def minutes_to_timestamp(minutes: ColumnOrName) -> Column:
    """Convert minutes since ``ORIGIN`` to a timestamp."""
    return lit(ORIGIN).cast("timestamp_ntz") + expr("INTERVAL '1' MINUTE") * column(
        minutes
    )


def month_start(month_index: ColumnOrName) -> Column:
    """Convert months since ``ORIGIN`` to the timestamp at the start of that month."""
    return add_months(lit(ORIGIN), column(month_index).cast("int")).cast(
        "timestamp_ntz"
    )


def floor_to_multiple(value: Column, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width``. Negative values round towards negative infinity."""
    return value - pmod(value, lit(width))


@dataclass(frozen=True)
class Step:
    """A time step of ``periods`` units. Its buckets are half-open and labelled by their start."""

    code: str = "D"
    periods: int = 1

    def __post_init__(self) -> None:
        if self.code not in STEP_CODES:
            raise ValueError(
                f"the resampling code must be one of {', '.join(STEP_CODES)}, not {self.code!r}"
            )
        if not isinstance(self.periods, int) or self.periods < 1:
            raise ValueError(
                f"a step needs a whole number of periods from 1 up, not {self.periods!r}"
            )

    @property
    def minutes(self) -> int | None:
        """The length in minutes, or None for calendar-month steps."""
        return (
            UNIT_MINUTES[self.code] * self.periods
            if self.code in UNIT_MINUTES
            else None
        )

    @property
    def months(self) -> int | None:
        """The length in calendar months, or None for fixed-length steps."""
        return (
            UNIT_MONTHS[self.code] * self.periods if self.code in UNIT_MONTHS else None
        )

    def divides(self, other: Step) -> bool:
        """Check whether every bucket of ``other`` consists of whole buckets of this step."""
        if self.minutes is not None:
            return (other.minutes or MINUTES_PER_DAY) % self.minutes == 0
        return other.months is not None and other.months % self.months == 0

    def bucket(self, ts: ColumnOrName) -> Column:
        """Return the numeric bucket id of a timestamp, which is cheaper to compute per row than the bucket start."""
        if self.minutes is None:
            return floor_to_multiple(months_since_origin(ts), self.months)
        if self.minutes % MINUTES_PER_DAY:
            return floor_to_multiple(minutes_since_origin(ts), self.minutes)
        return floor_to_multiple(
            datediff(day_of(ts), lit(ORIGIN)).cast("long") * MINUTES_PER_DAY,
            self.minutes,
        )

    def start(self, bucket_id: ColumnOrName) -> Column:
        """Return the start timestamp for a bucket id."""
        return (
            month_start(bucket_id)
            if self.minutes is None
            else minutes_to_timestamp(bucket_id)
        )

    def floor(self, timestamp: dt.datetime) -> dt.datetime:
        """Round a datetime down to the start of its bucket."""
        if self.minutes is None:
            months = (timestamp.year - ORIGIN.year) * 12 + timestamp.month - 1
            years, month = divmod(months - months % self.months, 12)
            return dt.datetime(ORIGIN.year + years, month + 1, 1)
        return timestamp - (
            timestamp - dt.datetime.combine(ORIGIN, dt.time())
        ) % dt.timedelta(minutes=self.minutes)

    def ceil(self, timestamp: dt.datetime) -> dt.datetime:
        """Round a datetime up to the first bucket boundary at or after it."""
        start = self.floor(timestamp)
        max_duration = dt.timedelta(
            minutes=self.minutes or self.months * 31 * MINUTES_PER_DAY
        )
        return timestamp if start == timestamp else self.floor(start + max_duration)


PeriodBound = str | dt.date | dt.datetime | None


@dataclass(frozen=True)
class Period:
    """An inclusive time range from ``start`` to ``end``. A bound of None leaves that side unbounded."""

    start: dt.datetime | None = None
    end: dt.datetime | None = None

    @classmethod
    def between(cls, start: PeriodBound, end: PeriodBound) -> Period:
        """Create a period from datetimes, dates or ISO strings. Dates are interpreted as midnight."""
        return cls(_to_naive_datetime(start), _to_naive_datetime(end))

    @classmethod
    def around(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that covers all the given periods. At least one is required."""
        starts, ends = zip(
            *((period.start, period.end) for period in periods), strict=True
        )
        return cls(
            min(starts) if all(starts) else None, max(ends) if all(ends) else None
        )

    def bounds(self) -> tuple[Column, Column]:
        """Return both bounds as literals that support predicate pushdown; null where unbounded."""
        return tuple(
            timestamp_literal(bound) if bound else lit(None).cast("timestamp_ntz")
            for bound in (self.start, self.end)
        )

    def holds(self, ts: ColumnOrName) -> Column:
        """Check whether a timestamp falls within the period."""
        ts, (start, end) = column(ts), self.bounds()
        return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))

    def reaches(self, month: dt.date) -> bool:
        """Check whether the period may overlap the calendar month that starts on the given date."""
        return (
            (self.start or dt.datetime.min).date().replace(day=1)
            <= month
            <= (self.end or dt.datetime.max).date()
        )


def _to_naive_datetime(bound: PeriodBound) -> dt.datetime | None:
    if bound is None:
        return None
    if not isinstance(bound, str | dt.date):
        raise TypeError(f"a bound is a date, a time or its ISO text, not {bound!r}")
    parsed = dt.datetime.fromisoformat(str(bound))
    if parsed.tzinfo is not None:
        raise ValueError(
            f"sample times are wall-clock, so a bound cannot have a time zone: {bound!r}"
        )
    return parsed


ALL_TIME = Period()

HOURLY = Step("H")
DAILY = Step("D")
MONTHLY = Step("M")
