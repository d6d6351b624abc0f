"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofweek,
    element_at,
    expr,
    lit,
    month,
    weekday,
    when,
)

# Years covered by the date dimension. Sales outside this range are excluded from the fact table.
CALENDAR_YEARS = range(2016, 2020)

# Portuguese weekday names (starting on Sunday) and month names.
WEEKDAYS = "Domingo Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado".split()
MONTHS = (
    "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
).split()


def month_key(timestamp: str) -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return expr(f"year({timestamp}) * 100 + month({timestamp})")


def date_key(timestamp: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return expr(
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )


def date_from_key(key: str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    return expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def in_calendar(timestamp: str, if_missing: bool = False) -> Column:
    """Check whether the date dimension covers ``timestamp``."""
    years = ", ".join(map(str, CALENDAR_YEARS))
    return expr(f"coalesce(year({timestamp}) IN ({years}), {if_missing})")


def calendar_month(timestamp: str) -> Column:
    """Return ``yyyyMM`` for a timestamp or timestamp string in the calendar range, otherwise 0.

    As a partition value, this stops out-of-range years and malformed strings adding partitions.
    """
    date_sql = f"try_cast({timestamp} AS date)"
    return when(in_calendar(date_sql), month_key(date_sql)).otherwise(0)


def weekday_name(date: Column | str) -> Column:
    return element_at(lit(WEEKDAYS), dayofweek(date))


def month_name(date: Column | str) -> Column:
    return element_at(lit(MONTHS), month(date))


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= 5


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def seconds_between(start: str, end: str) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, ignoring daylight saving time."""
    return (col(end) - col(start)).cast("long")


def is_after(timestamp: str, deadline: str) -> Column:
    """Check whether ``timestamp`` is strictly after ``deadline``; false if either is null."""
    return coalesce(col(timestamp) > col(deadline), lit(False))
