"""Exact decimal rounding and elapsed-time helpers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 4, precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Both operands are non-negative whole numbers (decimal(p, 0)).  Spark's decimal
    division keeps a limited number of digits before a final cast, which can round
    twice; here the quotient ``floor((2*10^s*n + d) / (2*d))`` is computed and then
    corrected by one in either direction with exact multiplications.  NULL when the
    denominator is 0 or NULL.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = n * F.lit(2 * 10 ** scale) + d
    double_d = d * 2
    q0 = F.floor(scaled / double_d)
    q = (F.when(q0 * double_d > scaled, q0 - 1)
         .when((q0 + 1) * double_d <= scaled, q0 + 1)
         .otherwise(q0))
    result = (q.cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, result)


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds between two zone-free timestamps, whatever the session's time zone."""
    passed = (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second")
    return (passed.cast("decimal(30,6)") * 1_000_000).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days of elapsed time from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(86_400_000_000))


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours of elapsed time from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(3_600_000_000))


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or an ISO string."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
