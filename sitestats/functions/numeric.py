"""Exact rounding and time bucketing expressions.

Rounding is done on the exact integer ratio, never on a floating-point
intermediate, so ``round_half_up(2, 3, 4)`` is 0.6667 on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    Both inputs are non-negative integers.  Computed exactly in decimal
    arithmetic as ``(2 * num * 10^places + den) div (2 * den) / 10^places``.
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    num_d = num.cast("decimal(38,0)")
    den_d = den.cast("decimal(38,0)")
    scaled = num_d * F.lit(2 * scale).cast("decimal(38,0)") + den_d
    two_den = den_d * F.lit(2).cast("decimal(38,0)")
    quotient = ((scaled - F.pmod(scaled, two_den)) / two_den).cast("long")
    return F.when(den_d > 0, quotient.cast("double") / F.lit(float(scale)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def to_second(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds (epoch-based, zone independent)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))
