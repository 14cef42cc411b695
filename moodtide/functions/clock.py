"""Arithmetic on epoch milliseconds, independent of the session time zone."""

import time
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.options import DAY_MS, HOUR_MS

_EPOCH = date(1970, 1, 1)
_MAX_LONG = 2**63 - 1
_MAX_INSTANT_MS = _MAX_LONG // 1000


def resolve_now_ms(now_ms: int | None = None) -> int:
    """Return ``now_ms``, defaulting to the current time. Call this once per run."""
    return time.time_ns() // 1_000_000 if now_ms is None else now_ms


def bigint(value: Column | int) -> Column:
    """Cast a number or column to BIGINT, so that small literals do not force 32-bit arithmetic."""
    return F.lit(value).cast("bigint")


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward zero. The operation is monotonic and cannot overflow."""
    return F.call_function("div", value, bigint(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, as required for dates before 1970."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("bigint")


def clamp(value: Column, lower: int, upper: int) -> Column:
    """Clamp a value to the range [lower, upper], preserving nulls."""
    return (
        F.when(value < lower, bigint(lower))
        .when(value > upper, bigint(upper))
        .otherwise(value)
    )


def ms_to_timestamp(epoch_ms: Column | int) -> Column:
    """Convert epoch milliseconds to TIMESTAMP, clamping the out-of-range values callers use to mean "unbounded"."""
    return F.timestamp_millis(
        clamp(bigint(epoch_ms), -_MAX_INSTANT_MS, _MAX_INSTANT_MS)
    )


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def utc_hour(epoch_ms: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return truncating_div(F.pmod(epoch_ms, bigint(DAY_MS)), HOUR_MS).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def post_day() -> Column:
    """Return the UTC date of ``post_timestamp``, aliased as ``post_day``."""
    return utc_day(F.col("post_timestamp")).alias("post_day")


def window_end(
    epoch_ms: Column, start_ms: Column | int, window_ms: Column | int
) -> Column:
    """Return the end of the report window containing a timestamp at or after ``start_ms``.

    Windows are aligned to ``start_ms`` and right-closed; the first also includes ``start_ms`` itself. Spark's
    built-in ``window`` is left-closed and would assign posts on a boundary to the wrong window.
    """
    start, size = bigint(start_ms), bigint(window_ms)
    remaining_ms = F.when(epoch_ms == start, size).otherwise(
        F.pmod(F.pmod(start, size) - F.pmod(epoch_ms, size), size)
    )
    return F.coalesce(
        F.try_add(epoch_ms, remaining_ms),
        F.when(epoch_ms.isNotNull(), F.lit(_MAX_LONG)),
    )


def day_start_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def first_full_day(start_ms: int) -> date:
    """Return the first UTC date that starts at or after ``start_ms``."""
    return _EPOCH + timedelta(days=(start_ms + DAY_MS - 1) // DAY_MS)
