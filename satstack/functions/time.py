"""Time helpers.  All times are UTC; the session zone is pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR_MICROS = 15 * 60 * 1_000_000


def round_quarter_hour(ts: Column) -> Column:
    """Nearest multiple of 15 minutes since the epoch; half-way rounds up.

    Works on microseconds, so fractions of a second count, with exact
    integer arithmetic (``pmod`` keeps it right before 1970 too).
    """
    shifted = F.unix_micros(ts) + F.lit(QUARTER_HOUR_MICROS // 2)
    return F.timestamp_micros(shifted - F.pmod(shifted, F.lit(QUARTER_HOUR_MICROS)))


def rounded_date(ts: Column) -> Column:
    """UTC date of the rounded timestamp, so 23:53 belongs to the next day."""
    return F.to_date(round_quarter_hour(ts))


def month_key(d: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def epoch_seconds_date(seconds: Column) -> Column:
    """UTC date of an epoch-seconds value."""
    return F.to_date(F.timestamp_seconds(seconds))
