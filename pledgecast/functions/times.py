"""Epoch time arithmetic. All calculations use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1900-01-01 00:00:00 to 9999-12-31 23:59:59. Millisecond timestamps fall outside this range.
MIN_EPOCH_SECONDS = -2_208_988_800
MAX_EPOCH_SECONDS = 253_402_300_799

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return the epoch seconds if they fall within the years 1900 to 9999, otherwise null."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_string(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")


def days_between(end: Column, start: Column) -> Column:
    """Return the difference in calendar days from ``start`` to ``end``, both in epoch seconds."""
    return (F.floor(end / _SECONDS_PER_DAY) - F.floor(start / _SECONDS_PER_DAY)).cast(
        "int"
    )


def elapsed_hours(end: Column, start: Column) -> Column:
    """Return the hours from ``start`` to ``end``, rounded half away from zero to three decimals.

    Ties are exactly representable in thousandths of an hour, so no decimal arithmetic is needed.
    """
    thousandths = (end - start) * 1000 / _SECONDS_PER_HOUR
    return (thousandths + F.signum(thousandths) / 2).cast("bigint") / 1000
