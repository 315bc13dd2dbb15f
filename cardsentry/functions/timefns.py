"""Zone-free time arithmetic on TIMESTAMP_NTZ columns and the calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def minutes_since_last_txn(prev_ts: Column, ts: Column) -> Column:
    """Minute boundaries crossed between two wall-clock times (0 inside one
    minute), NULL when either is NULL."""
    return (F.floor(epoch_micros(ts) / MICROS_PER_MINUTE)
            - F.floor(epoch_micros(prev_ts) / MICROS_PER_MINUTE)).cast("bigint")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday; Spark numbers Sunday 1 and Saturday 7."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def is_late_night(ts: Column) -> Column:
    """02:00:00 to 05:59:59."""
    return F.coalesce(F.hour(ts).between(2, 5), F.lit(False))


def customer_age(dob: Column, ts: Column) -> Column:
    """Year boundaries between birth date and transaction, not completed years."""
    return (F.year(ts) - F.year(dob)).cast("int")


def account_age_days(first_ts: Column, ts: Column) -> Column:
    """Calendar-day boundaries since the card's first transaction."""
    return F.datediff(F.to_date(ts), F.to_date(first_ts)).cast("int")


def from_epoch_micros(us: Column) -> Column:
    """Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", us, _epoch())
