"""UTC calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = DAY // HOUR


def to_micros(duration: timedelta) -> int:
    """Return a duration in whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing `timestamp`, counting from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def start_of_period(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return F.timestamp_micros(index.cast("long") * to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its period of length `duration`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the UTC hour."""
    return floor_time(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def start_of_day(day: date) -> Column:
    """Return the timestamp for 00:00 UTC on `day`."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def is_on_days(timestamp_col: str, days: Iterable[date]) -> Column:
    """Check whether `timestamp_col` falls on one of the UTC `days`.

    Consecutive days merge into one range filter on the raw column, allowing Parquet data skipping.
    """
    unique_days = set(days)
    starts = sorted(day for day in unique_days if day - DAY not in unique_days)
    ends = sorted(day + DAY for day in unique_days if day + DAY not in unique_days)
    predicate = F.lit(False)
    for start, end in zip(starts, ends, strict=True):
        predicate |= (F.col(timestamp_col) >= start_of_day(start)) & (
            F.col(timestamp_col) < start_of_day(end)
        )
    return predicate
