"""Arithmetic on ``TIMESTAMP_NTZ`` columns that hold UTC wall-clock time.

``unix_micros``, ``timestampdiff``, ``date_trunc`` and ``date_format`` all convert through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic
is independent of the time zone, so this module uses it instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, hour, lit, month, when, year

from tidemark.functions.numbers import ColumnOrName, column, floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time series step, matching the feeds' five-minute polling interval.
SLOT = timedelta(minutes=5)

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def epoch_millis(value: datetime) -> int:
    return (value - EPOCH) // MILLISECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", column(end) - column(start), lit(MICROSECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / (SECOND // MICROSECOND)


def to_micros(ts: ColumnOrName) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), ts)


def from_millis(millis: ColumnOrName) -> Column:
    return period_start(millis, MILLISECOND)


def try_from_millis(millis: ColumnOrName) -> Column:
    """Like :func:`from_millis`, but return null outside the years 1 to 9999 to avoid overflow."""
    in_range = column(millis).between(
        epoch_millis(datetime.min), epoch_millis(datetime.max)
    )
    return from_millis(when(in_range, column(millis)))


def period(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor_div(to_micros(ts), duration // MICROSECOND)


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp for an index computed by :func:`period`."""
    return timestamp_ntz_literal(EPOCH) + column(period_index) * lit(duration)


def day(ts: ColumnOrName) -> Column:
    return column(ts).cast("date")


def hour_key(ts: ColumnOrName) -> Column:
    """Return the hour as a YYYYMMDDHH integer, which fits in 32 bits through the year 2147."""
    return year(ts) * 1_000_000 + month(ts) * 10_000 + F.day(ts) * 100 + hour(ts)
