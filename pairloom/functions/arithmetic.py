"""Exact arithmetic on 64-bit integers and on timestamps without a time zone.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone and shift values that fall
into a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, make_dt_interval, when

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def div(dividend: Column, divisor: Column | int | timedelta) -> Column:
    """Perform integer division, avoiding the precision that ``/`` loses by casting to double."""
    return call_function("div", dividend, lit(divisor))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return div(end - start, MICROSECOND)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return _epoch() + lit(MICROSECOND) * micros


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def calendar_day(timestamp: Column) -> Column:
    """Return the date part of ``timestamp``."""
    return timestamp.cast("date")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return at_hour(calendar_day(timestamp), F.hour(timestamp))
