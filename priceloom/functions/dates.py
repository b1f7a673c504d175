"""Date arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    datediff,
    lit,
    sequence,
    transform,
    trunc,
)

from priceloom.functions.numbers import integer_divide
from priceloom.marketplace import TIME_ZONE


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a naive UTC ``datetime``."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_local_date(utc_ts: Column | str, time_zone: str = TIME_ZONE) -> Column:
    """Convert a UTC timestamp to the marketplace's local date."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ts).cast("date")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), datediff(end, start))
    return transform(offsets, lambda offset: date_add(start, offset))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def time_bucket(utc_ts: Column, width: timedelta | Column) -> Column:
    """Return the index of a timestamp's fixed-width bucket; a column ``width`` is in seconds."""
    width_seconds = (
        int(width.total_seconds()) if isinstance(width, timedelta) else width
    )
    return integer_divide(
        (utc_ts - timestamp_literal(datetime.min)).cast("bigint"), width_seconds
    )
