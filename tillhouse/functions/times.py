"""Expressions over ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    hour,
    lit,
    make_dt_interval,
    map_from_arrays,
    substring_index,
    trunc,
)

# Sentinel valid_to for the current SCD2 version.
OPEN_END = datetime(9999, 12, 31)
# Initial high-water mark for a table with no update timestamps yet.
MIN_WATERMARK = datetime(1900, 1, 1)

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current processing time as a naive UTC datetime, like all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | str | None) -> Column:
    """A ``timestamp_ntz`` constant. ``lit(datetime)`` would give a zoned one."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def lookup_timestamp(timestamps: Mapping[int, datetime | None], key_col: str) -> Column:
    """Map an integer column, such as the batch number, to a timestamp via a small literal map."""
    if not timestamps:
        return timestamp_literal(None)
    values = array(*[timestamp_literal(timestamp) for timestamp in timestamps.values()])
    return map_from_arrays(lit(list(timestamps)), values)[col(key_col)]


def format_timestamp(timestamp_col: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, plus any fractional seconds without trailing zeros."""
    return col(timestamp_col).cast("string")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(col(timestamp_col).cast("date"), "month")


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(col(timestamp_col).cast("date").cast("string"), "-", 2)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift hours in the session zone's DST gaps."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in whole seconds, truncated toward zero."""
    return (col(end_col) - col(start_col)).cast("bigint")


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return period_number(col(timestamp_col), timedelta(microseconds=1))


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch, in wall-clock time."""
    return call_function("div", timestamp - timestamp_literal(_EPOCH), lit(period))
