"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Spark's `date_format`, `date_trunc` and `timestampdiff` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers do not depend on the time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    regexp_extract,
    right,
    substring,
    trunc,
)

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.tables import TIME

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {timestamp}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Create an INTERVAL literal from a timedelta."""
    return expr(f"INTERVAL {format_duration(duration)}")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def in_range(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether a timestamp is in the half-open range [start, end)."""
    return (as_column(time) >= timestamp_ntz_lit(start)) & (
        as_column(time) < timestamp_ntz_lit(end)
    )


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of whole units between two timestamps."""
    return call_function("div", as_column(end) - as_column(start), interval_lit(unit))


def units_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the fractional number of units between two timestamps."""
    return whole_units_between(start, end, MICROSECOND) / (unit // MICROSECOND)


def to_epoch_seconds(time: ColumnOrName) -> Column:
    """Return the whole seconds since 1970-01-01, without time zone conversion."""
    return whole_units_between(timestamp_ntz_lit(EPOCH), time, SECOND)


def floor_to_period(time: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of the period."""
    micros = whole_units_between(timestamp_ntz_lit(EPOCH), time, MICROSECOND)
    return as_column(time) - interval_lit(MICROSECOND) * pmod(
        micros, period // MICROSECOND
    )


def ceil_to_period(time: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp up to a multiple of the period."""
    return floor_to_period(as_column(time) + interval_lit(period - MICROSECOND), period)


def truncate_to_day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return trunc(truncate_to_day(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(time), "month")


def get_poll_window(now: ColumnOrName, lookback: timedelta) -> tuple[Column, Column]:
    """Return the start and end of a poll's lookback window, in whole seconds."""
    end = floor_to_period(now, SECOND)
    return end - interval_lit(lookback), end


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, as used by the service's range parameters."""
    return substring(as_column(time).cast("string"), 1, 19)


def format_month(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM."""
    return substring(as_column(time).cast("string"), 1, 7)


def format_clock(time: ColumnOrName) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return substring(as_column(time).cast("string"), 12, 8)


def parse_created_on(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-ddTHH:mm:ss, ignoring any fraction or time zone; null if invalid."""
    return regexp_extract(text, _ISO_DATETIME_PATTERN, 0).try_cast(TIME)


def time_suffix(text: ColumnOrName) -> Column:
    """Return the last four characters of a creation time, stored as `hora` in the staging table."""
    return right(text, lit(4))
