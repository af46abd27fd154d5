"""Arithmetic on timezone-naive timestamps.

`date_trunc`, `date_format` and `timestampdiff` convert a `timestamp_ntz` using the session time zone, which
shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Timestamp format used by the weather provider.
MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
TIMESTAMP_STRING_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: date | str) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would interpret a `datetime` in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def time_text(ts: Column | str) -> Column:
    """Format `ts` as `YYYY-MM-DD HH:MM:SS`."""
    return F.substring(_to_column(ts).cast("string"), 1, TIMESTAMP_STRING_LENGTH)


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing `ts`."""
    return F.trunc(_to_column(ts).cast("date"), "month")


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for `window` and `withWatermark`."""
    return f"{duration // MICROSECOND} microseconds"


def add_intervals(ts: Column | str, count: Column | str, interval: timedelta) -> Column:
    """Return `ts + count * interval`."""
    return _to_column(ts) + F.lit(interval) * _to_column(count)


def count_whole_intervals(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Count the whole intervals between `start` and `end`, truncating towards zero."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(interval))


def count_intervals_floor(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Like `count_whole_intervals`, but with floor division, so an `end` just before `start` gives -1."""
    elapsed_micros = count_whole_intervals(start, end, MICROSECOND)
    interval_micros = F.lit(interval // MICROSECOND)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, interval_micros), interval_micros
    )


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the midnight-aligned tumbling window containing `ts`. Drops rows where `ts` is null."""
    return F.window(ts, format_duration(width))["start"]
