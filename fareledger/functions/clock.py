"""Wall-clock arithmetic on `timestamp_ntz` columns.

These functions are independent of the session time zone. `date_trunc` is not, and would shift
trips in a daylight-saving gap into the next hour.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.functions.columns import as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = (_EPOCH - datetime.min) // timedelta(seconds=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00, rounded down to a whole second."""
    ts = as_column(ts)
    # unix_timestamp truncates towards the epoch, which rounds pre-1970 timestamps up, not down.
    pre_epoch_seconds = (
        F.timestamp_diff("SECOND", timestamp_ntz_lit(datetime.min), ts)
        - _SECONDS_BEFORE_EPOCH
    )
    return F.when(ts >= timestamp_ntz_lit(_EPOCH), F.unix_timestamp(ts)).otherwise(
        pre_epoch_seconds
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to `timestamp_ntz`. Inverse of `epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, timestamp_ntz_lit(_EPOCH))


def to_wall_clock(instant: Column, time_zone: str) -> Column:
    """Convert an instant to wall-clock time in `time_zone`."""
    utc_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_lit(_EPOCH)
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts)


def to_instant(ts: Column, time_zone: str) -> Column:
    """Convert wall-clock time in `time_zone` to an instant. Inverse of `to_wall_clock`."""
    utc_ts = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), ts)
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", timestamp_ntz_lit(_EPOCH), utc_ts)
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = as_column(ts).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(ts), midnight)


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(ts).cast("date"), "month")


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(ts) >= 5


def within(ts: Column | str, start: datetime, end: datetime) -> Column:
    """Check `start <= ts < end`. Unlike `year(ts) = ...`, this supports predicate pushdown."""
    ts = as_column(ts)
    return (ts >= timestamp_ntz_lit(start)) & (ts < timestamp_ntz_lit(end))


def within_month(ts: Column | str, year: int, month: int) -> Column:
    return within(
        ts, datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
    )


def within_year(ts: Column | str, year: int) -> Column:
    return within(ts, datetime(year, 1, 1), datetime(year + 1, 1, 1))
