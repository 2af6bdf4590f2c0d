"""UTC date and time arithmetic with microsecond precision."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(instant: datetime) -> datetime:
    """Convert ``instant`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        instant.astimezone(timezone.utc)
        if instant.tzinfo
        else instant.replace(tzinfo=timezone.utc)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to ``instant``, rounded down."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div",
        epoch_micros - pmod(epoch_micros, to_micros(period)),
        lit(to_micros(period)),
    )


def period_start(instant: Column | str, period: timedelta) -> Column:
    return timestamp_micros(period_index(instant, period) * to_micros(period))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def solar_hour(instant: Column | str, longitude: Column) -> Column:
    """Return the hour in local mean solar time, which is four minutes ahead of UTC per degree east."""
    local_time = timestamp_micros(
        unix_micros(instant) + floor(longitude * 240) * 1_000_000
    )
    return pmod(period_index(local_time, HOUR), 24).cast("int")
