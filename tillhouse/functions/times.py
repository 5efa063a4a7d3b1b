"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(to_microseconds(bucket_size)).cast("bigint")
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, HOUR) * to_microseconds(HOUR)
    )


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24))
