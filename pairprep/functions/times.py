"""UTC calendar buckets that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column) -> Column:
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))
