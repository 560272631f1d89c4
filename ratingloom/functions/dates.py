"""UTC date conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_date_of_timestamp(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_seconds(timestamp))
