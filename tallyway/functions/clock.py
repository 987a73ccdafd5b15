"""Date and time arithmetic in UTC epoch seconds, independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, dayofweek, expr

SECONDS_PER_HOUR = 3600
DAY = 24 * SECONDS_PER_HOUR


def count_time(date: str = "count_date", hour: str = "hour") -> Column:
    """Convert the timezone-naive timestamp `date` to epoch seconds, replacing its hour with `hour`.

    Minutes and seconds are preserved. An hour outside 0 to 23 rolls over into another day.
    """
    return expr(
        f"unix_date(CAST({date} AS DATE)) * {DAY}L + {hour} * {SECONDS_PER_HOUR}L"
        f" + minute({date}) * 60 + second({date})"
    )


def epoch_day(seconds: str) -> Column:
    """Convert epoch seconds to days since the epoch, rounded down."""
    return expr(f"floor({seconds} / {DAY})")


def utc_date(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(epoch_day(seconds).cast("int"))


def utc_hour(seconds: str) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return expr(f"CAST(pmod({seconds}, {DAY}) DIV {SECONDS_PER_HOUR} AS INT)")


def day_of_week(date: Column | str) -> Column:
    """Return the day of week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1
