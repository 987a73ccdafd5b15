"""Time granularity of table partitions."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofmonth, lit, month

PERIOD_COLUMN = "period"


class Period(Enum):
    """Partition granularity. Values look like 2023, 202307 or 20230715; null dates map to 0."""

    YEAR = "year"
    MONTH = "month"
    DAY = "day"

    def number(self, date: Column) -> Column:
        """Return the partition value for `date`."""
        partition_value = F.year(date).cast("long")
        if self is not Period.YEAR:
            partition_value = partition_value * 100 + month(date)
        if self is Period.DAY:
            partition_value = partition_value * 100 + dayofmonth(date)
        return coalesce(partition_value, lit(0))

    def numbers_in(self, year: int) -> range:
        """Return a range covering all partition values of `year` and none of any other year."""
        multiplier = {Period.YEAR: 1, Period.MONTH: 100, Period.DAY: 10_000}[self]
        return range(year * multiplier, (year + 1) * multiplier)


DEFAULT_PERIOD = Period.MONTH
