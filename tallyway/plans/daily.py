"""Daily aggregate table, so dashboards do not have to scan the fact table."""

from collections.abc import Collection

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from tallyway.functions.clock import utc_date
from tallyway.plans.star import Star
from tallyway.runtime.scratch import ScratchFolder
from tallyway.runtime.sizing import small_tasks
from tallyway.schemas import AUTHORITY, fields
from tallyway.sources.catalog import Table, TableSpec

DAILY_RIDES = TableSpec(
    "daily_rides",
    StructType(
        fields(DateType(), "count_day")
        + fields(StringType(), AUTHORITY)
        + fields(LongType(), "d_vehicle_type_id", "road_hours", "vehicle_total")
        + fields(IntegerType(), "highest")
    ),
    time_column="count_day",
)


def refresh_daily_rides(star: Star, periods: Collection[int] | None = None) -> Table:
    """Aggregate the facts for `periods` (default: all) into `DAILY_RIDES` and return that table.

    It is partitioned like the fact table, so an incremental refresh reads and overwrites only the
    affected partitions. Null and negative counts are excluded.
    """
    table = star.database.table(DAILY_RIDES)
    daily_totals = (
        star.rides.read(periods)
        .filter("vehicle_count >= 0")
        .groupBy(
            utc_date("d_time_id").alias("count_day"), AUTHORITY, "d_vehicle_type_id"
        )
        .agg(
            count("*").alias("road_hours"),
            F.sum("vehicle_count").alias("vehicle_total"),
            F.max("vehicle_count").alias("highest"),
        )
    )
    stale_periods = table.periods_of(table.read_for_update(periods))
    with small_tasks(star.spark), ScratchFolder(star.spark) as scratch:
        daily_totals, metrics = scratch.keep_measured(
            daily_totals, periods=collect_set(table.period())
        )
        table.rewrite(daily_totals, stale_periods.union(metrics["periods"]))
    return table
