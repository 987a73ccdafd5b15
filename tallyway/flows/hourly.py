"""The cleaned hourly motor traffic series shared by the flow analyses and models.

A site is one direction of a count point. Its hourly flow is the maximum motor vehicle total
reported for that hour. Rows with a missing site, day or total, a negative total or an hour outside
0 to 23 are dropped.

The raw rows are shuffled once, with map-side aggregation into one row per site and day. After that,
a site's row count is bounded by the number of calendar days, so windows partitioned by site are
safe from skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyway.functions.measures import row_sum
from tallyway.schemas import SITE_KEY

HOURS = range(24)
# The standard twelve-hour count runs from 07:00 to 19:00.
DAYTIME = range(7, 19)

SITE_DAY_KEYS = (*SITE_KEY, "count_day")
SITE_HOUR_KEYS = (*SITE_KEY, "hour")

HAS_SITE_AND_HOUR = (
    "count_point_id IS NOT NULL AND direction_of_travel IS NOT NULL"
    " AND count_date IS NOT NULL AND hour BETWEEN 0 AND 23"
)


def aggregate_site_days(counts: DataFrame) -> DataFrame:
    """Return one row per site and `count_day`, with 24 hourly `flows` (null where missing)."""
    hourly_aggs = ", ".join(
        f"max(all_motor_vehicles) FILTER (WHERE hour = {hour})" for hour in HOURS
    )
    return (
        counts.filter(f"{HAS_SITE_AND_HOUR} AND all_motor_vehicles >= 0")
        .groupBy(*SITE_KEY, col("count_date").cast("date").alias("count_day"))
        .agg(expr(f"array({hourly_aggs}) AS flows"))
    )


def hourly_flows(counts: DataFrame, predicate: str = "true") -> DataFrame:
    """Return one row per site, `count_day` and `hour` with its `flow`.

    Daily rows are repartitioned by site before being exploded, so later per-site windows and
    aggregations need no shuffle. The SQL filter `predicate` may reference the day's `flows` array.
    """
    daily_df = aggregate_site_days(counts).repartition(*SITE_KEY)
    hourly_df = daily_df.selectExpr("*", "posexplode(flows) AS (hour, flow)").dropna(
        subset="flow"
    )
    return hourly_df.filter(predicate).drop("flows")


def sum_flow_over_hours(hours: Iterable[int]) -> Column:
    """Sum a day's flows over the given hours, returning null if any of them is missing."""
    return row_sum(f"flows[{hour}]" for hour in hours)


def hours_counted() -> Column:
    """Count a day's hours that have a non-null flow."""
    return expr("array_size(array_compact(flows))")


def counted_flow() -> Column:
    """Sum a day's flows, treating missing hours as zero."""
    return row_sum(f"coalesce(flows[{hour}], 0)" for hour in HOURS)


def epoch_hour() -> Column:
    """Convert `count_day` and `hour` to hours since the epoch."""
    return expr("unix_date(count_day) * 24L + hour")


def split_epoch_hour(column: str) -> list[Column]:
    """Split an `epoch_hour` value into `start_day` and `start_hour` columns."""
    return [
        expr(f"date_from_unix_date(CAST(floor({column} / 24) AS INT)) AS start_day"),
        expr(f"CAST(pmod({column}, 24) AS INT) AS start_hour"),
    ]
