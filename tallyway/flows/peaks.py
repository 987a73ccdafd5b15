"""Daily totals and peak periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, expr, struct

from tallyway.flows import hourly
from tallyway.flows.hourly import DAYTIME, SITE_DAY_KEYS
from tallyway.schemas import SITE_KEY

MORNING_PEAK_HOURS = (7, 8, 9)
EVENING_PEAK_HOURS = (16, 17, 18)


def daily_summary(counts: DataFrame) -> DataFrame:
    """Return total flow, twelve-hour flow (if complete) and earliest peak per site and day."""
    return hourly.aggregate_site_days(counts).select(
        *SITE_DAY_KEYS,
        hourly.hours_counted().alias("hours_counted"),
        hourly.counted_flow().alias("total_flow"),
        hourly.sum_flow_over_hours(DAYTIME).alias("flow_12h"),
        expr("CAST(array_position(flows, array_max(flows)) - 1 AS INT) AS peak_hour"),
        array_max("flows").alias("peak_flow"),
    )


def busiest_period(counts: DataFrame, hours: int = 3) -> DataFrame:
    """Return each site's busiest `hours` consecutive counted hours. Ties go to the earliest."""
    period_window = (
        Window.partitionBy(*SITE_KEY).orderBy("start").rangeBetween(0, hours - 1)
    )
    periods = (
        hourly.hourly_flows(counts)
        .withColumn("start", hourly.epoch_hour())
        .withColumns(
            {
                "total": F.sum("flow").over(period_window),
                "present": count("*").over(period_window),
            }
        )
        .filter(f"present = {hours}")
    )
    return (
        periods.groupBy(*SITE_KEY)
        .agg(
            expr("count(*) AS periods"),
            expr("max(total) AS peak_total"),
            expr("min_by(start, struct(-total, start)) AS start"),
        )
        .select(*SITE_KEY, "periods", "peak_total", *hourly.split_epoch_hour("start"))
    )


def tidal_days(counts: DataFrame) -> DataFrame:
    """Return the days on which exactly two directions of a point have full counts for both peaks.

    A day is `tidal` if one direction is busier in the morning and the other in the evening.
    """
    peaks = hourly.aggregate_site_days(counts).select(
        *SITE_DAY_KEYS,
        hourly.sum_flow_over_hours(MORNING_PEAK_HOURS).alias("am"),
        hourly.sum_flow_over_hours(EVENING_PEAK_HOURS).alias("pm"),
    )
    direction_flows = struct("direction_of_travel", "am", "pm")
    return (
        peaks.dropna(subset=["am", "pm"])
        .groupBy("count_point_id", "count_day")
        .agg(
            count("*").alias("directions"),
            F.min(direction_flows).alias("a"),
            F.max(direction_flows).alias("b"),
        )
        .filter("directions = 2")
        .selectExpr(
            "count_point_id",
            "count_day",
            "a.direction_of_travel AS direction_a",
            "b.direction_of_travel AS direction_b",
            "a.am AS am_a",
            "b.am AS am_b",
            "a.pm AS pm_a",
            "b.pm AS pm_b",
            "sign(a.am - b.am) * sign(a.pm - b.pm) < 0 AS tidal",
        )
    )
