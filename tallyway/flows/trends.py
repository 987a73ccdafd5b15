"""Year-over-year and seasonal traffic trends.

Both analyses compare flows only within a slot (one site at one hour of day), so the results are
not biased by which sites were counted when.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lag, month, struct, try_divide, year

from tallyway.flows.hourly import SITE_HOUR_KEYS, hourly_flows
from tallyway.functions.clock import day_of_week
from tallyway.schemas import AUTHORITY


def yearly_growth(counts: DataFrame) -> DataFrame:
    """Compute growth per authority and year over the slots also counted in the previous year.

    Each count point is assigned the smallest authority code among its rows.
    """
    year_window = Window.partitionBy(*SITE_HOUR_KEYS).orderBy("year")
    point_totals = (
        hourly_flows(counts)
        .groupBy(*SITE_HOUR_KEYS, year("count_day").alias("year"))
        .agg(avg("flow").alias("level"))
        .withColumn("before", lag(struct("year", "level")).over(year_window))
        .filter("before.year = year - 1")
        .groupBy("count_point_id", "year")
        .agg(
            expr("count(*) AS slots"),
            expr("sum(level) AS current_level"),
            expr("sum(before.level) AS previous_level"),
        )
    )
    authorities = counts.groupBy("count_point_id").agg(
        F.min(AUTHORITY).alias(AUTHORITY)
    )
    return (
        point_totals.join(authorities, "count_point_id")
        .groupBy(AUTHORITY, "year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("slots", "current_level", "previous_level")
            )
        )
        .withColumn("growth_factor", try_divide("current_level", "previous_level"))
    )


def seasonal_factors(counts: DataFrame) -> DataFrame:
    """Compute the ratio of flows to their slot means per month and day of week.

    Slots counted on only one day carry no seasonal information and are excluded.
    """
    slot_window = Window.partitionBy(*SITE_HOUR_KEYS)
    return (
        hourly_flows(counts)
        .withColumns(
            {
                "baseline": avg("flow").over(slot_window),
                "days": count("*").over(slot_window),
            }
        )
        .filter("days >= 2")
        .groupBy(
            month("count_day").alias("month"),
            day_of_week("count_day").alias("dayofweek"),
        )
        .agg(
            expr("count(*) AS flows"),
            expr("count(DISTINCT count_point_id) AS count_points"),
            expr("try_divide(sum(flow), sum(baseline)) AS factor"),
        )
    )
