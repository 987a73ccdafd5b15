"""Reports over stored facts or facts computed directly from the inputs.

Null and negative counts are excluded. Calendar fields are derived from `d_time_id` and each
authority is mapped to a single region, because joining on duplicate dimension keys would fan out
and double-count facts.

Each report first aggregates to its finest grain, then derives subtotals, shares and ranks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, expr, grouping_id, try_divide

from tallyway.operators.ranking import top_n_per_group
from tallyway.reports.fact_totals import Facts
from tallyway.schemas import AUTHORITY, ROAD_COLUMNS, VEHICLE_COLUMNS

TOTAL_MEASURES = ("fact_rows", "vehicle_total")


def by_vehicle_type(facts: Facts) -> DataFrame:
    """Return road hours and traffic totals pivoted by vehicle type, per authority and year."""
    return (
        facts.totals(AUTHORITY, "year", "vehicle_type")
        .groupBy(AUTHORITY, "year", col("all_facts").alias("road_hours"))
        .pivot("vehicle_type", list(VEHICLE_COLUMNS))
        .sum("vehicle_total")
    )


def regional_rollup(facts: Facts, geography: DataFrame) -> DataFrame:
    """Roll up traffic from year, region and authority (level 0) to the grand total (level 3)."""
    totals_df = _with_region(_aggregate_facts(facts, "year", AUTHORITY), geography)
    return (
        totals_df.rollup("year", "region_name", AUTHORITY)
        .agg(bit_count(grouping_id()).alias("level"), *_sum_total_measures())
        .select("level", "year", "region_name", AUTHORITY, *TOTAL_MEASURES)
    )


def weather_cube(facts: Facts) -> DataFrame:
    """Build a traffic cube over weather, road category and vehicle type.

    `level` is the grouping id, a bitmask of the dimensions aggregated out: 4, 2 and 1 respectively.
    """
    dimensions = ("description", "road_category", "vehicle_type")
    return (
        _aggregate_facts(facts, *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *_sum_total_measures())
        .selectExpr(
            "level",
            *dimensions,
            *TOTAL_MEASURES,
            "vehicle_total / fact_rows AS mean_count"
        )
    )


def weekly_profile(facts: Facts) -> DataFrame:
    """Compute mean traffic by day of week and hour for each road category and vehicle type.

    `relative_level` is the ratio to the weekly mean for that road category and vehicle type.
    """
    series_keys = ("road_category", "vehicle_type")
    hourly_df = _aggregate_facts(facts, *series_keys, "dayofweek", "hour")
    series_window = Window.partitionBy(*series_keys)
    hourly_mean = col("vehicle_total") / col("fact_rows")
    weekly_mean = F.sum("vehicle_total").over(series_window) / F.sum("fact_rows").over(
        series_window
    )
    return hourly_df.withColumns(
        {
            "mean_count": hourly_mean,
            "relative_level": try_divide(hourly_mean, weekly_mean),
        }
    ).drop("vehicle_total")


def busiest_roads(facts: Facts, geography: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` road segments by vehicles per counted hour, per region and year."""
    grain = ("year", "d_time_id", *ROAD_COLUMNS, AUTHORITY)
    road_hours_df = _with_region(_aggregate_facts(facts, *grain), geography)
    segments_df = road_hours_df.groupBy("region_name", "year", *ROAD_COLUMNS).agg(
        expr("count(*) AS hours_counted"),
        expr("sum(vehicle_total) AS vehicle_total"),
        expr("sum(vehicle_total) / count(*) AS vehicles_per_hour"),
    )
    group_keys = ["region_name", "year"]
    ranked_df = top_n_per_group(
        segments_df, group_keys, [desc("vehicles_per_hour"), *ROAD_COLUMNS], limit
    )
    return ranked_df.select(
        *group_keys, "rank", *segments_df.columns[len(group_keys) :]
    )


def vehicle_mix(facts: Facts, geography: DataFrame) -> DataFrame:
    """Compute each vehicle type's share of regional traffic for each year and the previous year."""
    totals_df = (
        _with_region(
            _aggregate_facts(facts, AUTHORITY, "year", "vehicle_type"), geography
        )
        .groupBy("region_name", "year", "vehicle_type")
        .agg(F.sum("vehicle_total").alias("vehicle_total"))
    )
    region_total = F.sum("vehicle_total").over(
        Window.partitionBy("region_name", "year")
    )
    year_window = Window.partitionBy("region_name", "vehicle_type").orderBy("year")
    return totals_df.withColumn(
        "share", try_divide("vehicle_total", region_total)
    ).withColumn(
        "previous_share", F.max("share").over(year_window.rangeBetween(-1, -1))
    )


def _aggregate_facts(facts: Facts, *grain: str) -> DataFrame:
    return facts.totals(*grain).filter("fact_rows > 0").drop("all_facts")


def _sum_total_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTAL_MEASURES]


def _with_region(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Add each authority's `region_name`, using the minimum if several match and null if none."""
    regions_df = geography.groupBy(
        col("local_authority_ons_code").alias(AUTHORITY)
    ).agg(F.min("region_name").alias("region_name"))
    return df.join(regions_df, AUTHORITY, "left")
