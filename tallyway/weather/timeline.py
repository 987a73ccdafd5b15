"""Time-series analysis of each authority's weather reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tallyway.functions.clock import DAY, count_time, epoch_day
from tallyway.operators.joins import salted_join
from tallyway.operators.runs import find_runs
from tallyway.schemas import AUTHORITY
from tallyway.weather.matching import aggregate_counted_hours, deduplicate_reports

# Partition windows into blocks of this many days so no task processes an authority's full history.
BLOCK_DAYS = 32


def sessionise_reports(reports: DataFrame) -> DataFrame:
    """Group each authority's consecutive reports with the same description into sessions.

    A gap of a day or more also ends a session. Reports for the same minute are deduplicated,
    keeping the smallest description.
    """
    deduplicated = deduplicate_reports(reports)
    runs = find_runs(
        deduplicated, ["ons"], "weather_time", "description", DAY - 1, BLOCK_DAYS * DAY
    )
    return runs.selectExpr(
        "ons",
        "run_start AS start_time",
        "run_end AS end_time",
        "run_points AS report_times",
        "description",
    )


def find_outages(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Find gaps between an authority's reports that contain counts at least a day from both ends.

    Such counts always fall on a day with no reports. Gaps are therefore detected on one row per
    authority and day, and counts are joined to them with an equi-join on day, not a range join.
    """
    timed_counts = (
        counts.select(
            "count_point_id", col(AUTHORITY).alias("ons"), count_time().alias("time")
        )
        .dropna(subset=["ons", "time"])
        .groupBy("count_point_id", "ons", "time", epoch_day("time").alias("day"))
        .agg(count("*").alias("count_rows"))
    )
    days = (
        reports.select("ons", epoch_day("weather_time").alias("day"), "weather_time")
        .unionByName(timed_counts.select("ons", "day"), allowMissingColumns=True)
        .groupBy("ons", "day")
        .agg(
            F.min("weather_time").alias("earliest"),
            F.max("weather_time").alias("latest"),
        )
    )
    day_window = Window.partitionBy("ons").orderBy("day")
    days_without_reports = days.withColumns(
        {
            "last_before": expr("lag(latest) IGNORE NULLS").over(day_window),
            "first_after": expr("lead(earliest) IGNORE NULLS").over(day_window),
        }
    ).filter("earliest IS NULL")
    return (
        salted_join(
            timed_counts.hint("merge"),
            days_without_reports,
            ["ons", "day"],
            ["count_point_id"],
        )
        .filter(f"time - last_before >= {DAY} AND first_after - time >= {DAY}")
        .groupBy("ons", "last_before", "first_after")
        .agg(
            F.sum("count_rows").alias("stranded_rows"),
            count_distinct("count_point_id").alias("count_points"),
        )
    )


def summarise_surrounding_weather(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarise all reports less than a day from each counted hour.

    A sweep line avoids joining hours to individual reports. Each report adds 1 when it comes into
    range, a day before its time, and subtracts 1 a day after, so a running sum per description
    gives the number of reports in range at any time. Each hour samples that sum for the
    descriptions reported on the same or an adjacent day.
    """
    hours = aggregate_counted_hours(counts).select(
        col(AUTHORITY).alias("ons"),
        col("count_time").alias("time"),
        epoch_day("count_time").alias("day"),
    )
    dated_reports = reports.withColumn("day", epoch_day("weather_time"))
    nearby_descriptions = dated_reports.selectExpr(
        "ons", "description", "explode(sequence(day - 1, day + 1)) AS day"
    )
    sample_points = hours.join(
        nearby_descriptions.distinct(), ["ons", "day"], "left"
    ).selectExpr(
        "ons",
        "description",
        f"floor(day / {BLOCK_DAYS}) AS block",
        "time",
        "0L AS step",
    )

    first_block, last_block = (f"floor((day {sign} 1) / {BLOCK_DAYS})" for sign in "-+")
    boundary_events = (
        dated_reports.groupBy("ons", "description", "day", "weather_time")
        .agg(count("*").alias("n"))
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
        .selectExpr(
            "ons",
            "description",
            "block",
            f"stack(2, weather_time - {DAY - 1}, n, weather_time + {DAY}, -n) AS (time, step)",
        )
    )

    running_window = Window.partitionBy("block", "ons", "description").orderBy("time")
    reports_in_range = (
        sample_points.unionByName(boundary_events)
        .withColumn("seen", F.sum("step").over(running_window))
        .filter("step = 0")
    )
    return (
        reports_in_range.groupBy("time", "ons")
        .agg(
            expr("sum(seen) AS reports"),
            expr("count_if(seen > 0) AS descriptions"),
            expr(
                "min(struct(-seen, description)) FILTER (WHERE seen > 0) AS most_seen"
            ),
            expr("max(seen) AS prevailing_reports"),
        )
        .selectExpr(
            f"ons AS {AUTHORITY}",
            "time AS count_time",
            "reports",
            "descriptions",
            "most_seen.description AS prevailing",
            "prevailing_reports",
        )
    )
