"""Compute annual flows from permanent counters and evaluate the estimates against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    median,
    month,
    weekday,
    when,
    year,
)

from tallyway.functions.measures import null_if_negative
from tallyway.operators.reshape import unpivot_measures
from tallyway.schemas import VEHICLE_COLUMNS

# Number of (month, day of week) combinations in a year.
MONTH_WEEKDAY_CELLS = 12 * 7

# A daily count above OUTLIER_FACTOR * annual median + OUTLIER_MARGIN is treated as a digit error.
OUTLIER_FACTOR = 5
OUTLIER_MARGIN = 20

_POINT_YEAR_KEYS = ("count_point_id", "year")


def compute_measured_annual_flows(daily_df: DataFrame) -> DataFrame:
    """Compute the measured `annual_daily_flow` per count point, year and vehicle type.

    Days are first averaged per month and day of week, so that an outage does not bias the result
    towards other seasons. `coverage` is the fraction of those 84 cells with data, and `days_used` is
    the number of days in them. Incomplete days, all-zero days and outliers are excluded. Duplicate
    records for a day are merged by taking the minimum valid count per vehicle type.
    """
    full_days_df = daily_df.filter("count_date IS NOT NULL AND hours_recorded = 24")
    nonzero_days_df = full_days_df.filter(greatest(*VEHICLE_COLUMNS) > 0)
    deduplicated_df = nonzero_days_df.groupBy(
        "count_point_id", col("count_date").cast("date").alias("day")
    ).agg(*(F.min(null_if_negative(name)).alias(name) for name in VEHICLE_COLUMNS))
    summary_exprs = (
        f"struct(avg({name}) AS flow, count({name}) AS days) AS {name}"
        for name in VEHICLE_COLUMNS
    )
    cells_df = (
        deduplicated_df.withColumn("year", year("day"))
        .withColumns({name: _null_if_outlier(name) for name in VEHICLE_COLUMNS})
        .groupBy(
            *_POINT_YEAR_KEYS,
            month("day").alias("month"),
            weekday("day").alias("weekday"),
        )
        .agg(*map(expr, summary_exprs))
    )
    return (
        unpivot_measures(
            cells_df.drop("month", "weekday"), _POINT_YEAR_KEYS, value="cell"
        )
        .filter("cell.days > 0")
        .groupBy(*_POINT_YEAR_KEYS, "vehicle_type")
        .agg(
            avg("cell.flow").alias("annual_daily_flow"),
            F.sum("cell.days").alias("days_used"),
            (F.count("*") / MONTH_WEEKDAY_CELLS).alias("coverage"),
        )
    )


def compute_estimation_errors(
    estimated_df: DataFrame, measured_df: DataFrame, least_coverage: float = 0.75
) -> DataFrame:
    """Compute the error of estimated against measured annual flows, per vehicle type and method.

    Both metrics are fractions of the measured traffic: `bias` sums signed errors and
    `absolute_error` sums absolute errors. Years with coverage below `least_coverage` are excluded
    because they are not reliable ground truth.
    """
    ground_truth_df = measured_df.filter(col("coverage") >= least_coverage).select(
        *_POINT_YEAR_KEYS, "vehicle_type", col("annual_daily_flow").alias("truth")
    )
    return (
        estimated_df.join(ground_truth_df, [*_POINT_YEAR_KEYS, "vehicle_type"])
        .groupBy("vehicle_type", "method")
        .agg(
            expr("count(*) AS point_years"),
            expr("try_divide(sum(annual_daily_flow - truth), sum(truth)) AS bias"),
            expr(
                "try_divide(sum(abs(annual_daily_flow - truth)), sum(truth)) AS absolute_error"
            ),
        )
    )


def _null_if_outlier(count: str) -> Column:
    annual_median = median(count).over(Window.partitionBy(*_POINT_YEAR_KEYS))
    return when(
        col(count) <= OUTLIER_FACTOR * annual_median + OUTLIER_MARGIN, col(count)
    )
