"""Detection of count points that are overdue for a count."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, expr, lit, make_date, when


def find_overdue_points(
    counts_df: DataFrame,
    today: date | None = None,
    major_months: int = 12,
    minor_months: int = 36,
) -> DataFrame:
    """Return the count points whose next count was due before `today`.

    A point is due `major_months` or `minor_months` after its last day with a valid motor total. It
    is major if any valid row has the road type `Major`. `mean_flow` is the mean hourly total on
    that last day, for use in prioritisation.

    `today` defaults to the end of the last survey season: the latest year with at least 10% as
    many rows as the largest year. This threshold excludes outlier dates.
    """
    valid_df = counts_df.filter(
        "count_date IS NOT NULL AND all_motor_vehicles >= 0"
    ).withColumn("day", col("count_date").cast("date"))
    as_of_date = lit(today) if today else _get_last_season_end(valid_df)
    interval_months = when(col("major"), major_months).otherwise(minor_months)
    return (
        valid_df.groupBy("count_point_id", "day")
        .agg(
            expr("bool_or(road_type <=> 'Major') AS major"),
            expr("avg(all_motor_vehicles) AS mean_flow"),
        )
        .groupBy("count_point_id")
        .agg(
            expr("bool_or(major) AS major"),
            expr("max(day) AS last_counted"),
            expr("max_by(mean_flow, day) AS mean_flow"),
        )
        .withColumn("due", add_months("last_counted", interval_months))
        .withColumn("days_overdue", datediff(as_of_date, "due"))
        .filter("days_overdue > 0")
    )


def _get_last_season_end(counts_df: DataFrame) -> Column:
    rows_by_year = dict(counts_df.groupBy(F.year("day")).count().collect())
    max_rows = max(rows_by_year.values(), default=0)
    season_years = [
        year for year, row_count in rows_by_year.items() if 10 * row_count >= max_rows
    ]
    return make_date(lit(max(season_years, default=None)), lit(12), lit(31))
