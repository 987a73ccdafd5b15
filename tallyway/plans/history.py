"""Count points as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, struct

from tallyway.operators.ranking import first_per_group
from tallyway.schemas import AUTHORITY, ROAD_COLUMNS

TRACKED_COLUMNS = (AUTHORITY, *ROAD_COLUMNS)


def build_count_point_history(counts: DataFrame) -> DataFrame:
    """Return one row per interval in which a count point's authority and segment were unchanged.

    Each day uses the point's most frequent state, so an outlier row does not create a new version.
    `valid_to` is the next version's first day, or null for the current version. Rows are reduced
    to one per point and day before any window is applied over a whole point.
    """
    point_day_key = ["count_point_id", "day"]
    state_counts = (
        counts.filter("count_date IS NOT NULL")
        .withColumn("day", col("count_date").cast("date"))
        .groupBy(*point_day_key, *TRACKED_COLUMNS)
        .count()
    )
    daily_states = first_per_group(
        state_counts, point_day_key, [desc("count"), *TRACKED_COLUMNS]
    )

    state = struct(*TRACKED_COLUMNS)
    day_window = Window.partitionBy("count_point_id").orderBy("day")
    version_window = Window.partitionBy("count_point_id").orderBy("version")
    return (
        daily_states.withColumn(
            "changed", ~state.eqNullSafe(lag(state).over(day_window))
        )
        .withColumn("version", count_if("changed").over(day_window).cast("int"))
        .groupBy("count_point_id", "version", *TRACKED_COLUMNS)
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_counted"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "count_point_id",
            "version",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "days_counted"
        )
    )
