"""Measure the effect of weather on traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from tallyway.functions.clock import count_time
from tallyway.operators.reshape import unpivot_measures
from tallyway.schemas import AUTHORITY, SITE_KEY, VEHICLE_COLUMNS
from tallyway.weather.matching import build_nearest_report_join


def compute_weather_effects(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare observed and expected traffic per weather description and vehicle type.

    A count's expected value is the mean for its site and hour of day across all weather, which
    controls for differences in baseline traffic between sites. Counts are pre-aggregated by site,
    hour and description, so the window that computes the mean reads one row per description.
    """
    baseline_key = (*SITE_KEY, "hour")
    timed_counts = counts.select(
        *baseline_key, AUTHORITY, count_time().alias("count_time"), *VEHICLE_COLUMNS
    )
    subtotals = (
        build_nearest_report_join()
        .join(timed_counts, reports, "inner")
        .groupBy(*baseline_key, "description")
        .agg(
            *(expr(f"count_if({name} >= 0) AS n_{name}") for name in VEHICLE_COLUMNS),
            *(
                expr(f"sum(greatest({name}, 0)) AS sum_{name}")
                for name in VEHICLE_COLUMNS
            ),
        )
    )
    window_sql = f"OVER (PARTITION BY {', '.join(baseline_key)})"
    with_means = subtotals.selectExpr(
        "*",
        *(
            f"try_divide(sum(sum_{name}) {window_sql}, sum(n_{name}) {window_sql}) AS mean_{name}"
            for name in VEHICLE_COLUMNS
        ),
    )
    per_description = with_means.groupBy("description").agg(
        *(
            expr(
                f"struct(sum(n_{name}) AS observations, sum(sum_{name}) AS vehicle_total,"
                f" sum(n_{name} * mean_{name}) AS expected_total) AS {name}"
            )
            for name in VEHICLE_COLUMNS
        )
    )
    return (
        unpivot_measures(per_description, ["description"], value="totals")
        .select("description", "vehicle_type", "totals.*")
        .filter("observations > 0")
        .withColumn("effect", try_divide("vehicle_total", "expected_total"))
    )
