"""Fall back to regional weather for hours that an authority's own reports do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyway.functions.clock import SECONDS_PER_HOUR
from tallyway.operators.nearest_time import NearestTimeMatcher
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import AUTHORITY
from tallyway.weather.matching import (
    COUNTED_HOUR_KEY,
    aggregate_counted_hours,
    build_nearest_report_join,
)

# Reports from other authorities are geographically further away, so use a tighter time tolerance.
REGIONAL_FALLBACK_TOLERANCE = 3 * SECONDS_PER_HOUR

_REGION_KEY = "region_ons_code"


def match_regional_fallback(
    counts: DataFrame,
    reports: DataFrame,
    authorities: DataFrame,
    tolerance: int = REGIONAL_FALLBACK_TOLERANCE,
) -> DataFrame:
    """Left join each unmatched counted hour to the nearest report in its region.

    `lending_authority` is the authority that issued the report. An authority listed in several
    regions is assigned to the one with the smallest code. Ties are broken by earliest report time,
    then smallest description, then smallest authority code.
    """
    regions = authorities.groupBy(col("local_authority_ons_code").alias(AUTHORITY)).agg(
        F.min(_REGION_KEY).alias(_REGION_KEY)
    )
    unmatched_hours = ScratchFolder.until_exit(counts.sparkSession).keep(
        build_nearest_report_join()
        .match(aggregate_counted_hours(counts), reports.drop("description"))
        .filter("weather_time IS NULL")
        .join(regions, AUTHORITY, "left")
        .select(*COUNTED_HOUR_KEY, "count_rows", _REGION_KEY)
    )
    regional_reports = reports.join(
        regions.withColumnRenamed(AUTHORITY, "ons"), "ons"
    ).selectExpr(_REGION_KEY, "weather_time", "description", "ons AS lending_authority")
    matcher = NearestTimeMatcher(
        _REGION_KEY, "count_time", _REGION_KEY, "weather_time", tolerance
    )
    return matcher.join(unmatched_hours, regional_reports)
