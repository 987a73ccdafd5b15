"""Match traffic counts to weather reports from the same authority."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, expr, sequence
from pyspark.sql.types import LongType, StringType, StructType

from tallyway.functions.clock import DAY, SECONDS_PER_HOUR, count_time, epoch_day
from tallyway.operators.nearest_time import NearestTimeMatcher
from tallyway.operators.ranking import first_per_group
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import AUTHORITY, SITE_KEY, fields
from tallyway.sources.catalog import Table, TableSpec

# A report can match a count only if they are less than this many seconds apart.
TOLERANCE = DAY

CANDIDATE_TOLERANCES = (
    SECONDS_PER_HOUR // 4,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    DAY,
    7 * DAY,
)

COUNTED_HOUR_KEY = (AUTHORITY, "count_time")

WEATHER_MATCHES = TableSpec(
    "weather_matches",
    StructType(
        fields(StringType(), AUTHORITY)
        + fields(LongType(), "count_time", "count_rows", "weather_time")
        + fields(StringType(), "description")
    ),
    time_column="count_time",
)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by authority and minute, keeping the smallest description."""
    return first_per_group(reports, ["weather_time", "ons"], ["description"])


def build_nearest_report_join(
    tolerance: int = TOLERANCE, past_only: bool = False, standing: bool = False
) -> NearestTimeMatcher:
    """Build a nearest-time join from rows with an authority and a `count_time` to reports.

    Set `standing` if the reports are already deduplicated by authority and time.
    """
    return NearestTimeMatcher(
        *COUNTED_HOUR_KEY, "ons", "weather_time", tolerance, past_only, standing
    )


def aggregate_counted_hours(counts: DataFrame) -> DataFrame:
    """Return the number of count rows per authority and count time, excluding null keys."""
    timed_counts = counts.select(AUTHORITY, count_time().alias("count_time")).dropna()
    return timed_counts.groupBy(*COUNTED_HOUR_KEY).agg(count("*").alias("count_rows"))


def join_nearest_weather(
    counts: DataFrame, reports: DataFrame, past_only: bool = False
) -> DataFrame:
    """Return each count row's site and time with its nearest report, or nulls if none matches."""
    timed_counts = counts.select(*SITE_KEY, AUTHORITY, count_time().alias("count_time"))
    return build_nearest_report_join(past_only=past_only).join(timed_counts, reports)


def filter_hours_matched_to(
    hours: DataFrame,
    target_reports: DataFrame,
    other_reports: DataFrame,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Filter distinct counted `hours` to those whose nearest report time is in `target_reports`.

    The nearest report is chosen from both `target_reports` and `other_reports`, which may overlap.
    """
    target_times = target_reports.selectExpr("ons", "weather_time", "true AS wanted")
    report_times = (
        target_times.unionByName(
            other_reports.selectExpr("ons", "weather_time", "false AS wanted")
        )
        .groupBy("ons", "weather_time")
        .agg(expr("bool_or(wanted) AS wanted"))
    )
    matches = build_nearest_report_join(tolerance, standing=True).match(
        hours, report_times
    )
    return matches.filter("wanted").select(*COUNTED_HOUR_KEY)


def compute_tolerance_coverage(
    counts: DataFrame,
    reports: DataFrame,
    tolerances: Sequence[int] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Return the number of matched count rows and their mean gap per authority and tolerance.

    The join runs once, at the largest tolerance; the resulting gap is compared with each tolerance.
    """
    matches = build_nearest_report_join(max(tolerances)).match(
        aggregate_counted_hours(counts), reports.drop("description")
    )
    gaps_by_tolerance = matches.selectExpr(
        AUTHORITY,
        "count_rows",
        "abs(count_time - weather_time) AS gap",
        f"explode(array({', '.join(map(str, tolerances))})) AS tolerance_seconds",
    )
    matched_rows_sql = "if(gap < tolerance_seconds, count_rows, 0)"
    return gaps_by_tolerance.groupBy(AUTHORITY, "tolerance_seconds").agg(
        expr("sum(count_rows) AS count_rows"),
        expr(f"sum({matched_rows_sql}) AS matched_rows"),
        expr(
            f"try_divide(sum(gap * {matched_rows_sql}), sum({matched_rows_sql})) AS mean_gap"
        ),
    )


def read_nearby_days(
    scratch: ScratchFolder,
    table: Table,
    lookup_keys: DataFrame,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Read the rows for each lookup key's authority on days within `tolerance` seconds of its time.

    `lookup_keys` has two columns: an authority and a time in epoch seconds. Only the partitions
    covering those days are read. `table` must hold reports or counts, with a time column in epoch
    seconds.
    """
    if table.is_blank():
        return table.read_for_update()
    first_day, last_day = (epoch_day(f"(_at {sign} {tolerance})") for sign in "-+")
    days = lookup_keys.toDF("_code", "_at").select(
        "_code", explode(sequence(first_day, last_day))
    )
    days, metrics = scratch.keep_measured(
        days.toDF("_code", "_day").distinct(),
        periods=collect_set(table.period(f"(_day * {DAY})")),
    )
    authority_column = AUTHORITY if AUTHORITY in table.columns else "ons"
    join_condition = (col(authority_column) == col("_code")) & (
        epoch_day(table.spec.time_column) == col("_day")
    )
    return table.read_for_update(metrics["periods"]).join(
        days, join_condition, "left_semi"
    )


def store_matches(matches_table: Table, counts: DataFrame, reports: DataFrame) -> None:
    """Populate an empty `WEATHER_MATCHES` table with the nearest report for each counted hour."""
    matches_table.append(
        build_nearest_report_join().match(aggregate_counted_hours(counts), reports)
    )


def rematch_late_reports(matches_table: Table, late_reports: DataFrame) -> DataFrame:
    """Update the matches that a late report improves and return them with the old and new reports.

    Each stored match is already the best of all previously loaded reports, so those are not reread.
    """
    stored = matches_table.read_for_update().withColumnsRenamed(
        {"weather_time": "old_weather_time", "description": "old_description"}
    )
    new_sort_key, old_sort_key = (
        f"named_struct('gap', abs({prefix}weather_time - count_time),"
        f" 'time', {prefix}weather_time, 'text', {prefix}description)"
        for prefix in ("", "old_")
    )
    updated = ScratchFolder.until_exit(matches_table.spark).keep(
        build_nearest_report_join()
        .match(stored, late_reports)
        .filter(
            f"weather_time IS NOT NULL AND (old_weather_time IS NULL OR {new_sort_key} < {old_sort_key})"
        )
    )
    matches_table.merge(updated, COUNTED_HOUR_KEY)
    return updated.withColumnsRenamed(
        {"weather_time": "new_weather_time", "description": "new_description"}
    )
