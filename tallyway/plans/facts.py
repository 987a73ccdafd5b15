"""Build facts from traffic counts and weather reports.

Counts stay in wide format, with eleven vehicle columns, through every join and shuffle. They are
unpivoted to one row per vehicle type only in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tallyway.functions.clock import count_time
from tallyway.operators.joins import join_null_safe, join_skewed
from tallyway.operators.ranking import first_per_group
from tallyway.operators.reshape import unpivot_measures
from tallyway.operators.sieve import BloomFilter
from tallyway.plans import dimensions
from tallyway.plans.star import LABELLED_FACT_COLUMNS, get_vehicle_type_ids
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import AUTHORITY, ROAD_COLUMNS, SITE_KEY, VEHICLE_COLUMNS, fields
from tallyway.sources.catalog import TableSpec
from tallyway.weather.matching import (
    TOLERANCE,
    build_nearest_report_join,
    deduplicate_reports,
)
from tallyway.weather.parsing import parse_reports_and_descriptions

# Stores the description text, as it also uses reports that are missing from the weather dimension.
F_RIDES_PER_OBSERVATION = TableSpec(
    "f_rides_per_observation",
    StructType(
        fields(LongType(), "count_point_id")
        + fields(StringType(), "direction_of_travel", AUTHORITY)
        + fields(IntegerType(), "vehicle_count")
        + fields(StringType(), "description")
        + fields(LongType(), "d_time_id", "d_road_id", "d_vehicle_type_id")
    ),
    time_column="d_time_id",
)

# Count columns carried into the facts, in tie-break order.
COUNT_VALUE_COLUMNS = (AUTHORITY, "direction_of_travel", *VEHICLE_COLUMNS)

# All count columns needed by the dimension and fact loads.
LOADED_COLUMNS = ("year", "count_date", "hour", *ROAD_COLUMNS, *COUNT_VALUE_COLUMNS)


@dataclass(frozen=True)
class FactRules:
    """Rules that determine which counts are loaded as facts.

    A count needs a report less than `tolerance` seconds away. By default all five road columns
    must also be non-null, which excludes most minor roads because they have no junction names;
    set `partial_roads` to include them.
    """

    tolerance: int = TOLERANCE
    partial_roads: bool = False


def filter_eligible_counts(
    counts: DataFrame, rules: FactRules = FactRules()
) -> DataFrame:
    """Keep counts with a timestamp and the required road columns, and select the fact inputs."""
    timestamped = counts.withColumn("count_time", count_time())
    required_columns = (
        ["count_time"] if rules.partial_roads else ["count_time", *ROAD_COLUMNS]
    )
    eligible = timestamped.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )
    return eligible.selectExpr("count_time", *ROAD_COLUMNS, *COUNT_VALUE_COLUMNS)


def with_road_ids(df: DataFrame, roads: DataFrame) -> DataFrame:
    """Replace the five road columns with the segment's id from the road dimension."""
    return join_null_safe(df, roads, ROAD_COLUMNS).drop(*ROAD_COLUMNS)


def with_weather_ids(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather id to materialized reports, or null if the dimension lacks the description.

    The join is skewed: a dozen descriptions cover nearly all reports, so those bypass the shuffle.
    """
    return join_skewed(reports, weather, ["description"], "left")


def get_loadable_reports(lines: DataFrame) -> DataFrame:
    """Return the deduplicated reports that a load would use, without reading a dimension table."""
    reports, descriptions = parse_reports_and_descriptions(
        ScratchFolder.until_exit(lines.sparkSession), lines
    )
    return deduplicate_reports(
        join_skewed(reports, descriptions, ["description"], "left_semi")
    )


def deduplicate_road_hours(
    matched: DataFrame, road_key: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Keep the matched count with the nearest weather report for each road and count time.

    The sort order covers every column that reaches the facts, so the result is deterministic.
    """
    order_by = [
        expr("abs(count_time - weather_time)"),
        "weather_time",
        "description",
        *tie_breakers,
    ]
    return first_per_group(matched, ["count_time", *road_key], order_by)


def road_hours(
    eligible_counts: DataFrame,
    reports: DataFrame,
    rules: FactRules = FactRules(),
    roads: DataFrame | None = None,
) -> DataFrame:
    """Return one wide row per `d_time_id` and road, from eligible counts that match a report.

    `reports` must be deduplicated, as returned by `get_loadable_reports`. If the `roads` dimension
    is given, the road columns are replaced with the road id before the counts are shuffled.
    """
    df, road_key = eligible_counts, ROAD_COLUMNS
    if roads is not None:
        df = with_road_ids(eligible_counts, roads)
        road_key = ["d_road_id"]
    matched = build_nearest_report_join(rules.tolerance, standing=True).join(
        df, reports, "inner", eligible_counts
    )
    deduplicated = deduplicate_road_hours(matched, road_key, COUNT_VALUE_COLUMNS)
    return deduplicated.drop("weather_time").withColumnRenamed(
        "count_time", "d_time_id"
    )


def build_keyed_road_hours(
    counts: DataFrame,
    reports: DataFrame,
    roads: DataFrame,
    rules: FactRules = FactRules(),
) -> DataFrame:
    """Build road hours with ids instead of labels, given `reports` from `with_weather_ids`."""
    unique_reports = deduplicate_reports(reports.filter("d_weather_id IS NOT NULL"))
    return road_hours(
        filter_eligible_counts(counts, rules), unique_reports, rules, roads
    ).drop("description")


def unpivot_vehicle_types(wide: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Unpivot each wide row into eleven rows with `vehicle_type`, its id and `vehicle_count`."""
    id_columns = [name for name in wide.columns if name not in VEHICLE_COLUMNS]
    return unpivot_measures(wide, id_columns).join(
        get_vehicle_type_ids(vehicle_types), "vehicle_type"
    )


def build_labelled_road_hours(
    counts: DataFrame, lines: DataFrame, rules: FactRules = FactRules()
) -> DataFrame:
    """Build the road hours a load would select, with labels instead of ids, using no tables."""
    return road_hours(
        filter_eligible_counts(counts, rules), get_loadable_reports(lines), rules
    )


def named_facts(labelled_road_hours: DataFrame) -> DataFrame:
    """Unpivot `build_labelled_road_hours` output into the rows `Star.named_facts` returns after a load."""
    facts = unpivot_vehicle_types(
        labelled_road_hours, dimensions.vehicle_types(labelled_road_hours.sparkSession)
    )
    return facts.select(*LABELLED_FACT_COLUMNS, "vehicle_type")


def build_observation_hours(
    counts: DataFrame, reports: DataFrame, roads: DataFrame
) -> DataFrame:
    """Return one wide row per count point, direction and `d_time_id`, with road id and any weather.

    Unlike `road_hours`, this keeps both directions and all count points of a road. Only possible
    duplicates are ranked, at the cost of scanning `counts` several times.
    """
    keys = ("count_time", *SITE_KEY)
    value_columns = (AUTHORITY, *ROAD_COLUMNS, *VEHICLE_COLUMNS)
    timestamped = counts.select(
        count_time().alias("count_time"), *SITE_KEY, *value_columns
    )
    timestamped = timestamped.filter("count_time IS NOT NULL")
    bloom = BloomFilter.of_repeats(timestamped, keys)
    deduplicated = bloom.rest(timestamped).unionByName(
        first_per_group(bloom.suspects(timestamped), keys, value_columns)
    )
    matched = build_nearest_report_join().join(
        with_road_ids(deduplicated, roads), reports, moments=timestamped
    )
    return matched.drop("weather_time").withColumnRenamed("count_time", "d_time_id")
