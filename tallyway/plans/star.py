"""Definitions of the six star schema tables and the state tables used for incremental updates."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from tallyway.operators.joins import join_skewed
from tallyway.schemas import (
    AUTHORITY,
    COUNTS,
    OBSERVATION_KEY,
    REVISION_HEADER,
    ROAD_COLUMNS,
    VEHICLE_COLUMNS,
    fields,
)
from tallyway.sources.catalog import Database, Table, TableSpec
from tallyway.weather.parsing import REPORT_FIELDS

D_REGION_AUTHORITY = TableSpec(
    "d_region_authority",
    StructType(
        fields(StringType(), "region_id", "region_name", "region_ons_code")
        + fields(
            StringType(),
            "local_authority_ons_code",
            "local_authority_id",
            "local_authority_name",
        )
    ),
)
D_TIME = TableSpec(
    "d_time",
    StructType(
        fields(LongType(), "d_time_id")
        + fields(IntegerType(), "year", "month", "day", "hour", "dayofweek")
    ),
)
D_ROAD = TableSpec(
    "d_road",
    StructType(fields(LongType(), "d_road_id") + fields(StringType(), *ROAD_COLUMNS)),
)
D_VEHICLE_TYPE = TableSpec(
    "d_vehicle_type",
    StructType(fields(LongType(), "d_vehicle_type_id") + fields(StringType(), "name")),
)
D_WEATHER = TableSpec(
    "d_weather",
    StructType(
        fields(LongType(), "d_weather_id") + fields(StringType(), "description")
    ),
)
F_RIDES = TableSpec(
    "f_rides",
    StructType(
        fields(StringType(), "direction_of_travel", AUTHORITY)
        + fields(IntegerType(), "vehicle_count")
        + fields(
            LongType(), "d_time_id", "d_weather_id", "d_road_id", "d_vehicle_type_id"
        )
    ),
    time_column="d_time_id",
)

# Listed in load order.
DIMENSIONS = (D_REGION_AUTHORITY, D_TIME, D_ROAD, D_VEHICLE_TYPE, D_WEATHER)
STAR_TABLES = (*DIMENSIONS, F_RIDES)

# Dimensions that supply surrogate keys to the fact table.
FACT_DIMENSIONS = (D_ROAD, D_VEHICLE_TYPE, D_WEATHER)

_COUNT_FIELDS = fields(LongType(), "count_time") + [
    COUNTS[name]
    for name in (*OBSERVATION_KEY, "year", AUTHORITY, *ROAD_COLUMNS, *VEHICLE_COLUMNS)
]

# Source data and rules used to build the facts, stored so that an update can re-rank the counts.
# A weather report stays pending until an input line adds its description to the weather dimension.
DELIVERED_COUNTS = TableSpec(
    "delivered_counts", StructType(_COUNT_FIELDS), "count_time"
)
RECEIVED_REVISIONS = TableSpec(
    "received_revisions", StructType(REVISION_HEADER + _COUNT_FIELDS), "count_time"
)
USABLE_REPORTS = TableSpec(
    "usable_reports",
    StructType(REPORT_FIELDS + fields(LongType(), "d_weather_id")),
    "weather_time",
)
PENDING_REPORTS = TableSpec("waiting_reports", StructType(REPORT_FIELDS))
FACT_RULES = TableSpec(
    "fact_rules",
    StructType(
        fields(LongType(), "tolerance") + fields(BooleanType(), "partial_roads")
    ),
)
FACT_SOURCES = (
    FACT_RULES,
    DELIVERED_COUNTS,
    RECEIVED_REVISIONS,
    USABLE_REPORTS,
    PENDING_REPORTS,
)

# Tracks the tables completed by the current full load and the run that completed each one.
LOAD_LOG = TableSpec(
    "load_log",
    StructType(
        fields(StringType(), "table_name") + fields(IntegerType(), "finished_in_run")
    ),
)

# Each road segment and counted hour has eleven fact rows, one per vehicle type.
ROAD_HOUR_KEY = ("d_time_id", "d_road_id")
FACT_KEY = (*ROAD_HOUR_KEY, "d_vehicle_type_id")

LABELLED_FACT_COLUMNS = (
    "direction_of_travel",
    AUTHORITY,
    "vehicle_count",
    "d_time_id",
    "description",
    *ROAD_COLUMNS,
    "d_vehicle_type_id",
)


class Star:
    """Access to the star schema in a database. Tables are created lazily on first use."""

    def __init__(self, database: Database):
        self.database = database
        self.spark = database.spark

    @cached_property
    def geography(self) -> Table:
        return self.database.table(D_REGION_AUTHORITY)

    @cached_property
    def times(self) -> Table:
        return self.database.table(D_TIME)

    @cached_property
    def roads(self) -> Table:
        return self.database.table(D_ROAD)

    @cached_property
    def vehicle_types(self) -> Table:
        return self.database.table(D_VEHICLE_TYPE)

    @cached_property
    def weather(self) -> Table:
        return self.database.table(D_WEATHER)

    @cached_property
    def rides(self) -> Table:
        return self.database.table(F_RIDES)

    def drop(self) -> None:
        """Drop the load log and fact source tables, then the six star tables, if they exist."""
        for spec in (LOAD_LOG, *FACT_SOURCES, *STAR_TABLES):
            Table(self.database, spec).drop()

    def drop_sources(self) -> None:
        """Drop the fact source tables in preparation for reloading the facts."""
        for spec in FACT_SOURCES:
            Table(self.database, spec).drop()

    def rebuild(self) -> None:
        """Drop the six star tables and recreate them empty."""
        self.drop()
        for spec in STAR_TABLES:
            self.database.table(spec)

    def require_dimensions(self) -> None:
        """Raise RuntimeError if a dimension that supplies surrogate keys is not yet loaded."""
        tables = map(self.database.table, FACT_DIMENSIONS)
        if missing := [table.name for table in tables if table.is_blank()]:
            raise RuntimeError(
                f"the facts need {', '.join(missing)} to be loaded first"
            )

    def labelled(self, facts_df: DataFrame | None = None) -> DataFrame:
        """Replace road and weather ids with their attributes in the given or stored facts."""
        facts_df = self.rides.read_in_small_tasks() if facts_df is None else facts_df
        extra_columns = [
            name for name in facts_df.columns if name not in F_RIDES.schema.names
        ]
        return (
            join_skewed(facts_df, self.weather.read(), ["d_weather_id"])
            .join(self.roads.read_for_look_up(), "d_road_id")
            .select(*LABELLED_FACT_COLUMNS, *extra_columns)
        )

    def named_facts(self, periods: Collection[int] | None = None) -> DataFrame:
        """Return labelled facts with `vehicle_type` names, optionally filtered to `periods`."""
        vehicle_types_df = get_vehicle_type_ids(self.vehicle_types.read())
        facts_df = self.rides.read_in_small_tasks(periods)
        joined_df = self.labelled(facts_df).join(vehicle_types_df, "d_vehicle_type_id")
        return joined_df.select(*LABELLED_FACT_COLUMNS, "vehicle_type")


def get_vehicle_type_ids(dimension_df: DataFrame) -> DataFrame:
    """Return a broadcast lookup of the id for each valid `vehicle_type` (at most eleven rows)."""
    return broadcast(
        dimension_df.filter(f"name IN {VEHICLE_COLUMNS}")
        .groupBy(col("name").alias("vehicle_type"))
        .agg(F.min("d_vehicle_type_id").alias("d_vehicle_type_id"))
    )
