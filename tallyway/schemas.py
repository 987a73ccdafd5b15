"""Schemas and column names of the source data."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The misspelling matches the header of the source count files.
AUTHORITY = "local_authoirty_ons_code"

# Composite key of a road segment.
ROAD_COLUMNS = (
    "road_name",
    "road_category",
    "road_type",
    "start_junction_road_name",
    "end_junction_road_name",
)

POSITION_COLUMNS = ("easting", "northing", "latitude", "longitude")
LENGTH_COLUMNS = ("link_length_km", "link_length_miles")

# Vehicle count columns in file order, which also matches vehicle type IDs 1 to 11.
VEHICLE_COLUMNS = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "hgvs_2_rigid_axle",
    "hgvs_3_rigid_axle",
    "hgvs_4_or_more_rigid_axle",
    "hgvs_3_or_4_articulated_axle",
    "hgvs_5_articulated_axle",
    "hgvs_6_articulated_axle",
)
MOTOR_COLUMNS = tuple(name for name in VEHICLE_COLUMNS if name != "pedal_cycles")
HGV_COLUMNS = tuple(name for name in VEHICLE_COLUMNS if name.startswith("hgvs_"))

# Maps each total column to the columns it sums. The subtotal comes first.
TOTAL_COMPONENTS = {"all_hgvs": HGV_COLUMNS, "all_motor_vehicles": MOTOR_COLUMNS}
TOTAL_COLUMNS = tuple(TOTAL_COMPONENTS)

# A site is one direction at a count point; an observation is one hourly count at a site.
SITE_KEY = ("count_point_id", "direction_of_travel")
OBSERVATION_KEY = (*SITE_KEY, "count_date", "hour")


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable field of type `data_type` for each name."""
    return [StructField(name, data_type) for name in names]


def require_columns(
    schema: StructType, actual_columns: Collection[str], source: str
) -> None:
    """Raise a `ValueError` naming `source` if any schema column is not in `actual_columns`."""
    if missing := [name for name in schema.names if name not in actual_columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


COUNTS = StructType(
    fields(LongType(), "count_point_id")
    + fields(StringType(), "direction_of_travel")
    + fields(IntegerType(), "year")
    + fields(TimestampNTZType(), "count_date")
    + fields(IntegerType(), "hour")
    + fields(StringType(), AUTHORITY, *ROAD_COLUMNS, *POSITION_COLUMNS, *LENGTH_COLUMNS)
    + fields(IntegerType(), *VEHICLE_COLUMNS, *TOTAL_COLUMNS)
)
COUNT_COLUMNS = tuple(COUNTS.names)

REVISION_HEADER = (
    fields(LongType(), "revision_id")
    + fields(TimestampNTZType(), "received_at")
    + fields(BooleanType(), "withdrawn")
)
REVISIONS = StructType(REVISION_HEADER + COUNTS.fields)

# Daily totals over all directions, from the few count points that have a permanent counter.
PERMANENT_COUNTS = StructType(
    fields(LongType(), "count_point_id")
    + fields(TimestampNTZType(), "count_date")
    + fields(IntegerType(), "hours_recorded", *VEHICLE_COLUMNS)
)

AUTHORITIES = StructType(
    fields(
        StringType(),
        "local_authority_ons_code",
        "local_authority_id",
        "local_authority_name",
        "region_ons_code",
    )
)

REGIONS = StructType(
    fields(StringType(), "region_id", "region_name", "region_ons_code")
)

WEATHER_LINES = StructType(fields(StringType(), "value"))

FILE_LINES = StructType(
    fields(StringType(), "file_name")
    + fields(LongType(), "line_no")
    + fields(StringType(), "raw_line")
)
