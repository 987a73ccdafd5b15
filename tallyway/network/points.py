"""Spatial analysis of count points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyway.functions.measures import parse_grid_coordinate
from tallyway.operators.joins import join_null_safe
from tallyway.operators.nearest_point import (
    POSITION_COLUMNS,
    find_nearest_within_radius,
)
from tallyway.runtime.scratch import ScratchFolder

# Coordinates have at most nine digits, so a position packs into one order-preserving integer.
_COORDINATE_RANGE = 10**9


def find_nearest_major_points(
    counts: DataFrame, radius_metres: int = 2000
) -> DataFrame:
    """Match each minor-road count point to the nearest major-road point in the radius, or nulls.

    A point is major if any of its rows has road type Major. Its position is the minimum valid
    (easting, northing) among its rows. Points with no valid position are dropped.
    """
    scratch = ScratchFolder.until_exit(counts.sparkSession)
    packed_position = parse_grid_coordinate(
        "easting"
    ) * _COORDINATE_RANGE + parse_grid_coordinate("northing")
    points = scratch.keep(
        counts.groupBy("count_point_id")
        .agg(
            F.min(packed_position).alias("packed"),
            expr("bool_or(road_type <=> 'Major') AS major"),
        )
        .filter("packed IS NOT NULL")
        .selectExpr(
            "count_point_id",
            "major",
            f"packed DIV {_COORDINATE_RANGE} AS x",
            f"packed % {_COORDINATE_RANGE} AS y",
        )
    )
    minor_points = points.filter("NOT major")
    major_points = points.filter("major").withColumnRenamed(
        "count_point_id", "target_id"
    )
    nearest = find_nearest_within_radius(
        scratch, minor_points, major_points, radius_metres
    )
    return join_null_safe(minor_points, nearest, POSITION_COLUMNS, "left").selectExpr(
        "count_point_id", "target_id AS major_point_id", "distance AS distance_m"
    )
