"""Junction graph, with junctions as nodes and counted road links as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct

from tallyway.functions.measures import parse_grid_coordinate, link_length_km
from tallyway.operators.shortest_paths import compute_shortest_distances
from tallyway.runtime.scratch import ScratchFolder

MOTORWAY_CATEGORY = "TM"

# Bits of a coordinate (in metres) that identify its grid cell.
_CELL_BITS = range(10, 24)

_ENDPOINT_COLUMNS = {"a": "start_junction_road_name", "b": "end_junction_road_name"}


def compute_motorway_distances(counts: DataFrame) -> DataFrame:
    """Compute each junction's shortest-path distance to a motorway in km, or null if unreachable.

    A junction is an unordered pair of road names. Paths follow counted links, using the shortest
    of any parallel links.
    """
    scratch = ScratchFolder.until_exit(counts.sparkSession)
    links = scratch.keep(_build_links(counts))
    endpoints = links.selectExpr(
        "stack(2, a, a_names, b, b_names) AS (node, names)", "motorway"
    )
    distances = compute_shortest_distances(
        scratch, links, endpoints.filter("motorway").select("node")
    )
    return (
        endpoints.select("node", "names.*")
        .distinct()
        .join(distances, "node", "left")
        .selectExpr("name_a", "name_b", "distance AS distance_km")
    )


def _build_links(counts: DataFrame) -> DataFrame:
    """Build one link per road and endpoint pair, with a locality key of grid cell, then road."""
    link_keys = ["road_name", *_ENDPOINT_COLUMNS.values()]
    links = (
        counts.select(
            *link_keys, "road_category", "link_length_km", "easting", "northing"
        )
        .dropna(subset=link_keys)
        .groupBy(*link_keys)
        .agg(
            F.min(link_length_km()).alias("length"),
            *(
                F.min(parse_grid_coordinate(name)).alias(name)
                for name in ("easting", "northing")
            ),
            bool_or(
                (col("road_category") == MOTORWAY_CATEGORY)
                & link_length_km().isNotNull()
            ).alias("motorway"),
        )
        .filter("length IS NOT NULL")
    )
    for endpoint, junction_col in _ENDPOINT_COLUMNS.items():
        name_a = f"least(road_name, {junction_col})"
        name_b = f"greatest(road_name, {junction_col})"
        links = links.selectExpr(
            "*",
            f"struct({name_a} AS name_a, {name_b} AS name_b) AS {endpoint}_names",
            f"concat(length({name_a}), ':', {name_a}, {name_b}) AS {endpoint}",
        )
    locality = struct(_z_order_cell().alias("cell"), "road_name")
    return links.withColumn("locality", locality).drop(
        *link_keys, "easting", "northing"
    )


def _z_order_cell() -> Column:
    """Return the Z-order index of a roughly 1 km grid cell, which preserves spatial locality."""
    interleaved = (
        f"shiftleft(bigint(getbit({axis}, {bit})), {2 * bit + shift})"
        for bit in _CELL_BITS
        for shift, axis in enumerate(("easting", "northing"))
    )
    return expr(" + ".join(interleaved))
