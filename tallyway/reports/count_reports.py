"""Reports computed directly from the raw counts, without weather data or dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, struct, year

from tallyway.functions.measures import (
    parse_grid_coordinate,
    link_length_km,
    null_if_negative,
)
from tallyway.operators.percentiles import exact_percentiles
from tallyway.operators.reshape import unpivot_measures, with_columns_evaluated_once
from tallyway.operators.sieve import deduplicate_rows
from tallyway.schemas import AUTHORITY, VEHICLE_COLUMNS

PLANNING_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}

_HAS_DATE_AND_TOTALS = (
    "count_date IS NOT NULL AND all_motor_vehicles >= 0 AND all_hgvs >= 0"
)


def vehicle_km(counts_df: DataFrame) -> DataFrame:
    """Compute vehicle-kilometres in the counted hours by authority, year and road category.

    Exact duplicates are removed. Rows without a parseable link length are counted separately.
    """
    deduplicated_df = deduplicate_rows(
        counts_df.filter(_HAS_DATE_AND_TOTALS)
    ).withColumn("km", link_length_km())
    return deduplicated_df.groupBy(
        AUTHORITY, year("count_date").alias("year"), "road_category"
    ).agg(
        expr("count(km) AS measured_rows"),
        expr("count_if(km IS NULL) AS unmeasured_rows"),
        expr("sum(all_motor_vehicles * km) AS vehicle_km"),
        expr("sum(all_hgvs * km) AS hgv_km"),
    )


def aggregate_by_grid_cell(
    counts_df: DataFrame, cell_metres: int = 10_000
) -> DataFrame:
    """Compute mean hourly flow and heavy goods vehicle share per square grid cell and year."""
    coordinates_df = with_columns_evaluated_once(
        counts_df.filter(_HAS_DATE_AND_TOTALS),
        {
            "east": parse_grid_coordinate("easting"),
            "north": parse_grid_coordinate("northing"),
        },
    ).dropna(subset=["east", "north"])
    return coordinates_df.groupBy(
        expr(f"CAST(east DIV {cell_metres} AS INT) AS cell_east"),
        expr(f"CAST(north DIV {cell_metres} AS INT) AS cell_north"),
        year("count_date").alias("year"),
    ).agg(
        expr("count(*) AS count_rows"),
        expr("count(DISTINCT count_point_id) AS count_points"),
        expr("avg(all_motor_vehicles) AS mean_flow"),
        expr("try_divide(sum(all_hgvs), sum(all_motor_vehicles)) AS hgv_share"),
    )


def compute_hourly_percentiles(counts_df: DataFrame) -> DataFrame:
    """Compute exact percentiles and the maximum of motor traffic by road category and hour."""
    group_keys = ("road_category", "hour")
    valid_df = counts_df.filter("hour BETWEEN 0 AND 23 AND all_motor_vehicles >= 0")
    quantiles = PLANNING_PERCENTILES | {"highest": 1.0}
    return exact_percentiles(
        valid_df, group_keys, "all_motor_vehicles", quantiles
    ).selectExpr(
        *group_keys,
        "n AS count_rows",
        *PLANNING_PERCENTILES,
        "CAST(highest AS INT) AS highest",
    )


def vehicle_percentiles(counts_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate percentiles per authority and vehicle type.

    The relative rank error is at most 1/`accuracy`. Each authority's eleven mergeable quantile
    sketches are built in a single aggregation over the wide rows.
    """
    quantiles = list(PLANNING_PERCENTILES.values())
    summaries_df = counts_df.groupBy(AUTHORITY).agg(
        *(
            struct(
                count(null_if_negative(name)).alias("n"),
                percentile_approx(null_if_negative(name), quantiles, accuracy).alias(
                    "percentiles"
                ),
            ).alias(name)
            for name in VEHICLE_COLUMNS
        )
    )
    return (
        unpivot_measures(summaries_df, [AUTHORITY], value="summary")
        .filter("summary.n > 0")
        .selectExpr(
            AUTHORITY,
            "vehicle_type",
            "summary.n AS observations",
            *(
                f"summary.percentiles[{i}] AS {name}"
                for i, name in enumerate(PLANNING_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_roads(counts_df: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the road names that carry at least 1/`one_in` of all counted motor vehicles.

    The results are exact: summing by road name combines map-side, so it costs no more than an
    approximate sketch would.
    """
    valid_df = counts_df.filter("road_name IS NOT NULL AND all_motor_vehicles > 0")
    grand_total = valid_df.agg(F.sum("all_motor_vehicles")).scalar()
    return (
        valid_df.groupBy("road_name")
        .agg(F.sum("all_motor_vehicles").alias("estimated_vehicles"))
        .withColumn("all_vehicles", grand_total)
        .filter(f"estimated_vehicles > (all_vehicles - 1) DIV {one_in}")
    )
