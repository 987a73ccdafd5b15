"""Pavement wear estimates from bus and lorry axle loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, trim, upper, year

from tallyway.functions.measures import row_sum, null_if_negative
from tallyway.operators.ranking import first_per_group
from tallyway.schemas import OBSERVATION_KEY, ROAD_COLUMNS

# Typical wear per vehicle, in 80 kN standard axles. Wear from lighter vehicles is negligible.
WEAR_FACTORS = {
    "buses_and_coaches": 2.6,
    "hgvs_2_rigid_axle": 0.4,
    "hgvs_3_rigid_axle": 2.3,
    "hgvs_4_or_more_rigid_axle": 3.0,
    "hgvs_3_or_4_articulated_axle": 1.7,
    "hgvs_5_articulated_axle": 2.9,
    "hgvs_6_articulated_axle": 3.7,
}


def pavement_wear(
    counts: DataFrame, factors: Mapping[str, float] = WEAR_FACTORS
) -> DataFrame:
    """Compute mean hourly heavy vehicles and standard axles per road segment and year.

    Uses every row with a date and a valid heavy vehicle count, even if junctions or weather are
    missing. Duplicate observations on a segment resolve to the row with the most heavy vehicles.
    Each vehicle type is averaged over its non-null hours, so missing counts are not treated as
    zero. The two directions of a count point are summed, and the count points of a segment are
    averaged because they measure the same traffic.
    """
    segment_year_keys = [*ROAD_COLUMNS, "year"]
    heavy_columns = list(factors)
    cleaned_columns = {name: null_if_negative(name) for name in heavy_columns} | {
        "direction_of_travel": upper(trim("direction_of_travel")),
        "year": year("count_date"),
    }
    valid_df = (
        counts.withColumns(cleaned_columns)
        .dropna(subset="year")
        .dropna(how="all", subset=heavy_columns)
    )
    heavy_total_desc = row_sum(f"coalesce({name}, 0)" for name in heavy_columns).desc()
    directions_df = (
        first_per_group(
            valid_df,
            [*OBSERVATION_KEY, *ROAD_COLUMNS],
            [heavy_total_desc, *heavy_columns],
        )
        .groupBy(*segment_year_keys, "count_point_id", "direction_of_travel")
        .agg(
            count("*").alias("hours"),
            expr(" + ".join(f"nvl(avg({name}), 0)" for name in heavy_columns)).alias(
                "vehicles"
            ),
            expr(
                " + ".join(f"nvl(avg({n}), 0) * {factors[n]}D" for n in heavy_columns)
            ).alias("axles"),
        )
    )
    # Treat a spurious third direction or a null one as an extra sample, not an extra carriageway.
    num_directions = "least(greatest(count(direction_of_travel), 1), 2)"
    points_df = directions_df.groupBy(*segment_year_keys, "count_point_id").agg(
        expr(f"int({num_directions}) AS ways"),
        expr("sum(hours) AS hours"),
        *(
            expr(f"avg({name}) * {num_directions} AS {name}")
            for name in ("vehicles", "axles")
        ),
    )
    return points_df.groupBy(*segment_year_keys).agg(
        F.max("ways").alias("directions"),
        F.sum("hours").alias("hours_counted"),
        avg("vehicles").alias("heavy_vehicles_per_hour"),
        avg("axles").alias("standard_axles_per_hour"),
    )
