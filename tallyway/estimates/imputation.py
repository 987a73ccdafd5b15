"""Impute null or negative vehicle counts.

The initial estimate for a missing count is the site's expected count for that vehicle type and
hour, scaled by the ratio of observed to expected traffic in the row's other counts. Estimates are
then reconciled with the reported totals: the remainder of `all_hgvs` or `all_motor_vehicles` after
subtracting the known counts is allocated to the missing counts in proportion to their estimates.
A single missing count is therefore recovered exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from tallyway.functions.measures import row_sum, null_if_negative
from tallyway.operators.joins import join_null_safe
from tallyway.operators.reshape import with_columns_evaluated_once
from tallyway.runtime.scratch import ScratchFolder
from tallyway.schemas import (
    OBSERVATION_KEY,
    SITE_KEY,
    TOTAL_COMPONENTS,
    TOTAL_COLUMNS,
    VEHICLE_COLUMNS,
)

_MAX_COUNT = 2**31 - 1
_IS_COMPLETE = f"({' AND '.join(f'{name} >= 0' for name in VEHICLE_COLUMNS)}) IS TRUE"


def impute_counts(counts_df: DataFrame) -> DataFrame:
    """Impute null or negative values in the eleven vehicle counts and both totals.

    All rows are returned and valid values are unchanged. `imputed` is a comma-separated list of the
    imputed vehicle columns, or null if there are none.
    """
    df = counts_df.select(*OBSERVATION_KEY, *VEHICLE_COLUMNS, *TOTAL_COLUMNS)
    imputed_df = _fill_missing_counts(
        _add_expected_counts(df.filter(f"NOT {_IS_COMPLETE}"), df)
    )
    combined_df = df.filter(_IS_COMPLETE).unionByName(
        imputed_df, allowMissingColumns=True
    )
    return combined_df.withColumns(
        {
            total_col: coalesce(null_if_negative(total_col), row_sum(component_cols))
            for total_col, component_cols in TOTAL_COMPONENTS.items()
        }
    )


def _add_expected_counts(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add `usual`, the expected count per vehicle type: network hourly mean times site factor."""
    hour_bucket = expr("coalesce(pmod(hour, 24), -1)")
    history_df = history_df.withColumn("hour_class", hour_bucket)
    means_sql = ", ".join(
        f"coalesce(avg({name}) FILTER (WHERE {name} >= 0), 0)"
        for name in VEHICLE_COLUMNS
    )
    hourly_means_df = broadcast(
        ScratchFolder.until_exit(df.sparkSession).keep(
            history_df.groupBy("hour_class").agg(expr(f"array({means_sql}) AS network"))
        )
    )
    # Add-one smoothing gives a site with no history a factor of 1, i.e. the network average.
    site_factors_sql = ", ".join(
        f"(1 + sum(greatest({name}, 0))) / (1 + sum(if({name} >= 0, network[{i}], 0)))"
        for i, name in enumerate(VEHICLE_COLUMNS)
    )
    site_factors_df = (
        history_df.join(hourly_means_df, "hour_class")
        .groupBy(*SITE_KEY)
        .agg(expr(f"array({site_factors_sql}) AS levels"))
    )
    expected_exprs = (
        f"network[{i}] * levels[{i}] AS {name}"
        for i, name in enumerate(VEHICLE_COLUMNS)
    )
    return (
        join_null_safe(df, site_factors_df, SITE_KEY)
        .withColumn("hour_class", hour_bucket)
        .join(hourly_means_df, "hour_class")
        .withColumn("usual", expr(f"struct({', '.join(expected_exprs)})"))
    )


def _fill_missing_counts(df: DataFrame) -> DataFrame:
    """Fill missing counts using the reported totals and the expected counts in `usual`."""
    missing_names_sql = ", ".join(
        f"nvl2({name}, NULL, '{name}')" for name in VEHICLE_COLUMNS
    )
    expected_total_sql = " + ".join(
        f"nvl2({name}, usual.{name}, 0)" for name in VEHICLE_COLUMNS
    )
    df = with_columns_evaluated_once(
        df.withColumns(
            {name: null_if_negative(name).cast("double") for name in VEHICLE_COLUMNS}
        ),
        {
            "imputed": expr(f"concat_ws(',', {missing_names_sql})"),
            "busyness": expr(
                f"(1 + {_null_safe_sum_sql(VEHICLE_COLUMNS)}) / (1 + {expected_total_sql})"
            ),
        },
    )
    for total_col, component_cols in TOTAL_COMPONENTS.items():
        df = _allocate_remainder(df, total_col, component_cols)

    def build_fill_sql(name: str) -> str:
        value_sql = f"coalesce({name}, rint(usual.{name} * busyness))"
        return f"CAST(least({value_sql}, {_MAX_COUNT}) AS INT) AS {name}"

    return df.selectExpr(
        *OBSERVATION_KEY,
        *map(build_fill_sql, VEHICLE_COLUMNS),
        *TOTAL_COLUMNS,
        "imputed",
    )


def _allocate_remainder(
    df: DataFrame, total_col: str, component_cols: Sequence[str]
) -> DataFrame:
    """Allocate the remainder of `total_col` proportionally across the null `component_cols`.

    Nothing is allocated if the total is null or the known components already exceed it. Rounding is
    applied to the cumulative sum rather than each allocation, so that they add up exactly.
    """
    weights = [
        "0D",
        *(f"nvl2({name}, 0, usual.{name} + 1E-6)" for name in component_cols),
    ]
    cumulative_weights_sql = ", ".join(
        " + ".join(weights[: end + 1]) for end in range(len(weights))
    )
    df = with_columns_evaluated_once(
        df,
        {
            "remainder": expr(f"{total_col} - {_null_safe_sum_sql(component_cols)}"),
            "running": expr(f"array({cumulative_weights_sql})"),
        },
    )

    def build_cumulative_sql(num_components: int) -> str:
        return f"rint(remainder * try_divide(running[{num_components}], running[{len(component_cols)}]))"

    allocations = {
        name: expr(
            f"nvl({name}, if(remainder < 0, NULL, {build_cumulative_sql(i + 1)} - {build_cumulative_sql(i)}))"
        )
        for i, name in enumerate(component_cols)
    }
    return df.withColumns(allocations).drop("remainder", "running")


def _null_safe_sum_sql(columns: Sequence[str]) -> str:
    return f"({' + '.join(f'nvl({name}, 0)' for name in columns)})"
