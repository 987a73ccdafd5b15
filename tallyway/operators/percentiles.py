"""Exact percentiles of integer columns over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from tallyway.operators.ranking import with_cumulative_weights

# Each histogram bucket spans 2 ** BUCKET_BITS values, and the int range has that many buckets.
BUCKET_BITS = 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size `n` and one linearly interpolated percentile per named fraction.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This instead
    builds a histogram and looks up the required positions in its cumulative counts.
    """
    histogram = df.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    bucket_expr = shiftright(value_col, BUCKET_BITS)
    cumulative = with_cumulative_weights(
        histogram, keys, bucket_expr, [value_col], col("count")
    )

    def percentile_sql(fraction: float) -> str:
        position = f"{fraction}D * (group_weight - 1)"
        lower, upper = (
            f"CAST(max({value_col}) FILTER (WHERE weight_before <= {round_fn}({position})) AS DOUBLE)"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return (
        cumulative.groupBy(*keys, "group_weight")
        .agg(
            *(
                expr(percentile_sql(fraction)).alias(name)
                for name, fraction in fractions.items()
            )
        )
        .withColumnRenamed("group_weight", "n")
    )
