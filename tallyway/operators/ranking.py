"""Ranking and cumulative sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from tallyway.operators.joins import join_null_safe


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank` column.

    Column names in `order_by` sort ascending with nulls last. Filtering on the rank lets Spark
    prune each group to `limit` rows in every map task (WindowGroupLimit), so a skewed group is
    already small when it is shuffled.
    """
    sort_cols = [
        asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see `top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1).drop("rank")


def with_cumulative_weights(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Compute cumulative weights per ordered group without shuffling a whole group to one task.

    Adds `weight_before`, the total weight of the preceding rows, and `group_weight`. `bucket_expr`
    must split the sort order into contiguous ranges: rows are sorted only within a bucket, and only
    the bucket totals are summed across the group.
    """
    bucketed = df.withColumns({"_slice": bucket_expr, "_weight": weight})
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_total").over(group_window.orderBy("_slice")) - F.col("_total")
            ).alias("_ahead"),
            F.sum("_total").over(group_window).alias("group_weight"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weight_before = (
        F.col("_ahead") + F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return (
        join_null_safe(bucketed, bucket_offsets, [*keys, "_slice"])
        .withColumn("weight_before", weight_before)
        .drop("_slice", "_weight", "_ahead")
    )
