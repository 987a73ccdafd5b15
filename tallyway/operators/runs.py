"""Detect runs of consecutive equal values in a time series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, floor, lag, lead


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    max_step: int,
    block: int | None = None,
) -> DataFrame:
    """Collapse rows, unique by keys and integer time, into maximal runs of the same value.

    A run ends when the value changes or the next row is more than `max_step` later. Returns
    the keys, the value, `run_start`, `run_end` and `run_points`.

    Set `block` when there are few keys with long time series. Runs are then computed within blocks
    of that many time units. Only the first and last run of a block can cross a block boundary, so
    only those two go through the final per-key merge.
    """
    runs = df.selectExpr(
        *keys,
        value_column,
        f"{time_column} AS run_start",
        f"{time_column} AS run_end",
        "1L AS run_points",
    )
    merge_condition = f"run_start - _previous_end <= {max_step} AND {value_column} <=> _previous_value"
    if block is None:
        return _merge_adjacent_runs(runs, keys, value_column, merge_condition).drop(
            "_outermost"
        )
    runs = runs.withColumn("_block", floor(col("run_start") / block))
    block_runs = _merge_adjacent_runs(
        runs, ["_block", *keys], value_column, merge_condition
    )
    # Merge only across blocks: without the interior runs, a block's first and last run look adjacent.
    boundary_condition = f"{merge_condition} AND _previous_end < _block * {block}"
    boundary_runs = _merge_adjacent_runs(
        block_runs.filter("_outermost"), keys, value_column, boundary_condition
    )
    return (
        block_runs.filter("NOT _outermost")
        .drop("_block")
        .unionByName(boundary_runs)
        .drop("_outermost")
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_column: str, condition: str
) -> DataFrame:
    """Merge each run into the previous one if `condition` holds; flag each group's first and last run."""
    ordered_window = Window.partitionBy(*keys).orderBy("run_start")
    with_neighbours = runs.withColumns(
        {
            "_previous_end": lag("run_end").over(ordered_window),
            "_previous_value": lag(value_column).over(ordered_window),
            "_next_start": lead("run_start").over(ordered_window),
        }
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_neighbours.withColumn(
            "_run", expr(f"sum(if({condition}, 0, 1))").over(cumulative_window)
        )
        .groupBy(*keys, "_run", value_column)
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(run_points) AS run_points"),
            expr("bool_or(_previous_end IS NULL OR _next_start IS NULL) AS _outermost"),
        )
        .drop("_run")
    )
