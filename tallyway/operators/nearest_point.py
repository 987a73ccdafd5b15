"""Exact 2D nearest-neighbour search that scales to densely clustered points."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, struct

from tallyway.runtime.scratch import ScratchFolder

POSITION_COLUMNS = ("x", "y")
_CELL_COLUMNS = ["cell_x", "cell_y"]


def find_nearest_within_radius(
    scratch: ScratchFolder,
    queries: DataFrame,
    targets: DataFrame,
    radius: int,
    crowd: int = 32,
) -> DataFrame:
    """Find the nearest target at most `radius` away from each distinct position in `queries`.

    Both inputs have integer columns `x` and `y`, and `targets` also has a `target_id`. Ties go to
    the smallest ID. Returns `x`, `y`, `target_id` and `distance`.

    Each query starts with the 3x3 grid cells around it. If any cell holds more than `crowd`
    targets, every cell is subdivided into sixteen, and each query prunes those that cannot beat
    its best distance so far. This repeats until no cell exceeds the limit, and only then are
    individual targets compared. A dense area thus costs a few extra joins instead of a cross join.
    """
    target_points = scratch.keep(
        targets.groupBy(col("x").alias("tx"), col("y").alias("ty")).agg(
            F.min("target_id").alias("target_id")
        )
    )
    levels = _choose_grid_levels(target_points, radius, crowd)
    candidates = (
        queries.select(*POSITION_COLUMNS)
        .distinct()
        .withColumn("around", expr("explode(sequence(0, 8))"))
        .selectExpr(
            *POSITION_COLUMNS,
            f"(x >> {levels[0]}) + around DIV 3 - 1 AS cell_x",
            f"(y >> {levels[0]}) + around % 3 - 1 AS cell_y",
            f"{radius**2}L AS reach",
        )
    )
    for coarse_level, fine_level in pairwise(levels):
        candidates = _refine_candidate_cells(
            candidates, target_points, coarse_level, fine_level
        )

    return (
        candidates.join(
            target_points.selectExpr("*", *_cell_exprs(levels[-1])), _CELL_COLUMNS
        )
        .withColumn("squared", expr(_squared_distance_sql("tx - x", "ty - y")))
        .filter("squared <= reach")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct("squared", "target_id")).alias("best"))
        .selectExpr(
            *POSITION_COLUMNS, "best.target_id", "sqrt(best.squared) AS distance"
        )
    )


def _choose_grid_levels(target_points: DataFrame, radius: int, crowd: int) -> list[int]:
    """Return log2 cell sizes, from one spanning the radius to one with no cell over `crowd`."""
    levels = list(range(radius.bit_length(), -1, -2))
    finest_dense_level = (
        target_points.withColumn("level", explode(lit(levels)))
        .selectExpr("level", *_cell_exprs("level"))
        .groupBy("level", *_CELL_COLUMNS)
        .count()
        .filter(f"count > {crowd}")
        .agg(F.min("level"))
        .first()[0]
    )
    return (
        levels[:1]
        if finest_dense_level is None
        else levels[: levels.index(finest_dense_level) + 2]
    )


def _refine_candidate_cells(
    candidates: DataFrame, target_points: DataFrame, coarse_level: int, fine_level: int
) -> DataFrame:
    """Replace each candidate cell with its non-empty subcells that may hold the nearest target.

    `reach` is the squared search bound: the distance to the closest known target, or the radius.
    """
    bounding_boxes = (
        target_points.selectExpr(
            "*",
            *_cell_exprs(coarse_level),
            f"tx >> {fine_level} AS part_x",
            f"ty >> {fine_level} AS part_y",
        )
        .groupBy(*_CELL_COLUMNS, "part_x", "part_y")
        .agg(
            expr("min(struct(tx, ty)) AS westmost"),
            expr("max(tx) AS east"),
            expr("min(ty) AS south"),
            expr("max(ty) AS north"),
        )
    )
    lower_bound = _squared_distance_sql(
        "greatest(westmost.tx - x, x - east, 0)", "greatest(south - y, y - north, 0)"
    )
    upper_bound = expr(_squared_distance_sql("westmost.tx - x", "westmost.ty - y"))
    return (
        candidates.join(bounding_boxes, _CELL_COLUMNS)
        .filter(f"{lower_bound} <= reach")
        .withColumn(
            "reach",
            least(
                "reach", F.min(upper_bound).over(Window.partitionBy(*POSITION_COLUMNS))
            ),
        )
        .filter(f"{lower_bound} <= reach")
        .selectExpr(*POSITION_COLUMNS, "part_x AS cell_x", "part_y AS cell_y", "reach")
    )


def _cell_exprs(level: int | str) -> list[str]:
    return [f"tx >> {level} AS cell_x", f"ty >> {level} AS cell_y"]


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy})"
