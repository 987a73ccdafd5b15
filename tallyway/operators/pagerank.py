"""PageRank for undirected graphs, with a guaranteed relative error bound."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyway.operators.joins import join_null_safe
from tallyway.runtime.scratch import ScratchFolder

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 8


def pagerank(
    scratch: ScratchFolder,
    degrees: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute each node's PageRank `score` to within a relative error of `tolerance`.

    `degrees` holds every `node` with its `degree`, and `edges` every (`node`, `neighbour`) pair in
    both directions. An isolated node distributes its score evenly across all nodes.

    Teleportation and isolated nodes contribute equally to every node, so the scores are
    proportional to the solution of y = 1 + damping * (sum of neighbour contributions). The graph is
    undirected, so this system has a real spectrum, and iterating with momentum takes about a third
    as many steps as power iteration. Iteration stops once the maximum residual is at most
    `tolerance`, which also bounds the relative error of every y.
    """
    state, initial_metrics = scratch.keep_measured(
        degrees.selectExpr(
            "node", "degree", f"if(degree = 0, 1D, {1 / (1 - damping)}D) AS y"
        ).selectExpr("*", "y AS previous"),
        total=F.sum("y"),
    )
    # Self-loops carry each node's own state forward, so an iteration needs only one join.
    edges_with_loops = scratch.keep(
        edges.unionByName(state.selectExpr("node", "node AS neighbour"))
    )
    residual = math.inf
    while residual > tolerance:
        next_state = previous_state = state
        for _ in range(STEPS_PER_CHECKPOINT):
            next_state = _pagerank_iteration(next_state, edges_with_loops, damping)
        state, metrics = scratch.keep_measured(
            next_state, worst=expr("max(abs(plain - previous))")
        )
        scratch.release(previous_state)
        residual = metrics["worst"] or 0.0
        logger.info("PageRank is within %.2g of its solution", residual)
    # Normalise by the initial sum of y, which every iteration preserves and the solution shares.
    return state.select(
        "node", "degree", (col("plain") / initial_metrics["total"]).alias("score")
    )


def _pagerank_iteration(
    state: DataFrame, edges_with_loops: DataFrame, damping: float
) -> DataFrame:
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    self_loop_filter = "FILTER (WHERE node = neighbour)"
    return (
        join_null_safe(edges_with_loops, state, ["node"])
        .groupBy("neighbour")
        .agg(
            expr(
                f"1 + {damping}D * sum(if(node = neighbour, 0D, y / degree)) AS plain"
            ),
            expr(f"max(degree) {self_loop_filter} AS degree"),
            expr(f"max(y) {self_loop_filter} AS latest"),
            expr(f"max(previous) {self_loop_filter} AS older"),
        )
        .selectExpr(
            "neighbour AS node",
            "degree",
            f"older + {momentum}D * (plain - older) AS y",
            "latest AS previous",
            "plain",
        )
    )
