"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyway.operators.joins import join_null_safe
from tallyway.runtime.scratch import ScratchFolder

logger = logging.getLogger(__name__)


def connected_components(scratch: ScratchFolder, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node in it) and `component_size`.

    `edges` must contain every (`node`, `neighbour`) pair in both directions.

    Each iteration assigns every node to a leader, the lowest-hash node among itself and its
    neighbours, then contracts each group into a single node. This removes a constant fraction of
    the nodes, so the iteration count is logarithmic even on a long chain. Only min aggregations
    and joins are used, so no neighbourhood or component is ever collected into a single task.
    """
    leader_mappings = []
    while True:
        leaders = _select_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges, metrics = scratch.keep_measured(
            _contract_edges(edges, leaders), edges=count("*")
        )
        logger.info(
            "%d edges are left after %d steps", metrics["edges"], len(leader_mappings)
        )
        if not metrics["edges"]:
            break

    roots = scratch.keep(_resolve_roots(leader_mappings))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_null_safe(roots, components, ["root"]).drop("root")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        f"named_struct('lot', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        expr(f"min(least({node_key}, {neighbour_key})).node AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return edges between distinct leaders. Each pass relabels one endpoint and flips the edge."""
    for _ in range(2):
        joined = join_null_safe(edges, leaders, ["node"])
        edges = joined.selectExpr("neighbour AS node", "leader AS neighbour")
    return edges.filter("node != neighbour").distinct()


def _resolve_roots(leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve every node to its final leader, working back from the last and smallest mapping.

    A node ID can represent different groups across iterations, but always within one component.
    """
    roots = leader_mappings[-1].selectExpr("node", "leader AS root")
    for leaders in reversed(leader_mappings[:-1]):
        leader_roots = roots.withColumnRenamed("node", "leader")
        roots = join_null_safe(leaders, leader_roots, ["leader"], "left").selectExpr(
            "node", "coalesce(root, leader) AS root"
        )
    return roots
