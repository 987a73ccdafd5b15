"""Multi-source shortest path distances for graphs with a large diameter."""

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyway.runtime.scratch import ScratchFolder

logger = logging.getLogger(__name__)


def compute_shortest_distances(
    scratch: ScratchFolder,
    edges: DataFrame,
    sources: DataFrame,
    links_per_block: int = 500_000,
) -> DataFrame:
    """Return the shortest `distance` from any source to each reachable `node` in `edges`.

    `edges` is undirected, with endpoints `a` and `b`, a non-negative `length`, and a `locality`
    sort key that should place nearby edges close together. It is scanned several times, so it
    should be materialized. `sources` has a `node` column.

    Advancing one hop per Spark job would take as many jobs as the longest path has edges. Instead,
    the edges are partitioned into blocks of bounded size, and each task propagates its block's
    candidate distances until they converge. Only improved distances are written and sent to other
    blocks that share the node. Locality affects only the number of iterations.
    """
    block_nodes, blocks = _build_indexed_blocks(scratch, edges, links_per_block)
    boundary_nodes = block_nodes.filter("blocks > 1").select("block", "id")
    candidates = block_nodes.join(sources.distinct(), "node").selectExpr(
        "block", "id", "0D AS distance"
    )
    distances = candidates.limit(0)
    while True:
        improved, metrics = scratch.keep_measured(
            _relax_blocks(blocks, distances, candidates), size=count("*")
        )
        logger.info("%d distances improved", metrics["size"])
        if not metrics["size"]:
            break
        distances = distances.unionByName(improved)
        candidates = (
            improved.groupBy("id")
            .agg(
                F.min("distance").alias("distance"),
                min_by("block", "distance").alias("finder"),
            )
            .join(boundary_nodes, "id")
            .filter("block != finder")
            .drop("finder")
        )
    node_distances = distances.join(block_nodes, ["block", "id"])
    return node_distances.groupBy("node").agg(F.min("distance").alias("distance"))


def _build_indexed_blocks(
    scratch: ScratchFolder, edges: DataFrame, links_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return each block's nodes with integer ids, and its edges with those ids as endpoints."""
    parallelism = scratch.spark.sparkContext.defaultParallelism
    block_count = max(parallelism, math.ceil(edges.count() / links_per_block))
    blocks = scratch.keep(
        edges.repartitionByRange(block_count, "locality", "a", "b").select(
            spark_partition_id().alias("block"), "a", "b", "length"
        )
    )
    endpoints = blocks.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    endpoints = scratch.keep(endpoints.withColumn("id", monotonically_increasing_id()))
    node_window = Window.partitionBy("node")
    block_nodes = scratch.keep(
        endpoints.withColumns(
            {
                "id": F.min("id").over(node_window),
                "blocks": count("*").over(node_window),
            }
        )
    )
    for endpoint in ("a", "b"):
        node_ids = block_nodes.selectExpr("block", f"node AS {endpoint}", "id")
        blocks = (
            blocks.join(node_ids, ["block", endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    return block_nodes, scratch.keep(blocks)


def _relax_blocks(
    blocks: DataFrame, distances: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the distances improved by `candidates`. Blocks without candidates are not shuffled."""
    active_blocks = candidates.select("block").distinct()
    known = distances.join(active_blocks, "block", "left_semi").withColumn(
        "offered", lit(False)
    )
    combined = known.unionByName(candidates.withColumn("offered", lit(True)))
    return (
        blocks.join(active_blocks, "block", "left_semi")
        .groupBy("block")
        .cogroup(combined.groupBy("block"))
        .applyInArrow(_make_block_relaxer(), "block int, id long, distance double")
    )


def _make_block_relaxer() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a vectorized function that relaxes the frontier's edges until no distance improves.

    The closure is serialized by value, so executors do not need this package installed.
    """

    def relax_block(edges: pa.Table, distances: pa.Table) -> pa.Table:
        ids, src = np.unique(np.append(edges["a"], edges["b"]), return_inverse=True)
        src_order = np.argsort(src)
        degrees = np.bincount(src)
        dst = np.roll(src, len(edges))[src_order]
        lengths = np.tile(edges["length"], 2)[src_order]
        offsets = np.cumsum(degrees) - degrees

        nodes = ids.searchsorted(distances["id"])
        tentative = distances["distance"].to_numpy()
        is_candidate = distances["offered"].to_numpy()
        known = np.full(len(ids), np.inf)
        np.minimum.at(known, nodes[~is_candidate], tentative[~is_candidate])
        best = known.copy()
        while (is_shorter := tentative < best[nodes]).any():
            np.minimum.at(best, nodes[is_shorter], tentative[is_shorter])
            frontier = np.unique(nodes[is_shorter])
            fanout = degrees[frontier]
            out_edges = np.arange(fanout.sum()) + np.repeat(
                offsets[frontier] - np.cumsum(fanout) + fanout, fanout
            )
            nodes = dst[out_edges]
            tentative = np.repeat(best[frontier], fanout) + lengths[out_edges]

        improved = np.flatnonzero(best < known)
        block = pa.repeat(edges["block"][0], len(improved))
        return pa.table(
            {"block": block, "id": ids[improved], "distance": best[improved]}
        )

    return relax_block
