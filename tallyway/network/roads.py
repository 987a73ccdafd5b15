"""Road graph in which two roads are adjacent if a link of one starts or ends at the other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyway.operators.components import connected_components
from tallyway.operators.joins import semi_join
from tallyway.operators.pagerank import pagerank
from tallyway.runtime.scratch import ScratchFolder


@dataclass(frozen=True)
class RoadGraph:
    """Undirected graph of road names, with each node's `degree` and edges in both directions."""

    scratch: ScratchFolder
    degrees: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, counts: DataFrame) -> RoadGraph:
        """Build the graph in one scan of `counts`, ignoring junction names that match no road."""
        scratch = ScratchFolder.until_exit(counts.sparkSession)
        name_pairs = counts.filter("road_name IS NOT NULL").selectExpr(
            "road_name AS node",
            "stack(2, start_junction_road_name, end_junction_road_name) AS neighbour",
        )
        candidate_edges = scratch.keep(name_pairs.distinct())
        nodes = candidate_edges.select("node").distinct()
        edges = scratch.keep(
            semi_join(
                candidate_edges.filter("node != neighbour"),
                nodes.toDF("neighbour"),
                ["neighbour"],
            )
            .selectExpr(
                "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
            )
            .distinct()
        )
        degrees = (
            edges.unionByName(nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(count("neighbour").alias("degree"))
        )
        return cls(scratch, degrees, edges)

    def networks(self) -> DataFrame:
        """Return each road's connected component (its minimum road name) and component size."""
        components = connected_components(self.scratch, self.edges)
        return self.degrees.join(components, "node", "left").selectExpr(
            "node AS road_name",
            "degree AS neighbours",
            "coalesce(component, node) AS component",
            "coalesce(component_size, 1) AS component_size",
        )

    def importance(self) -> DataFrame:
        """Return each road's PageRank score. The scores sum to 1."""
        scores = pagerank(self.scratch, self.degrees, self.edges)
        return scores.selectExpr("node AS road_name", "degree AS neighbours", "score")
