"""Exact clustering of similar documents using an inverted index, without enumerating all pairs.

A group of n near-duplicates has O(n^2) links, but n - 1 are enough to connect it. So each document
is first compared with a few hubs (central documents) from its posting lists. Only pairs that are
still in different groups are then compared exhaustively, so no link between groups is missed.

Each posting has a posting list `key` and a document's `doc_id`, `size` and `reach`, the maximum
size of a match that must be found through this list. A posting is `indexed` in the list, `probes`
it, or both. For any two linked documents, the smaller by size and id must probe a list in which the
other is indexed. The Hamming distance between their `sketch` values must not exceed the sum of
their `leeway`, which prunes most false candidates before their contents are fetched.

This module uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    max_by,
    when,
)

from tallyway.operators.components import connected_components
from tallyway.operators.joins import join_null_safe, salted_join
from tallyway.operators.ranking import top_n_per_group
from tallyway.runtime.scratch import ScratchFolder

HUBS_PER_DOCUMENT = 3

_PAIR_COLUMNS = ["left_id", "right_id"]


def assign_representatives(docs: DataFrame) -> DataFrame:
    """Replace `digest` with `representative`, the smallest id sharing it. Skips sets of `size` 0.

    Only representatives need to be indexed, so identical sets are never compared.
    """
    min_ids = (
        docs.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"))
    )
    return salted_join(docs, min_ids, ["digest"], ["doc_id"], "left").drop("digest")


class Linker:
    """Builds connected components incrementally from verified links.

    `verify` filters materialised (`left_id`, `right_id`) candidate pairs down to true links.
    `groups` maps each linked `doc_id` to its `component_id`, the smallest id in its component.
    """

    def __init__(
        self, scratch: ScratchFolder, verify: Callable[[DataFrame], DataFrame]
    ):
        self._scratch, self._verify = scratch, verify
        empty_df = scratch.spark.range(0).select("id", "id").limit(0)
        self._tried = empty_df.toDF(*_PAIR_COLUMNS)
        self.groups = empty_df.toDF("doc_id", "component_id")

    def try_hubs(self, postings: DataFrame) -> DataFrame:
        """Compare each document with the hubs of other groups that occur in most of its lists.

        Returns the postings of unresolved lists, each with its `component_id` and `meetings`, the
        list's number of probe-entry pairs that span two groups.
        """
        # The document with the least unique content, such as an original, is similar to the most.
        centrality = expr("shiftleft(reach * 1000000 DIV size, 32) + hash(doc_id)")
        postings = self._labelled(postings)
        probes_by_key = postings.filter("probes").groupBy("key")
        hubs = probes_by_key.agg(
            max_by("doc_id", centrality).alias("hub"),
            max_by("component_id", centrality).alias("hub_group"),
        )
        with_hubs = self._scratch.keep(salted_join(postings, hubs, ["key"], ["doc_id"]))
        hub_counts = (
            with_hubs.filter("component_id != hub_group")
            .groupBy("doc_id", "hub")
            .count()
        )
        top_hubs = top_n_per_group(
            hub_counts, ["doc_id"], [desc("count"), "hub"], HUBS_PER_DOCUMENT
        )
        self._compare(top_hubs.select(*_ordered_pair("doc_id", "hub")))
        return self._open_lists(with_hubs.drop("hub", "hub_group", "component_id"))

    def try_all(self, unresolved_postings: DataFrame) -> None:
        """Compare all cross-group pairs in the posting lists that `try_hubs` left unresolved."""
        if not unresolved_postings.isEmpty():
            self._compare(_generate_cross_group_pairs(unresolved_postings))

    def with_components(self, docs: DataFrame) -> DataFrame:
        """Add `component_id` to the output of `assign_representatives`; null for a null id."""
        groups = self.groups.withColumnRenamed("doc_id", "representative")
        component = coalesce("component_id", "representative", "doc_id")
        joined = salted_join(docs, groups, ["representative"], ["doc_id"], "left")
        return joined.withColumn(
            "component_id", when(col("doc_id").isNotNull(), component)
        )

    def _compare(self, pairs: DataFrame) -> None:
        pairs = self._scratch.keep(
            pairs.distinct().join(self._tried, _PAIR_COLUMNS, "left_anti")
        )
        links, metrics = self._scratch.keep_measured(
            self._verify(pairs), links=count("*")
        )
        self._tried = self._tried.union(pairs)
        if metrics["links"]:
            self._merge_groups(links)

    def _merge_groups(self, links: DataFrame) -> None:
        """Merge the groups connected by `links`, collapsing parallel links into a single edge."""
        if not self.groups.isEmpty():
            links = self._turned(self._turned(links))
        symmetric_edges_sql = (
            "stack(2, left_id, right_id, right_id, left_id) AS (node, neighbour)"
        )
        edges = self._scratch.keep(links.selectExpr(symmetric_edges_sql))
        merged = connected_components(self._scratch, edges)
        merged = self._scratch.keep(
            merged.selectExpr("node AS component_id", "component")
        )

        members = self.groups.union(
            merged.select("component_id", "component_id")
        ).distinct()
        relabelled = salted_join(members, merged, ["component_id"], ["doc_id"], "left")
        self.groups = self._scratch.keep(
            relabelled.selectExpr(
                "doc_id", "coalesce(component, component_id) AS component_id"
            )
        )

    def _turned(self, links: DataFrame) -> DataFrame:
        """Replace each link's `left_id` with its component id, swap the ends and deduplicate."""
        groups = self.groups.withColumnRenamed("doc_id", "left_id")
        joined = salted_join(links, groups, ["left_id"], ["right_id"], "left")
        swapped = joined.select("right_id", coalesce("component_id", "left_id")).toDF(
            *_PAIR_COLUMNS
        )
        return self._scratch.keep(swapped.distinct())

    def _labelled(self, postings: DataFrame) -> DataFrame:
        joined = postings.join(self.groups, "doc_id", "left")
        return joined.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _open_lists(self, postings: DataFrame) -> DataFrame:
        labelled = self._scratch.keep(self._labelled(postings))
        by_group = labelled.groupBy("key", "component_id").agg(
            count_if("probes").cast("double").alias("probers"),
            count_if("indexed").alias("entries"),
        )
        pair_count = expr(
            "sum(probers) * sum(entries) - sum(probers * entries) AS meetings"
        )
        unresolved_keys = by_group.groupBy("key").agg(pair_count).filter("meetings > 0")
        return self._scratch.keep(
            salted_join(labelled, unresolved_keys, ["key"], ["doc_id"])
        )


def _generate_cross_group_pairs(postings: DataFrame) -> DataFrame:
    """Pair each probe with the larger entries of other groups, where both are within `reach`.

    Entries are joined first to their list's probe sizes, then to the probe groups, and only then
    to individual probes. This prunes an entry's own group and out-of-range sizes before fan-out.
    """
    probes = postings.filter("probes")
    entries = postings.filter("indexed").selectExpr(
        "key",
        "component_id AS other_group",
        "doc_id AS other_id",
        "size AS other_size",
        "reach AS other_reach",
        "sketch AS other_sketch",
        "leeway AS other_leeway",
    )
    group_stats = probes.groupBy("key", "size", "component_id").agg(
        expr("max(reach) AS farthest"),
        expr("max(leeway) AS most_leeway"),
        expr("bit_and(sketch) AS bits_of_all"),
        expr("bit_or(sketch) AS bits_of_any"),
    )
    size_stats = group_stats.groupBy("key", "size").agg(
        expr("max(farthest) AS farthest"),
        expr("if(count(*) = 1, max(component_id), NULL) AS only_group"),
    )
    size_matches = (
        join_null_safe(entries, size_stats, ["key"])
        .filter("size <= least(other_size, other_reach) AND other_size <= farthest")
        .filter("NOT other_group <=> only_group")
    )
    hamming_lower_bound = (
        "bit_count(bits_of_all & ~other_sketch | ~bits_of_any & other_sketch)"
    )
    group_matches = (
        join_null_safe(size_matches.drop("farthest"), group_stats, ["key", "size"])
        .filter("component_id != other_group AND other_size <= farthest")
        .filter(f"{hamming_lower_bound} <= most_leeway + other_leeway")
    )
    return (
        join_null_safe(group_matches, probes, ["key", "size", "component_id"])
        .filter("other_size <= reach AND (size < other_size OR doc_id < other_id)")
        .filter("bit_count(sketch ^ other_sketch) <= leeway + other_leeway")
        .select(*_ordered_pair("doc_id", "other_id"))
    )


def _ordered_pair(col_a: str, col_b: str) -> tuple[Column, Column]:
    return least(col_a, col_b).alias("left_id"), greatest(col_a, col_b).alias(
        "right_id"
    )
