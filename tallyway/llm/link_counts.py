"""Exact per-document link counts, computed without materialising a row per link.

Links never cross components, and documents with identical shingle sets have the same links. So one
representative per duplicate group is compared with the other representatives in its component and
weighted by its number of copies. Large components are hash-partitioned into blocks, and each pair
of blocks forms a tile that is compared as a matrix.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
)

from tallyway.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
)
from tallyway.llm.frames import compute_num_partitions
from tallyway.llm.linking import assign_representatives
from tallyway.llm.shingles import MIN_RANGES, ShingleConfig
from tallyway.llm.tasks import Columns, map_groups
from tallyway.operators.components import connected_components
from tallyway.operators.joins import salted_join, look_up
from tallyway.runtime.scratch import ScratchFolder

# Approximate size limits for one side of a tile.
SHINGLES_PER_TILE_SIDE = 2**17
SIDE_DOCUMENTS = 256

# Shingles that occur at most this often on either side of a tile are counted pairwise.
_RARE_SHINGLE_THRESHOLD = 8
_MATMUL_BATCH_SIZE = 4096


def compute_link_counts(
    scratch: ScratchFolder,
    docs: DataFrame,
    profiles: DataFrame,
    components: DataFrame,
    rule: ShingleConfig,
) -> DataFrame:
    """Return `n_links` for each `doc_id` that has at least one word.

    `profiles` is the materialised output of `compute_shingle_profiles` for `docs`, and `components`
    holds their materialised `component_id`.
    """
    profiles = (
        profiles.filter("doc_id IS NOT NULL AND size > 0").distinct().groupBy("doc_id")
    )
    digests = sort_array(collect_list("digest")).alias("digest")
    documents = scratch.keep(profiles.agg(digests, F.sum("size").alias("size")))
    documents = scratch.keep(assign_representatives(documents))
    representatives = documents.groupBy(col("representative").alias("doc_id"))
    representatives = representatives.agg(
        count("*").alias("copies"), F.max("size").alias("size")
    )
    representatives = scratch.keep(
        representatives.join(_merge_components_by_doc_id(scratch, components), "doc_id")
    )

    counts = _count_links_across_groups(scratch, docs, representatives, rule)
    counts = counts.union(representatives.selectExpr("doc_id", "copies - 1")).toDF(
        "representative", "n_links"
    )
    totals = scratch.keep(
        counts.groupBy("representative").agg(F.sum("n_links").alias("n_links"))
    )
    return salted_join(documents, totals, ["representative"], ["doc_id"])[
        "doc_id", "n_links"
    ]


def _merge_components_by_doc_id(
    scratch: ScratchFolder, components: DataFrame
) -> DataFrame:
    """Return one `component_id` per `doc_id`, merging components that share a `doc_id`."""
    memberships = components.groupBy("doc_id").agg(
        collect_set("component_id").alias("all")
    )
    memberships = scratch.keep(memberships.withColumn("component_id", array_min("all")))
    overlaps = memberships.filter("size(all) > 1").select(
        "component_id", explode("all")
    )
    if overlaps.isEmpty():
        return memberships.drop("all")
    edges = overlaps.union(overlaps.select("col", "component_id")).toDF(
        "node", "neighbour"
    )
    merged = connected_components(
        scratch, scratch.keep(edges.filter("node != neighbour"))
    )
    merged = merged.selectExpr("node AS component_id", "component")
    memberships = salted_join(memberships, merged, ["component_id"], ["doc_id"], "left")
    return memberships.selectExpr(
        "doc_id", "coalesce(component, component_id) AS component_id"
    )


def _count_links_across_groups(
    scratch: ScratchFolder,
    docs: DataFrame,
    representatives: DataFrame,
    rule: ShingleConfig,
) -> DataFrame:
    """Return partial link counts for each representative. Small tiles are batched together."""
    blocks_sql = f"ceil(greatest(sum(size) / {SHINGLES_PER_TILE_SIDE}, count(*) / {SIDE_DOCUMENTS})) AS blocks"
    component_stats = representatives.groupBy("component_id").agg(
        expr(blocks_sql), count("*").alias("kinds")
    )
    members = salted_join(
        representatives,
        component_stats.filter("kinds > 1"),
        ["component_id"],
        ["doc_id"],
    )
    members, metrics = scratch.keep_measured(
        members, shingles=expr("sum(size * blocks)")
    )
    num_batches = compute_num_partitions(
        metrics["shingles"], 2 * SHINGLES_PER_TILE_SIDE, MIN_RANGES
    )
    texts = scratch.keep(look_up(docs, members, ["doc_id"]).distinct())
    tiles = (
        texts.selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "*", "least(block, other) * blocks + greatest(block, other) AS tile"
        )
        .selectExpr("*", f"pmod(xxhash64(component_id, tile), {num_batches}) AS batch")
        .drop("size", "blocks", "kinds")
    )
    return map_groups(
        tiles, "batch", partial(_count_links, rule=rule), "doc_id long, n_links long"
    )


def _count_links(batch: pa.Table, rule: ShingleConfig) -> Columns:
    sort_keys = ("component_id", "tile", "block", "doc_id")
    batch = batch.sort_by([(name, "ascending") for name in sort_keys])
    components, tiles, blocks, ids, other_blocks, copies = (
        batch[name].to_numpy() for name in (*sort_keys, "other", "copies")
    )
    sizes, shingles = rule.sets(batch["text"])
    offsets = lengths_to_offsets(sizes)
    link_counts = np.zeros(len(ids), np.int64)
    bounds = [
        *np.flatnonzero(run_start_mask(components) | run_start_mask(tiles)),
        len(ids),
    ]
    for start, end in zip(bounds, bounds[1:]):
        middle = start + blocks[start:end].searchsorted(blocks[start], "right")
        left = slice(start, middle)
        right = left if blocks[start] == other_blocks[start] else slice(middle, end)
        if right.start == end:
            continue
        left_shingles, right_shingles = (
            shingles[offsets[side.start] : offsets[side.stop]] for side in (left, right)
        )
        overlap = _compute_intersection_sizes(
            sizes[left], left_shingles, sizes[right], right_shingles
        )
        linked = 100 * overlap >= rule.percent * (
            sizes[left, None] + sizes[right] - overlap
        )
        linked &= (overlap > 0) & (ids[left, None] != ids[right])

        # Count one link per pair of ids, even if several of their texts match.
        rows, columns = (
            np.flatnonzero(run_start_mask(ids[side])) for side in (left, right)
        )
        linked = np.logical_or.reduceat(
            np.logical_or.reduceat(linked, rows), columns, axis=1
        )
        link_counts[left][rows] += linked @ copies[right][columns]
        if right != left:
            link_counts[right][columns] += copies[left][rows] @ linked
    return ids[link_counts > 0], link_counts[link_counts > 0]


def _compute_intersection_sizes(
    sizes: np.ndarray,
    shingles: np.ndarray,
    other_sizes: np.ndarray,
    other_shingles: np.ndarray,
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two collections of shingle sets."""
    vocab, shingle_ids = np.unique(
        np.append(shingles, other_shingles), return_inverse=True
    )
    left, right = np.split(shingle_ids, [len(shingles)])
    rows = lengths_to_row_indices(sizes)
    columns = lengths_to_row_indices(other_sizes)
    left_counts, right_counts = (
        np.bincount(side, minlength=len(vocab)) for side in (left, right)
    )
    is_frequent = np.minimum(left_counts, right_counts) > _RARE_SHINGLE_THRESHOLD

    match_counts = np.where(is_frequent, 0, right_counts)[left]
    match_columns = columns[np.argsort(right)][
        concat_ranges(lengths_to_offsets(right_counts)[left], match_counts)
    ]
    flat_indices = np.repeat(rows, match_counts) * len(other_sizes) + match_columns
    overlap = np.bincount(
        flat_indices, minlength=len(sizes) * len(other_sizes)
    ).reshape(len(sizes), -1)

    frequent_idx = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    num_frequent = int(is_frequent.sum())
    for start in range(0, num_frequent, _MATMUL_BATCH_SIZE):
        width = min(_MATMUL_BATCH_SIZE, num_frequent - start)
        left_matrix = _build_incidence_matrix(
            rows, frequent_idx[left] - start, len(sizes), width
        )
        right_matrix = _build_incidence_matrix(
            columns, frequent_idx[right] - start, len(other_sizes), width
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
