"""Prefix-filter index for exact Jaccard similarity joins (Xiao et al., 2008).

The members of all sets are sorted in one global order, rarest first. The overlap of two sets cannot
exceed the number of members either has left from their first common member onward. Each later
position therefore lowers the maximum size of a match, and only a short prefix needs to be indexed.
Implemented entirely with the DataFrame API.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, size, sort_array, struct

from tallyway.operators.joins import join_skewed
from tallyway.runtime.scratch import ScratchFolder


def build_prefix_postings(
    scratch: ScratchFolder, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Build the postings a `Linker` needs to link sets at least `threshold_pct` percent similar.

    `sets` must be materialised, with a `doc_id` and its distinct integer `members`, which become
    the index keys. Members unique to one set sort first and need no posting list. Every other
    member flips one bit of `sketch`. `leeway` is the set's share of the allowed symmetric
    difference, minus its number of unique members.
    """
    sized_sets = sets.selectExpr(
        "*", "xxhash64(members) AS variant", "bigint(size(members)) AS size"
    )
    members = sized_sets.selectExpr(
        "doc_id", "variant", "size", "explode(members) AS key"
    )
    shared_key_counts = scratch.keep(members.groupBy("key").count().filter("count > 1"))
    sorted_by_frequency = sort_array(collect_set(struct("count", "key")))
    candidate_sets = (
        join_skewed(members, shared_key_counts, ["key"], counts=shared_key_counts)
        .groupBy("doc_id", "variant", "size")
        .agg(sorted_by_frequency["key"].alias("keys"))
        .withColumn("shared", size("keys").cast("long"))
        .filter(f"100 * shared >= {threshold_pct} * size")
    )
    prefix_sql = (
        f"slice(keys, 1, int(shared - (size * {threshold_pct} + 99) DIV 100 + 1))"
    )
    max_match_size_sql = (
        f"(shared - place) * {100 + threshold_pct} DIV {threshold_pct} - size"
    )
    sketch_sql = (
        "aggregate(keys, 0L, (bits, key) -> bits ^ shiftleft(1L, int(key & 63)))"
    )
    slack_sql = f"(size * {100 - threshold_pct} + 0.1D) / {100 + threshold_pct} - (size - shared)"
    return (
        candidate_sets.selectExpr(
            "*", f"{sketch_sql} AS sketch", f"{slack_sql} AS leeway"
        )
        .selectExpr("*", f"posexplode({prefix_sql}) AS (place, key)")
        .selectExpr(
            "key",
            "doc_id",
            "size",
            f"{max_match_size_sql} AS reach",
            "sketch",
            "leeway",
        )
        .selectExpr("*", "true AS indexed", "reach >= size AS probes")
    )
