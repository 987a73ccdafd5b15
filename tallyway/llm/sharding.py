"""Stratified training shards that preserve the corpus's source mix, by proportional interleaving.

The rows of each source are shuffled with a seed and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fractional rank interleaves the sources, so any contiguous range has the
same source proportions as the corpus. The sorted rows are then split into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    to_json,
    xxhash64,
)

from tallyway.llm.frames import (
    column_named,
    materialise_result,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    workspace,
)
from tallyway.operators.joins import join_null_safe
from tallyway.operators.ranking import with_cumulative_weights

OUTPUT_COLUMNS = ("shard", "slot")

# Both sorts use 2**SLICE_BITS equal-width buckets, so no source is ranked by a single task.
SLICE_BITS = 12


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add each row's `shard` and its position in that shard, `slot`, both consecutive from 0.

    Row counts differ by at most one between shards. So do the counts for each value of
    `stratum_col`, apart from rounding at the shard boundaries. The result depends only on the ids,
    strata and seed.

    Null strata and null ids are treated as ordinary values. Ties in fractional rank are broken by
    seeded hash, id and stratum, and duplicate rows each get their own slot. Other columns pass
    through, except `shard` and `slot`. They are included in the shuffles, so `write_shards` is
    cheaper for rows with full texts.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard at least")
    id_hash = xxhash64(lit(seed), "doc_id")
    rows = pack_passthrough_columns(
        docs,
        OUTPUT_COLUMNS,
        stratum=column_named(stratum_col),
        id=col("doc_id"),
        lot=id_hash,
    )
    with workspace(docs.sparkSession) as scratch:
        rows = scratch.keep(rows.withColumn("content", xxhash64(to_json("own"))))
        hash_bucket = shiftright("lot", 64 - SLICE_BITS)
        ranked_in_stratum = with_cumulative_weights(
            rows, ["stratum"], hash_bucket, ["lot", "id", "content"], lit(1)
        )
        fractional_rank = (col("weight_before") + 0.5) / col("group_weight")
        with_fraction = materialise_result(
            ranked_in_stratum.select(*rows.columns, fractional_rank.alias("fraction"))
        )

    sort_cols = ["fraction", "lot", "id", "stratum"]
    ranked_globally = with_cumulative_weights(
        with_fraction, [], floor(col("fraction") * 2**SLICE_BITS), sort_cols, lit(1)
    )
    shard = expr(f"CAST(weight_before * {num_shards} DIV group_weight AS INT)")
    slot = expr(
        f"weight_before - (shard * group_weight + {num_shards} - 1) DIV {num_shards}"
    )
    return unpack_passthrough_columns(
        ranked_globally.withColumn("shard", shard).withColumn("slot", slot),
        OUTPUT_COLUMNS,
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    stratum_col: str = "source",
) -> None:
    """Write the rows as Parquet partitioned by `shard`, with file names sorting in slot order.

    Shard assignments are computed from ids and strata only. `output_dir` must not already exist.
    """
    rows = pack_passthrough_columns(
        docs, OUTPUT_COLUMNS, doc_id=col("doc_id"), stratum=column_named(stratum_col)
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "stratum").orderBy("doc_id")
    )
    rows = rows.withColumn("repeat", occurrence)
    assignments = assign_shards(rows.drop("own"), num_shards, seed, "stratum")
    sharded_docs = unpack_passthrough_columns(
        join_null_safe(rows, assignments, ["doc_id", "stratum", "repeat"]),
        OUTPUT_COLUMNS,
    )
    sorted_docs = sharded_docs.repartitionByRange(*OUTPUT_COLUMNS).sortWithinPartitions(
        *OUTPUT_COLUMNS
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
