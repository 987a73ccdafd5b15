"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All stages but the last preserve their input
columns, regardless of column names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyway.llm import recipe
from tallyway.llm.exact_dedup import mark_duplicates
from tallyway.llm.frames import (
    column_named,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyway.llm.jaccard_join import find_jaccard_components
from tallyway.llm.mixing import replicate_documents
from tallyway.llm.toxicity import score_toxicity
from tallyway.operators.joins import look_up
from tallyway.runtime.scratch import ScratchFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    A document is dropped if its toxicity probability exceeds 0.5. Only the text is scored, and null
    or empty text gives no evidence of toxicity. If no row is labelled toxic, all rows are kept.
    """
    model = recipe.train_toxicity_model(docs, recipe.read_labels(spark, sf_dir))
    return unpack_passthrough_columns(
        score_toxicity(_pack_documents(docs), model).filter("predicted = 0"), ()
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty text are equal."""
    packed_df = pack_passthrough_columns(
        docs, ["text"], doc_id=col("doc_id"), text=col("text")
    )
    deduplicated_df = unpack_passthrough_columns(
        mark_duplicates(packed_df).filter("kept"), ["text"]
    )
    return deduplicated_df.select(*map(column_named, docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping all rows with the smallest id in each cluster.

    Rows with a null id or no words belong to no cluster and are always kept.
    """
    duplicate_ids_df = (
        find_jaccard_components(docs).filter("doc_id != component_id").select("doc_id")
    )
    return unpack_passthrough_columns(
        look_up(_pack_documents(docs), duplicate_ids_df, ["doc_id"], "left_anti"), ()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight.

    Replicated rows keep their id. A null source is ordered last when weights are assigned.
    Documents with no words are kept only if their source is included in full.
    """
    return replicate_documents(docs, recipe.build_weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of every row, including replicated rows, to training sequences.

    Null or empty text contributes only its end-of-document token.
    """
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in shared scratch storage."""
    scratch = ScratchFolder.until_exit(spark)
    docs = input_df = recipe.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_df is not input_df:
            scratch.release(previous_df)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    return pack_passthrough_columns(docs, (), doc_id=col("doc_id"), text=col("text"))
