"""Ready-made corpus jobs over a folder that holds `documents.parquet` and `labels.parquet`.

The models are evaluated by holding out the documents whose id has a certain checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyway.llm import class_lm, language, pii, recipe
from tallyway.llm.exact_dedup import mark_duplicates
from tallyway.llm.jaccard_join import count_jaccard_links
from tallyway.llm.recipe import read_documents, read_labels
from tallyway.llm.sharding import assign_shards

NUM_SHARDS = 16


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, Jaccard >= 0.75) and count their links."""
    return count_jaccard_links(read_documents(spark, folder))


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards, balanced by row count and stratified by source."""
    text_bytes = _text_or_empty().cast("binary")
    doc_stats = read_documents(spark, folder).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many times each document is sampled into a mix with fixed source weights."""
    mix = recipe.build_weighted_mix(read_documents(spark, folder))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_documents(spark, folder)
    is_held_out = recipe.is_in_fold(1, 3)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find email addresses, IP addresses, card numbers and phone numbers, plain or obfuscated."""
    plain_spans = F.filter("pii", lambda span: ~span.disguised)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    return pii.find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 80% of the corpus."""
    docs = read_documents(spark, folder)
    is_held_out = recipe.is_in_fold(1, 5)
    model = class_lm.fit_class_model(docs.filter(~is_held_out))
    return class_lm.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    hashed_docs = read_documents(spark, folder).withColumn(
        "text_sha256", sha2(_text_or_empty(), 256)
    )
    marked_docs = mark_duplicates(hashed_docs, carry=["doc_id", "text_sha256"])
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokenised documents into 2048-token sequences with little padding."""
    return recipe.build_sequence_layout(read_documents(spark, folder))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
