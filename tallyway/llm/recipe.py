"""Production settings shared by the corpus pipeline and the standalone jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyway.llm import mixing
from tallyway.llm.packing import pack_pieces
from tallyway.llm.tokenising import tokenise_into_pieces
from tallyway.llm.toxicity import ToxicityModel, fit_toxicity

# Labels in this fold are excluded from training so that the filter can be evaluated on them.
TOXICITY_HOLDOUT_FOLD = (0, 5)

# Weights are assigned to sources round-robin. The mix targets 1.5 times the corpus word count.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test whether `crc32(string(doc_id)) % num_folds` equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~is_in_fold(*TOXICITY_HOLDOUT_FOLD)))


def build_weighted_mix(docs: DataFrame) -> DataFrame:
    """Compute how much of each document is sampled into the mix; see `mixing.sample_mix`."""
    word_counts = mixing.count_words(docs)
    weights = mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    return mixing.sample_mix(
        word_counts,
        mixing.compute_source_targets(word_counts, weights, MIX_VOLUME, MAX_COPIES),
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenise_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_LENGTH,
    )
