"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as L2-normalised TF-IDF vectors of hashed n-grams. The weights are trained with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty zeroes out uninformative ones. In
each epoch, tasks train on separate shards of the examples and their optimiser states are averaged.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, octet_length, pmod, xxhash64

from tallyway.llm.arrays import run_start_mask
from tallyway.llm.frames import select_id_and_text, compute_num_partitions, workspace
from tallyway.llm.tasks import (
    Columns,
    from_list_array,
    map_chunks,
    map_groups,
    to_list_array,
    add_columns_from_text,
)
from tallyway.llm.training import fit_temperature, sample_per_label, log_softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# One in this many examples is held out from training for temperature calibration.
CALIBRATION_HOLDOUT_INTERVAL = 8

# Bytes of text per training task in an epoch, and examples per optimiser step.
SHARD_BYTES = 8 * 2**20
MINIBATCH_SIZE = 8

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """L1/L2 penalties and the learning rate `alpha` / (`beta` + sqrt(sum of squared gradients))."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from the state: adjusted gradient sums (z) and squared sums (n)."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self, state: np.ndarray, vectors: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the optimiser state after one minibatch update."""
        weights = self.weights(state)
        errors = np.exp(log_softmax(vectors @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = vectors.T @ errors
        z, n = state
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        return np.stack([z + gradient - sigma * weights, new_n])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights, stored only for n-grams with a non-zero weight.

    `slots` maps a hashed n-gram to its column of `weights`; column 0 is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _compute_tfidf_vectors(texts, self.idf)
        slots = self.slots[features]
        logits = np.zeros((len(texts), len(self.languages)))
        for language_idx, weights in enumerate(self.weights):
            logits[:, language_idx] = np.bincount(
                rows, values * weights[slots], len(texts)
            )
        return logits

    def identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = np.exp(log_softmax(self.logits(texts) / self.temperature))
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        has_letters = pa.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        return (
            pc.if_else(has_letters, predictions, UNDETERMINED),
            pc.if_else(has_letters, probs.max(axis=1), 0.0),
        )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 4000,
    num_features: int = 2**18,
    epochs: int = 3,
    optimiser: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a model that predicts `lang` from `text`.

    Training uses at most `examples_per_language` full texts per language, and `num_features` caps
    the number of weights per language. Document frequencies are computed over all labelled rows.
    Rows with a null language or id and texts without letters are not used as examples; rows that
    share an id count once. If there are no examples, the model predicts `und` for every text.
    """
    labelled = docs.filter(col("lang").isNotNull())
    labels = labelled.select("doc_id", col("lang").cast("string").alias("label"))
    with workspace(docs.sparkSession) as scratch:
        sample = sample_per_label(labelled, labels, examples_per_language)
        examples = scratch.keep(sample.filter(col("text").rlike(r"\p{L}")))
        by_language = examples.groupBy("label").agg(
            F.min("doc_id").alias("first"), F.sum(octet_length("text")).alias("bytes")
        )
        stats = sorted(by_language.collect())
        languages = [row["label"] for row in stats]
        idf = _compute_idf(labelled, num_features)

        # Always train on each language's first example, so rare ones are never fully held out.
        fold = pmod(xxhash64("lot"), lit(CALIBRATION_HOLDOUT_INTERVAL))
        is_train = (fold != 0) | col("doc_id").isin([row["first"] for row in stats])
        num_shards = compute_num_partitions(
            sum(row["bytes"] for row in stats), SHARD_BYTES
        )
        train_df = examples.filter(is_train).withColumn(
            "shard", pmod(F.hash("lot"), lit(num_shards))
        )
        state = np.zeros((2, num_features, len(languages)), np.float32)
        for _ in range(epochs if languages else 0):
            state = _train_epoch(train_df, state, languages, idf, optimiser)
        model = _build_sparse_model(languages, idf, optimiser.weights(state))
        return _calibrate(model, examples.filter(~is_train))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability `score`.

    A text that is null or has no letters gets `und` with score 0. Ties go to the language that
    sorts first. Every row, including duplicates, is scored on its text alone. Other columns pass
    through; existing `lang_pred` and `score` columns are replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns_from_text(
        docs,
        lambda texts: model_bc.value.identify(texts),
        "lang_pred string, score double",
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    codes = range(sys.maxunicode + 1)
    is_letter = np.fromiter(
        (unicodedata.category(chr(code))[0] in "LM" for code in codes), bool
    )
    return np.where(is_letter, np.arange(len(is_letter)), ord(" ")).astype(np.uint32)


def _count_ngrams(texts: pa.Array, num_features: int) -> tuple[np.ndarray, ...]:
    """Return the row, feature index and count of each hashed n-gram in the lower-cased words."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    index_dtype = np.promote_types(
        np.min_scalar_type(len(texts) * num_features), np.uint32
    )
    row_offsets = np.arange(len(texts), dtype=index_dtype) * num_features
    bases = np.repeat(row_offsets, [len(text) for text in padded])
    keep_mask = (codes != ord(" ")) | run_start_mask(codes) | run_start_mask(bases)
    codes, bases = codes[keep_mask], bases[keep_mask]

    hashes = np.zeros(len(codes) + 1, np.uint32)
    flat_indices = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ codes[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        within_text = bases[: len(hashes)] == bases[shift:]
        flat_indices.append(
            (bases[shift:] + hashes - hashes // num_features * num_features)[
                within_text
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = (flat_indices // num_features).astype(np.int64)
    return rows, flat_indices.astype(np.int64) - rows * num_features, counts


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF vectors as sparse (row, feature, value) arrays."""
    rows, features, counts = _count_ngrams(texts, len(idf))
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _compute_idf(docs: DataFrame, num_features: int) -> np.ndarray:
    def count_doc_freq(chunk: pa.RecordBatch) -> Columns:
        return np.unique(
            _count_ngrams(chunk["text"], num_features)[1], return_counts=True
        )

    chunk_counts = map_chunks(
        select_id_and_text(docs).select("text"),
        count_doc_freq,
        "feature long, users long",
    )
    totals = (
        chunk_counts.groupBy("feature").agg(F.sum("users").alias("users")).toArrow()
    )
    doc_freq = np.zeros(num_features, np.float32)
    doc_freq[totals["feature"].to_numpy()] = totals["users"].to_numpy()
    return 1 + np.log((1 + docs.count()) / (1 + doc_freq))


def _train_epoch(
    train_df: DataFrame,
    state: np.ndarray,
    languages: list[str],
    idf: np.ndarray,
    optimiser: FtrlParams,
) -> np.ndarray:
    """Train for one epoch, averaging each feature's state over the shards that contain it."""
    state_bc = train_df.sparkSession.sparkContext.broadcast((state, idf))
    width = 2 * len(languages)

    def train_shard(shard: pa.Table) -> Columns:
        initial_state, idf = state_bc.value
        local_state = initial_state.copy()
        seen = np.zeros(len(idf), bool)
        for batch in shard.sort_by("lot").combine_chunks().to_batches(MINIBATCH_SIZE):
            rows, features, values = _compute_tfidf_vectors(batch["text"], idf)
            active, columns = np.unique(features, return_inverse=True)
            vectors = np.zeros((len(batch), len(active)))
            vectors[rows, columns] = values
            labels = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            local_state[:, active] = optimiser.step(
                local_state[:, active], vectors, labels
            )
            seen[active] = True
        by_feature = local_state[:, seen].transpose(1, 0, 2)
        return np.flatnonzero(seen), to_list_array(
            np.full(len(by_feature), width), by_feature.ravel()
        )

    mean_state = array(*(avg(col("state")[i]).cast("float") for i in range(width)))
    shard_states = map_groups(
        train_df, "shard", train_shard, "feature long, state array<float>"
    )
    averaged = shard_states.groupBy("feature").agg(mean_state.alias("state")).toArrow()
    state_bc.destroy()
    by_feature = from_list_array(averaged["state"])[1].reshape(-1, 2, len(languages))
    state = state.copy()
    state[:, averaged["feature"].to_numpy()] = by_feature.transpose(1, 0, 2)
    return state


def _build_sparse_model(
    languages: list[str], idf: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    nonzero = weights.any(axis=1)
    slots = np.where(nonzero, np.cumsum(nonzero), 0)
    return LanguageModel(
        languages, idf, slots, np.pad(weights[nonzero].T, ((0, 0), (1, 0))).copy()
    )


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    num_classes = len(model.languages)

    def compute_logits(chunk: pa.RecordBatch) -> Columns:
        logits = model_bc.value.logits(chunk["text"])
        logit_lists = to_list_array(np.full(len(chunk), num_classes), logits.ravel())
        return chunk["doc_id"], chunk["label"], chunk["weight"], logit_lists

    schema = "doc_id long, label string, weight double, logits array<double>"
    scored = map_chunks(examples, compute_logits, schema).toArrow().sort_by("doc_id")
    model_bc.destroy()
    logits = from_list_array(scored["logits"])[1].reshape(len(scored), num_classes)
    labels = pc.index_in(
        scored["label"], pa.array(model.languages, pa.string())
    ).to_numpy()
    return replace(
        model, temperature=fit_temperature(logits, labels, scored["weight"].to_numpy())
    )
