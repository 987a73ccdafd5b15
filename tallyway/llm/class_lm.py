"""Perplexity under a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Exchange clustering assigns every training word a class based on its own bigrams. Word and bigram
counts grow with the corpus, so they stay in Spark tables. The exchange is initialised from a coarse
clustering of units: the most frequent words, plus suffix buckets for all other words. The fitted
model uses suffixes only for unseen words, which get a mixture of the classes of the training words
in the same suffix bucket.

Texts are split on whitespace, A to Z are lower-cased, and one end token is appended. Tokens are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tallyway.llm.arrays import (
    HashIndex,
    hash_to_bucket,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tallyway.llm.exchange import fit_exchange_clustering
from tallyway.llm.frames import frugally, select_id_and_text, materialise_result
from tallyway.llm.tasks import (
    Columns,
    iter_chunks,
    from_list_array,
    map_chunks,
    to_list_array,
)
from tallyway.llm.word_exchange import refine_word_classes
from tallyway.llm.words import WordSpans

# Number of hash buckets for suffixes, which are the last three bytes of a word.
NUM_SUFFIXES = 256

# Absolute discount subtracted from each word's count and reserved for unseen words with its suffix.
DISCOUNT = 0.75

# Additive smoothing constant of the unigram baseline.
BASE_SMOOTHING = 0.5

_END_TOKEN = np.uint64(0)
_COUNT_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """Counts and class labels of the end token and the most frequent words."""

    index: HashIndex
    counts: np.ndarray
    labels: np.ndarray

    def look_up(
        self, tokens: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's state and count, treating tokens outside the lexicon as unseen."""
        indices = self.index.find(tokens)
        counts = np.where(indices >= 0, self.counts[indices], 0)
        return (
            np.where(indices >= 0, NUM_SUFFIXES + self.labels[indices], suffixes),
            counts,
        )


@dataclass(frozen=True)
class ClassTables:
    """The fixed-size part of the model.

    A token's state is its suffix bucket if it is unseen, and `NUM_SUFFIXES` plus its class
    otherwise. `steps` holds the state transition probabilities per unit of token count.
    """

    lexicon: Lexicon
    steps: np.ndarray
    unseen_mass: np.ndarray

    def log_probabilities(self, states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the previous one. Expects complete texts."""
        return np.log10(
            self.steps[np.roll(states, 1), states] * self.mass(states, counts)
        )

    def mass(self, states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the discounted count of each token."""
        discounted = counts - DISCOUNT * (states > NUM_SUFFIXES)
        return np.where(counts > 0, discounted, self.unseen_mass[states])


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `counts` has the `count`, suffix bucket (`ending`) and class `label` of every `token`.
    `tokens` is the total number of training tokens.
    """

    tables: ClassTables
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    own_units: int = 1024,
    sweeps: int = 8,
    listed_words: int = 2**18,
) -> ClassModel:
    """Fit the model on the full `text` of every row, counting duplicate rows and null as empty.

    Every word is clustered; `own_units` only sets how many of the most frequent tokens are
    initialised individually rather than by suffix. At most `listed_words` words are broadcast and
    the rest are joined, which does not affect the scores.
    """
    if classes < 2 or not 1 <= own_units <= listed_words:
        raise ValueError(
            "there must be two classes, and no more own units than listed words"
        )
    texts = select_id_and_text(docs).select("text")
    schema = "token long, ending int, count long"
    partial_counts = map_chunks(texts, _count_tokens, schema, _COUNT_CHUNK_BYTES)
    with frugally(docs.sparkSession):
        counts = materialise_result(
            partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
        )

    initial_labels = _add_initial_labels(texts, counts, classes, own_units, sweeps)
    counts, table = refine_word_classes(
        texts, lambda batch: _tokenise(batch)[1], initial_labels, classes, sweeps
    )
    words = counts.filter(f"token != {_END_TOKEN}")
    end_token_count = int(table[0].sum())

    top_words = _get_top_words(words, listed_words)
    lexicon = Lexicon(
        _build_token_index(top_words),
        np.append(end_token_count, top_words["count"].to_numpy()),
        np.append(0, top_words["label"].to_numpy()),
    )
    grouped = words.groupBy("ending", "label").count().toArrow()
    type_counts = np.zeros((NUM_SUFFIXES, classes))
    type_counts[grouped["ending"].to_numpy(), grouped["label"].to_numpy()] = grouped[
        "count"
    ].to_numpy()
    tables = _build_smoothed_tables(lexicon, table, type_counts)
    return ClassModel(
        tables, counts, int(table.sum()), int(type_counts.sum()) + (end_token_count > 0)
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the `doc_id`, log10 probability (`score`) and `perplexity` of every row.

    `n_tokens` is the row's token count and `n_known` counts those seen in training. `base_score`
    is the log10 probability under a smoothed unigram baseline.

    A null or empty text consists of the end token only. Rows with a null or duplicate id are scored
    independently, and other columns are not read. A model fitted on an empty corpus still gives
    finite scores.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(model.tables)
    totals_schema = (
        "doc_id long, n_tokens long, n_known long, base double, score double"
    )
    schema = f"{totals_schema}, rare array<long>, around array<int>"
    partial_scores = map_chunks(
        select_id_and_text(docs),
        lambda chunk: _compute_partial_scores(chunk, tables_bc.value),
        schema,
    )
    with frugally(docs.sparkSession):
        partial_scores = materialise_result(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        scores = partial_scores.drop("rare").join(
            _lookup_rare_tokens(partial_scores, model), "row", "left"
        )
        scores = materialise_result(
            scores.mapInArrow(
                lambda batches: _finalise_scores(batches, tables_bc.value),
                totals_schema,
            )
        )

    base_log_normaliser = float(
        np.log10(model.tokens + BASE_SMOOTHING * (model.distinct_tokens + 1))
    )
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("base") - col("n_tokens") * base_log_normaliser).alias("base_score"),
        "score",
        F.pow(lit(10.0), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the token count of each text, and the hash and suffix bucket of every token."""
    parts = []
    for chunk in iter_chunks(texts):
        words = WordSpans.of(texts[chunk])
        end_offsets = lengths_to_offsets(words.per_text)[1:]
        suffixes = hash_to_bucket(words.endings(3), NUM_SUFFIXES)
        tokens = np.insert(words.hashes(), end_offsets, _END_TOKEN)
        parts.append((words.per_text + 1, tokens, np.insert(suffixes, end_offsets, 0)))
    return tuple(map(np.concatenate, zip(*parts)))


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    _, tokens, suffixes = _tokenise(chunk["text"])
    encoded = pa.array(tokens.view(np.int64)).dictionary_encode()
    indices = encoded.indices.to_numpy()
    vocab_suffixes = np.empty(len(encoded.dictionary), np.int32)
    vocab_suffixes[indices] = suffixes
    return encoded.dictionary, vocab_suffixes, np.bincount(indices)


def _get_top_words(words: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words, using a count histogram to prune most others first."""
    count_bin = floor(log2("count") * 8).alias("level")
    running_total, min_bin = 0, 0
    for min_bin, num_words in sorted(
        words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) >= limit:
            break
    return (
        words.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _build_token_index(words: pa.Table) -> HashIndex:
    return HashIndex(np.append(_END_TOKEN, words["token"].to_numpy().view(np.uint64)))


def _add_initial_labels(
    texts: DataFrame, counts: DataFrame, classes: int, own_units: int, sweeps: int
) -> DataFrame:
    """Add each token's initial `label`, which is the class of its unit. The end token is unit 0."""
    top_words = _get_top_words(counts.filter(f"token != {_END_TOKEN}"), own_units - 1)
    bigrams = _count_unit_bigrams(texts, _build_token_index(top_words))
    unit_labels = fit_exchange_clustering(bigrams, classes, sweeps)
    top_labels = {
        "token": np.append(0, top_words["token"].to_numpy()),
        "label": unit_labels[:-NUM_SUFFIXES],
    }
    top_labels = broadcast(texts.sparkSession.createDataFrame(pa.table(top_labels)))
    suffix_label = lit(unit_labels[-NUM_SUFFIXES:].tolist())[col("ending")]
    return counts.join(top_labels, "token", "left").withColumn(
        "label", coalesce("label", suffix_label)
    )


def _count_unit_bigrams(texts: DataFrame, token_index: HashIndex) -> np.ndarray:
    """Return the unit bigram count matrix. The first word of a text follows the end token."""
    index_bc = texts.sparkSession.sparkContext.broadcast(token_index)
    num_units = len(token_index) + NUM_SUFFIXES

    def count_chunk_bigrams(chunk: pa.RecordBatch) -> Columns:
        _, tokens, suffixes = _tokenise(chunk["text"])
        indices = index_bc.value.find(tokens)
        units = np.where(indices >= 0, indices, num_units - NUM_SUFFIXES + suffixes)
        return np.unique(np.roll(units, 1) * num_units + units, return_counts=True)

    partial_counts = map_chunks(
        texts, count_chunk_bigrams, "cell long, count long", _COUNT_CHUNK_BYTES
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    index_bc.destroy()
    bigrams = np.zeros(num_units * num_units)
    bigrams[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return bigrams.reshape(num_units, num_units)


def _build_smoothed_tables(
    lexicon: Lexicon, table: np.ndarray, type_counts: np.ndarray
) -> ClassTables:
    """Build the tables with Witten-Bell transitions and absolute-discounted emissions.

    `type_counts` holds the number of distinct words per suffix and class. Each suffix gets one
    pseudo-count for unseen words, spread evenly over the word classes. The end token also gets a
    pseudo-count if it was never seen.
    """
    classes = len(table)
    end_pseudo_count = float(not table.any())
    pseudo_counts = np.append(0, np.full(classes - 1, 1 / (classes - 1)))
    unseen_counts = pseudo_counts + DISCOUNT * type_counts
    unseen_mass = np.concatenate(
        [unseen_counts.sum(axis=1), [end_pseudo_count], np.zeros(classes - 1)]
    )
    class_mass = (
        table.sum(axis=0) + NUM_SUFFIXES * pseudo_counts + unseen_mass[NUM_SUFFIXES:]
    )

    num_successors = np.maximum(np.count_nonzero(table, axis=1, keepdims=True), 1)
    smoothed_counts = table + num_successors * class_mass / class_mass.sum()
    transitions = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    class_weights = np.vstack(
        [unseen_counts / unseen_counts.sum(axis=1, keepdims=True), np.eye(classes)]
    )
    return ClassTables(
        lexicon,
        class_weights @ (transitions / class_mass) @ class_weights.T,
        unseen_mass,
    )


def _compute_partial_scores(chunk: pa.RecordBatch, tables: ClassTables) -> Columns:
    """Score the texts, treating all `rare` tokens (those outside the lexicon) as unseen.

    `around` holds three states per rare token: the previous state, its own, and the next state
    (-1 if the next token is also rare).
    """
    lengths, tokens, suffixes = _tokenise(chunk["text"])
    states, counts = tables.lexicon.look_up(tokens, suffixes)
    sum_per_text = partial(np.bincount, lengths_to_row_indices(lengths))
    rare_idx = np.flatnonzero(states < NUM_SUFFIXES)
    next_states = np.where(
        states[rare_idx + 1] < NUM_SUFFIXES, -1, states[rare_idx + 1]
    )
    context_states = np.column_stack(
        [states[rare_idx - 1], states[rare_idx], next_states]
    ).astype(np.int32)
    rare_per_text = sum_per_text(states < NUM_SUFFIXES).astype(np.int64)
    return (
        chunk["doc_id"],
        lengths,
        sum_per_text(counts > 0).astype(np.int64),
        sum_per_text(np.log10(counts + BASE_SMOOTHING)),
        sum_per_text(tables.log_probabilities(states, counts)),
        to_list_array(rare_per_text, tokens[rare_idx].view(np.int64)),
        to_list_array(3 * rare_per_text, context_states.ravel()),
    )


def _lookup_rare_tokens(partial_scores: DataFrame, model: ClassModel) -> DataFrame:
    """Collect the position, class and count of each row's rare tokens `seen` in training.

    Frequent words never reach this join, so no token of the training texts is a hot key.
    """
    return (
        partial_scores.select("row", posexplode("rare").alias("place", "token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(sort_array(collect_list(struct("place", "label", "count"))).alias("seen"))
    )


def _finalise_scores(
    batches: Iterator[pa.RecordBatch], tables: ClassTables
) -> Iterator[pa.RecordBatch]:
    """Correct the partial scores using the actual classes and counts of the `seen` tokens."""
    for batch in batches:
        lengths, context_states = from_list_array(batch["around"])
        prev_states, suffix_states, next_states = context_states.reshape(-1, 3).T
        positions, labels, seen_counts = (
            field.to_numpy() for field in batch["seen"].flatten().flatten()
        )
        seen_rows = lengths_to_row_indices(
            batch["seen"].value_lengths().fill_null(0).to_numpy()
        )
        seen_idx = lengths_to_offsets(lengths // 3)[seen_rows] + positions
        states = suffix_states.copy()
        counts = np.zeros(len(suffix_states), np.int64)
        states[seen_idx], counts[seen_idx] = NUM_SUFFIXES + labels, seen_counts

        corrected_prev_states = np.where(
            prev_states < NUM_SUFFIXES, np.roll(states, 1), prev_states
        )
        ratios = tables.mass(states, counts) / tables.unseen_mass[suffix_states]
        ratios *= (
            tables.steps[corrected_prev_states, states]
            / tables.steps[prev_states, suffix_states]
        )
        next_ratios = (
            tables.steps[states, next_states] / tables.steps[suffix_states, next_states]
        )
        corrections = {
            "n_known": counts > 0,
            "base": np.log10(counts / BASE_SMOOTHING + 1),
            "score": np.log10(ratios * np.where(next_states < 0, 1, next_ratios)),
        }
        totals = batch.select(["doc_id", "n_tokens"])
        row_indices = lengths_to_row_indices(lengths // 3)
        for name, correction in corrections.items():
            partial_total = batch[name].to_numpy()
            delta = np.bincount(row_indices, correction, len(batch)).astype(
                partial_total.dtype
            )
            totals = totals.append_column(name, pa.array(partial_total + delta))
        yield totals
