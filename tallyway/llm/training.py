"""Shared classifier training utilities: bounded stratified sampling and probability calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tallyway.llm.frames import select_id_and_text
from tallyway.operators.ranking import first_per_group, top_n_per_group

# A classifier stores weights for every label, so inputs with more labels than this are rejected.
MAX_LABELS = 512


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Deterministically sample at most `max_per_label` documents for each label.

    `labels` has `doc_id` and `label`; rows where either is null are ignored. The result has those
    columns plus `text`, a pseudo-random sort key `lot`, and `weight`, the number of labelled rows
    that each sampled row represents. Duplicate ids are resolved by keeping the smallest label and
    text. The ids are sampled first and broadcast, so only the sampled texts are shuffled.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    label_counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")

    # Oversampling by 2x leaves enough candidates to choose from, but few enough to rank in one task.
    random_key = xxhash64(lit("sample"), "doc_id") / 2.0**64 + 0.5
    candidates = (
        labels.join(
            broadcast(labels.sparkSession.createDataFrame(label_counts)), "label"
        )
        .withColumn("lot", random_key)
        .filter(col("lot") * col("count") <= 2 * max_per_label + 100)
        .distinct()
    )
    sampled_labels = top_n_per_group(
        candidates, ["label"], ["lot", "doc_id"], max_per_label
    ).select(
        "doc_id",
        "label",
        "lot",
        greatest(col("count") / max_per_label, lit(1.0)).alias("weight"),
    )
    examples = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return first_per_group(examples, ["doc_id"], ["label", "text"])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept of a sigmoid that maps scores to calibrated probabilities.

    As in Platt (1999), the targets are smoothed away from 0 and 1 so that the fit stays finite even
    for separable classes. Both coefficients are 0 for empty input.
    """
    positive_weight = weights[is_positive].sum()
    negative_weight = weights[~is_positive].sum()
    targets = np.where(
        is_positive,
        (positive_weight + 1) / (positive_weight + 2),
        1 / (negative_weight + 2),
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def compute_loss(coefs: np.ndarray) -> float:
        margins = design_matrix @ coefs
        return weights @ (np.logaddexp(0, margins) - targets * margins)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (weights * (probs - targets)))
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefs


def fit_temperature(
    logits: np.ndarray, true_labels: np.ndarray, weights: np.ndarray
) -> float:
    """Fit the softmax temperature that maximises held-out likelihood (Guo et al., 2017).

    Label smoothing equivalent to one example prevents a classifier with no errors from being
    calibrated to full confidence. Returns 1 for empty input.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = (1 - smoothing) * np.eye(num_classes)[
        true_labels
    ] + smoothing / num_classes
    low, high = 1e-3, 1e3
    for _ in range(40):
        temperature = np.sqrt(low * high)
        gradient_terms = (np.exp(log_softmax(logits / temperature)) - targets) * logits
        if weights @ gradient_terms.sum(axis=1) > 0:
            low = temperature
        else:
            high = temperature
    return float(temperature)
