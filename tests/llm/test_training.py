import numpy as np
import pytest

from tallyway.llm import training
from tests.llm.corpus import documents
from tests.rows import to_multiset, make_df


def test_sample_is_capped_per_label_and_reweighted(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in [*range(1000), 999, None]])
    label_rows = [
        (doc_id, "common" if doc_id < 995 else "rare") for doc_id in range(1000)
    ]
    labels = make_df(
        spark, [*label_rows, (None, "rare"), (5, None)], "doc_id long, label string"
    )
    sample = training.sample_per_label(docs, labels, 10)
    assert to_multiset(sample, "label", "weight") == {
        ("common", 99.5): 10,
        ("rare", 1.0): 5,
    }
    assert to_multiset(sample) == to_multiset(
        training.sample_per_label(docs.coalesce(1), labels, 10)
    )


def test_rejects_too_many_distinct_labels(spark):
    labels = spark.range(training.MAX_LABELS + 1).selectExpr(
        "id AS doc_id", "id AS label"
    )
    with pytest.raises(ValueError, match="at most"):
        training.sample_per_label(documents(spark, []), labels, 10)


def test_platt_scaling_recovers_coefficients_and_stays_finite_for_separable_classes():
    rng = np.random.default_rng(0)
    scores = rng.random(20_000)
    weights = np.ones(20_000)
    noisy_labels = rng.random(len(scores)) < training.sigmoid(6 * scores - 4)
    assert training.fit_platt_scaling(scores, noisy_labels, weights) == pytest.approx(
        [6, -4], abs=0.25
    )
    slope, intercept = training.fit_platt_scaling(scores, scores > 0.3, weights)
    assert -intercept / slope == pytest.approx(0.3, abs=0.01)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    temperature = training.fit_temperature(4 * logits, labels, np.ones(len(labels)))
    assert temperature == pytest.approx(4, rel=0.05)
