import random

import numpy as np
import pytest

from tallyway.llm import language
from tallyway.llm.language import FtrlParams, fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import to_multiset

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:5], "sch", "ung", "ßü", "keit", "pf"),
    "cc": ("по", "ст", "ни", "ва", "ко", "ре"),
}


def generate_documents(rng, doc_ids, num_words):
    langs = list(LANGUAGES)
    return [
        (n, generate_text(rng, num_words, LANGUAGES[langs[n % 3]]), langs[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_documents(random.Random(0), range(240), 25)
    rows += [rows[0], (None, "bare", "aa"), (300, "bare", None), (301, "123", "digits")]
    rows += [(302, None, "aa"), (303, "δέκα λέξεις μόνο", "rare")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "SHARD_BYTES", 20_000)
        return fit_language_model(
            with_conflicting_columns(documents(spark, rows), "weight", "shard")
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions = identify_languages(
        documents(spark, generate_documents(random.Random(1), range(150), 12)), model
    )
    rows = predictions.collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.15)
    assert model.languages == ["aa", "bb", "cc", "rare"]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(2)
    text = (
        f"{generate_text(rng, 3)} " * 2
        + " " * 600_000
        + generate_text(rng, 50_000, LANGUAGES["cc"]).upper()
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS[:3], "12 ½ 😀\u0301"]] * 2
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "lang_pred", "score"), model
    )
    assert to_multiset(predictions, "lang_pred", "score", "own") == {
        ("und", 0.0, "mine"): 8
    }
    for row in identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS[3:])), model
    ).collect():
        assert row.lang_pred in model.languages and 0.25 <= round(row.score, 9) <= 1


def test_unseen_characters_give_low_confidence(spark, model):
    [row] = (
        identify_languages(documents(spark, [(1, "あ")]), model)
        .select("score")
        .collect()
    )
    assert row.score < 0.6


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "a")]), model).first().lang_pred
        == "und"
    )


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(0)
    optimiser = FtrlParams(l1=1.0)
    state = np.zeros((2, 12, 2))
    for _ in range(200):
        labels = rng.integers(2, size=8)
        features = np.hstack([np.eye(2)[labels], 0.1 * rng.random((8, 10))])
        state = optimiser.step(state, features, labels)
    weights = optimiser.weights(state)
    assert np.sign(weights[:2]).tolist() == [[1, -1], [-1, 1]]
    assert not weights[2:].any()
