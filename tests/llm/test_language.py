"""Test Bloom filter language identification. Each test language is synthetic and has its own set of syllables."""

from dataclasses import replace
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_operator_contract,
    documents,
    random_words,
)
from tests.support import as_tuples, make_df
from tillhouse.llm.language import identify_language, train_language_model

LANGUAGES = [f"l{i}" for i in range(10)]
SCHEMA = "text string, lang string"


def make_sentence(lang: str, seed: int, num_words: int = 40) -> str:
    rng = Random(seed)
    syllables = [word[:3] for word in random_words(LANGUAGES.index(lang), 12)]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def predict_languages(model, texts):
    languages, scores = model.predict(pa.array(texts, pa.string()))
    return languages.to_pylist(), scores


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_sentence(lang, seed), lang) for lang in LANGUAGES for seed in range(60)
    ]
    noisy_rows = [
        (make_sentence("l1", 1), "l0"),
        (make_sentence("l1", 2), None),
        (None, "xx"),
        ("123", "yy"),
    ]
    return train_language_model(
        make_df(spark, rows + noisy_rows, SCHEMA), max_documents=40
    )


def test_identifies_language_of_unseen_text_case_insensitively(model):
    languages, scores = predict_languages(
        model, [make_sentence(lang, 99, 6).upper() for lang in LANGUAGES]
    )
    assert list(model.languages) == languages == LANGUAGES and scores.min() > 0.8


def test_text_without_letters_is_undetermined_and_unknown_script_scores_zero(model):
    languages, scores = predict_languages(
        model, [None, "", "12 ?! 🌿", "\N{COMBINING TILDE}", "中文中文"]
    )
    assert languages == ["und"] * 4 + ["l0"] and not scores.any()


def test_long_text_is_scored_without_truncation(model):
    assert predict_languages(
        model, [f"{make_sentence('l2', 1, 50_000)} {make_sentence('l9', 1, 200_000)}"]
    )[0] == ["l9"]


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = [make_sentence("l3", 1, 2), *EDGE_CASE_TEXTS, make_sentence("l4", 1, 1)]
    assert list(predict_languages(model, texts)[1]) == [
        predict_languages(model, [text])[1][0] for text in texts
    ]


def test_corrects_for_false_positives_in_saturated_filter(model):
    filters = model.filters.copy()
    filters[0] |= np.random.default_rng(0).random(filters.shape[1]) < 0.9
    texts = [f"{make_sentence('l5', 1, 200)} {' '.join(random_words(50, 300))}"]
    assert predict_languages(replace(model, filters=filters), texts)[0] == ["l0"]
    rates = np.append(0.9**3, model.false_positive_rates[1:])
    assert predict_languages(
        replace(model, filters=filters, false_positive_rates=rates), texts
    )[0] == ["l5"]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_df(spark, [], SCHEMA))
    assert as_tuples(identify_language(documents(spark, ["word"]), empty_model)) == [
        (0, "word", "und", 0.0)
    ]


def test_satisfies_operator_contract(spark, model):
    assert_operator_contract(
        partial(identify_language, model=model), documents(spark, EDGE_CASE_TEXTS)
    )
