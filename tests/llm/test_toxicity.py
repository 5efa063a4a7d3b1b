"""Tests for toxicity model training and scoring. All insults are made up."""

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
from tillhouse.llm.ftrl import Ftrl
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
NEUTRAL_WORDS = random_words(0, 300)
# A unigram, a bigram and a skip-gram. The words in the last two are not toxic on their own.
INSULTS = ["grobnik", "soggy turnip", "utter {} parsnip"]


def make_text_with_phrase(seed: int, phrase: str = "") -> str:
    rng = Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=60)
    words[10:50:10] = "turnip", "soggy", "parsnip", "utter"
    return " ".join(
        [*words[:55], phrase.format(rng.choice(NEUTRAL_WORDS)), *words[55:]]
    )


@pytest.fixture(scope="module")
def model(spark):
    phrases = (INSULTS + [""] * 12) * 100
    docs_df = documents(
        spark,
        [make_text_with_phrase(seed, phrase) for seed, phrase in enumerate(phrases)]
        + EDGE_CASE_TEXTS,
    )
    labels = [
        (doc_id, int(bool(phrase))) for doc_id, phrase in enumerate(phrases + [""] * 3)
    ]
    labels += [(None, 1), (5, None), (0, 0), (0, 1), (10**9, 1)]
    return train_toxicity_model(
        docs_df,
        make_df(spark, labels, LABEL_SCHEMA),
        max_documents=1400,
        shard_bytes=500_000,
    )


def test_learns_unigrams_bigrams_and_skip_grams(model):
    texts = [
        make_text_with_phrase(10_000 + seed, phrase).title()
        for seed in range(30)
        for phrase in [*INSULTS, ""]
    ]
    assert model.predict(pa.array(texts), 0.3)[1].tolist() == [1, 1, 1, 0] * 30
    assert len(model.features) < 500


def test_detects_single_insult_at_end_of_long_text(model):
    clean_text = " ".join(NEUTRAL_WORDS * 1000)
    assert model.predict(pa.array([clean_text, f"{clean_text} “grobnik”"]), 0.3)[
        1
    ].tolist() == [0, 1]


def test_score_increases_with_term_frequency_then_saturates(model):
    scaled_model = replace(model, weights=model.weights / 100, bias=0.0)
    score_2x, score_3x, score_10x, score_1000x = scaled_model.predict(
        pa.array(["grobnik " * n for n in (2, 3, 10, 1000)]), 0.3
    )[0]
    assert score_2x < score_3x < score_10x == score_1000x < 1


def test_text_without_words_gets_bias_score_and_bigrams_do_not_span_documents(model):
    scores, predictions = model.predict(
        pa.array([None, "", "?!", "soggy", "turnip"]), 0.3
    )
    assert (
        scores[:3] == pytest.approx(1 / (1 + np.exp(-model.bias)))
        and not predictions.any()
    )


def test_l1_penalty_zeroes_uninformative_weights():
    labels = [0, 1] * 100
    examples = [np.array([label, 2 + index]) for index, label in enumerate(labels)]
    weights = Ftrl(l1=1).fit(examples, labels, np.ones(202))
    assert weights[0] < -3 < 3 < weights[1] and not weights[2:].any()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0), (1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, labels, predicted
):
    docs_df = documents(spark, [None, "word"])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert (
        as_tuples(scored_df.filter("score BETWEEN 0 AND 1").select("predicted"))
        == [(predicted,)] * 2
    )


def test_operator_contract(spark, model):
    assert_operator_contract(
        partial(score_toxicity, model=model), documents(spark, EDGE_CASE_TEXTS)
    )
