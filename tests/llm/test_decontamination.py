"""Test benchmark contamination detection against a brute-force search."""

import re
from functools import partial
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    assert_operator_contract,
    documents,
    random_words,
)
from tests.support import as_tuples, assert_same_rows, make_df, get_physical_plan
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.wu_manber import WuManber

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words) - ngram_size + 1):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    span_starts = [
        position
        for position in sorted(hit_positions)
        if position - 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        span_starts,
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("length", [1, 2, 5, 13])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(2, size=(200, length)), axis=0)
    text = rng.integers(2, size=3000)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = (tuple(text[start : start + length]) for start in range(len(text)))
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    matcher = WuManber(patterns.ravel(), np.arange(len(patterns)) * length, length)
    assert expected and sorted(zip(*matcher.find(text))) == expected


def test_wu_manber_shifts_skip_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=500), np.arange(488), 13)
    assert len(matcher.stops(rng.integers(1000, size=100_000))) < 200


@pytest.mark.parametrize("block_chars", [2**23, 150])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_chars):
    rng, passage = Random(1), random_words(1, 30)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:25])),
        (9, "a b a"),
        (None, "One!"),
        (4, None),
        (5, ".."),
    ]
    items += [(6, "İß\xa0x y"), (7, " ".join("ab" * 8)), (7, " ".join("ab" * 8))]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:12]),
        " ".join(passage[12:]),
        ", ".join(passage).upper(),
        " ".join("ab" * 40),
    ]
    texts += [
        " ".join(
            rng.choices("abc", k=60) + passage[n : 2 * n] + random_words(n, 20 * n)
        )
        for n in range(8, 20)
    ]
    texts += [
        " ".join(passage[:13] + random_words(2, padding_length))
        for padding_length in (247, 248)
    ]

    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items, ITEM_SCHEMA),
        block_chars=block_chars,
    )
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "hit_spans.start", "item_ids", "contaminated"
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_finds_passage_at_end_of_long_text_without_shuffle(spark):
    item_text = " ".join(random_words(1, 13))
    result_df = find_contamination(
        documents(spark, ["word " * 500_000 + item_text]),
        make_df(spark, [(1, item_text)], ITEM_SCHEMA),
    )
    assert as_tuples(result_df.select("n_words", "n_hit", "contaminated")) == [
        (500_013, 13, False)
    ]
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("items", [[], [(1, "one")]])
def test_satisfies_operator_contract(spark, items):
    operator = partial(find_contamination, benchmark=make_df(spark, items, ITEM_SCHEMA))
    assert_operator_contract(operator, documents(spark, EDGE_CASE_TEXTS), "digest")
