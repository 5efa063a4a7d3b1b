"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ASCII_LOWER, EDGE_CASE_TEXTS, documents, random_words
from tests.support import assert_same_rows, make_df
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.plans import joins


def brute_force_groups(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    group_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
            and 7 * len(a & b) >= 3 * (len(a) + len(b))
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def make_edge_case_corpus():
    rng, word_lists = Random(3), []
    for num_edits in [2, 3, 4, 5] * 15:
        words = random_words(1, 100)
        for position in rng.sample(range(0, 100, 9), num_edits):
            words[position] = "edited"
        word_lists.append(words)
    word_lists += [
        random_words(2, 200)[start : start + 60] for start in range(0, 140, 7)
    ]
    word_lists += [
        random_words(3, 60) + random_words(100 + n, 8 + n % 5) for n in range(30)
    ]
    word_lists += [
        random_words(4, 104),
        random_words(4, 79),
        random_words(5, 104),
        random_words(5, 78),
        *[random_words(6, 30)] * 20,
    ]
    word_lists += [
        random_words(7, 60_000),
        random_words(7, 50_000),
        random_words(7, 30_000) + random_words(8, 30_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        None,
        "a b",
        "A\tb ",
        "ab",
        "a b a b a b",
        "b a b a b a",
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)).drop("text_hash"),
        brute_force_groups(texts),
    )


def test_groups_match_brute_force_with_small_blocks_and_salted_joins(spark, configure):
    configure(joins.BROADCAST_BYTES_KEY, -1)
    configure(joins.ROWS_PER_TASK_KEY, 10)
    texts = make_edge_case_corpus()
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts), block_size=7).drop(
            "text_hash"
        ),
        brute_force_groups(texts),
    )


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(random_words(seed, num_words))
        for seed in range(600)
        for num_words in (104, 79)
    ]
    signatures = (
        MinHash().profile(pa.array(texts))[1].flatten().to_numpy().reshape(600, 2, -1)
    )
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(
        96, abs=0.7
    ) and collisions.std() == pytest.approx(np.sqrt(24), rel=0.1)
    assert collisions.min() >= MinHash().min_matches == 71
    prefilter_hashes = (
        MinHash().sketch(pa.array(texts))[2].flatten().to_numpy().reshape(600, 2, -1)
    )
    assert (
        (prefilter_hashes[:, 0] == prefilter_hashes[:, 1]).sum(axis=1).min()
        >= MinHash().min_screen_matches
        == 8
    )


def test_deduplication_keeps_one_row_per_group_with_arbitrary_ids_and_columns(spark):
    text_a, text_b, text_c = (" ".join(random_words(seed, 50)) for seed in range(3))
    expected_rows = [
        (1, text_a),
        (2, text_b),
        (None, text_c),
        (7, None),
        (8, None),
        (9, ""),
    ]
    df = make_df(
        spark,
        [
            *expected_rows,
            (1, text_a),
            (2, text_a),
            (None, text_a),
            (3, f"{text_b} more"),
        ],
        "doc_id long, text string",
    )
    extra_cols = dict.fromkeys(
        ["kept", "text_hash", "node", "count", "n_shingles"], F.lit("mine")
    )
    result_df = drop_near_duplicates(df.withColumns(extra_cols))
    assert result_df.columns == ["doc_id", "text", *extra_cols]
    assert_same_rows(
        result_df, [(*row, *["mine"] * len(extra_cols)) for row in expected_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in path] + [(node, 100) for node in range(100, 200)]
    assert_same_rows(
        connected_components(make_df(spark, edges * 2, "left long, right long")),
        expected,
    )
