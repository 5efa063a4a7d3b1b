"""Tests for exact quality counts and per-group outlier thresholds."""

from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_operator_contract,
    documents,
    random_words,
)
from tests.support import as_tuples, assert_same_rows, make_df, get_physical_plan
from tillhouse.llm import quality
from tillhouse.llm.queries_sql import QUALITY_COUNTS

SCHEMA = "doc_id long, text string, lang string, source string"


def make_text_with_suffix(seed: int, suffix: str = "") -> str:
    return " ".join(word + suffix for word in random_words(seed, 80))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(make_text_with_suffix(n), "en", "news") for n in range(40)] + [
        (make_text_with_suffix(n, "#"), "en", "code") for n in range(12)
    ]
    rows += [
        (make_text_with_suffix(1, "#"), "en", "news"),
        (make_text_with_suffix(2).upper(), "en", None),
        (make_text_with_suffix(3, "#"), None, None),
    ]
    rows += [
        (make_text_with_suffix(4), None, None),
        (make_text_with_suffix(5, "x" * 20), "fr", "news"),
        ("too short", "xx", "junk"),
    ]
    return make_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


def test_quality_counts_match_reference_sql(spark):
    rng, fragments = Random(5), [
        "a",
        "b",
        "a ",
        "b ",
        "B ",
        "\n",
        "\r",
        "\v",
        "#<",
        "é\xa0",
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\nx\n \n \nx\r", "a b c " * 20_000]
    texts += [
        " ".join(random_words(1, 25) * 2 + random_words(2, extra_words))
        for extra_words in (49, 50)
    ]
    texts += [" ".join(random_words(1, n)) for n in (49, 50)]
    docs_df = documents(
        spark, texts + ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    )
    connection = duckdb.connect().register("documents", docs_df.toArrow())
    expected = connection.sql(QUALITY_COUNTS)
    assert_same_rows(
        quality.with_quality_counts(docs_df).select(expected.columns),
        expected.fetchall(),
    )


def test_thresholds_are_per_source_with_fallback_for_small_groups(corpus):
    assessed_df = quality.assess_quality(corpus, min_documents=10)
    expected = [
        (52, ["symbols"]),
        (53, ["capitals"]),
        (54, ["symbols"]),
        (56, ["word_length"]),
        (57, []),
    ]
    assert_same_rows(
        assessed_df.filter("NOT kept").select("doc_id", "failed_signals"), expected
    )
    assert "Python" not in get_physical_plan(assessed_df) + get_physical_plan(
        quality.sketch_signals(quality.with_quality_counts(corpus))
    )


def test_drop_low_quality_leaves_passing_rows_unchanged(corpus):
    docs_df = corpus.union(corpus).withColumns(
        dict.fromkeys(["kept", "n_words", "document"], F.lit("mine"))
    )
    thresholds = quality.fit_thresholds(
        quality.sketch_signals(quality.with_quality_counts(corpus)), min_documents=10
    )
    filtered_df = quality.drop_low_quality(docs_df, thresholds)
    assert filtered_df.dtypes == docs_df.dtypes and "Python" not in get_physical_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, docs_df.filter("doc_id < 52 OR doc_id = 55"))
    assert quality.drop_low_quality(docs_df.limit(0)).isEmpty()


def test_merged_partial_sketches_match_full_sketch(corpus):
    sketches = [
        quality.sketch_signals(
            quality.with_quality_counts(corpus.filter(f"doc_id % 2 = {parity}"))
        )
        for parity in (0, 1)
    ]
    merged_df = (
        sketches[0]
        .union(sketches[1])
        .groupBy("lang", "source", "signal", "bucket")
        .sum("count")
    )
    assert_same_rows(
        merged_df, quality.sketch_signals(quality.with_quality_counts(corpus))
    )


def test_sketch_quartiles_are_within_relative_error(corpus):
    counts_df = quality.with_quality_counts(corpus.filter("doc_id < 40"))
    lengths = sorted(
        length
        for (length,) in as_tuples(
            counts_df.select(quality.SIGNALS["word_length"].value())
        )
    )
    bounds = (
        quality.fit_thresholds(quality.sketch_signals(counts_df), reach=0)
        .first()
        .fences["word_length"]
    )
    assert tuple(bounds) == pytest.approx(
        (lengths[9], lengths[29]), rel=quality.RELATIVE_ERROR
    )


def test_operator_contract(spark):
    docs_df = make_df(
        spark,
        [
            (None, text, None, None)
            for text in [*EDGE_CASE_TEXTS, make_text_with_suffix(1)]
        ],
        SCHEMA,
    )
    assert_operator_contract(
        quality.assess_quality, docs_df, "fences", "signal", "value", "count"
    )
