"""Validate pre-tokenization, token IDs and token counts against public tokenizer libraries."""

from functools import partial
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_operator_contract,
    documents,
    random_words,
)
from tests.support import as_tuples, make_df
from tillhouse.llm import bpe, token_counts
from tillhouse.llm.piece_cache import PieceCache
from tillhouse.llm.pretokenizer import find_piece_offsets
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabulary import Vocabulary, resolve_tokenizer_file

# Pre-tokenization regex used with the tiktoken rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"''' \n\tstmdrvelSé1٣½!🌿中\xa0\x1c\x85\x00",
    "re",
    "ll",
    "  ",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += ["a" * 30, "-" * 30]


def make_edge_case_texts(count):
    rng = Random(count)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 10)))
            for _ in range(count)
        ),
    ]


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranked():
    return Vocabulary.from_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def described():
    return Vocabulary.from_json(resolve_tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_pretokenizer_matches_reference_regex():
    strings = [*make_edge_case_texts(5000), "'s" * 500, "'" * 500 + "s"]
    texts = Texts.of(pa.array(strings))
    pieces = [
        texts.data[start:end].tobytes().decode()
        for start, end in pairwise(find_piece_offsets(texts.characters()))
    ]
    assert pieces == [
        piece for text in strings for piece in regex.findall(PATTERN, text or "")
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_file(name))
    tokenizer = make_tiktoken_encoding(vocabulary)
    texts = [
        *make_edge_case_texts(1000),
        " ".join(random_words(1, 150_000)),
        "ab" * 10_000,
        " " * 5000,
    ]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, texts).coalesce(2), vocabulary), vocabulary
    )
    for _, text, token_ids, offsets, decoded in as_tuples(decoded_df):
        assert (
            list(token_ids) == tokenizer.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
        assert [*offsets, len(decoded)] == list(
            accumulate(map(len, tokenizer.decode_tokens_bytes(token_ids)), initial=0)
        )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark, ranked):
    token_id_lists = [None, [], [0, 1], [0, None], [-1], [10**6], [ranked.ids[b"\xf0"]]]
    decoded_df = bpe.decode(
        make_df(
            spark,
            [(token_ids,) for token_ids in token_id_lists],
            "token_ids array<int>",
        ).coalesce(1),
        ranked,
    )
    assert [row[1] for row in as_tuples(decoded_df)] == [
        b"",
        b"",
        b'!"',
        None,
        None,
        None,
        b"\xf0",
    ]


def test_invalid_utf8_becomes_replacement_character(spark, ranked):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert as_tuples(
        bpe.decode(bpe.encode(invalid_df, ranked), ranked).select("decoded")
    ) == [("a�b".encode(),)]


def test_prefix_counts_match_token_counts_of_truncated_text(described, library_count):
    texts = make_edge_case_texts(600)
    for text, prefix_counts in zip(
        texts,
        token_counts.PrefixCounter(described).tables(pa.array(texts)),
        strict=True,
    ):
        assert prefix_counts.tolist() == [
            library_count(text[:end]) for end in range(1, len(text or "") + 1)
        ], text


def test_token_limit_results_match_for_direct_and_precomputed_counts(
    spark, described, library_count
):
    texts, limit = make_edge_case_texts(80), 4
    counts_df = token_counts.count_tokens(
        documents(spark, texts).coalesce(1), described, limit
    )
    prefix_columns = token_counts.longest_prefix(
        "prefix_tokens", limit
    ), token_counts.tokens_in_prefix("prefix_tokens", 7)
    result_df = token_counts.with_prefix_counts(counts_df, described).select(
        *counts_df.columns, *prefix_columns
    )
    for _, text, *actual in as_tuples(result_df):
        text = text or ""
        total_tokens = library_count(text)
        max_prefix_length = max(
            n for n in range(len(text) + 1) if library_count(text[:n]) <= limit
        )
        assert actual == [
            len(text.encode()),
            total_tokens,
            total_tokens > limit,
            max_prefix_length,
            max_prefix_length,
            library_count(text[:7]),
        ]


def test_long_texts_and_words_are_counted_without_truncation(described, library_count):
    texts = [
        " ".join(random_words(1, 30_000)),
        "".join(random_words(2, 2000)),
        "a" * 50_000,
    ]
    assert list(
        token_counts.PrefixCounter(described).against(0, pa.array(texts))[1]
    ) == list(map(library_count, texts))


def test_cache_retains_frequent_pieces_and_evicts_rare_ones():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(compute_lengths, size=400)
    for seed in (1, 2, 3, 1):
        pieces = [b"often"] * 3 + [word.encode() for word in random_words(seed, 40)]
        assert cache.get(pa.array(pieces, pa.large_binary()))[0].tolist() == list(
            map(len, pieces)
        )
    assert (
        cache_misses.count(b"often") == 1
        and np.unique(cache_misses, return_counts=True)[1].max() == 2
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(resolve_tokenizer_file("word_bpe_49k.json"))


def test_operator_contract(spark, ranked, described):
    docs_df = documents(spark, EDGE_CASE_TEXTS).coalesce(1)
    assert_operator_contract(
        lambda df: bpe.decode(bpe.encode(df, ranked), ranked), docs_df
    )
    assert_operator_contract(partial(bpe.encode_and_decode, vocabulary=ranked), docs_df)
    assert_operator_contract(
        partial(token_counts.count_tokens, vocabulary=described, limit=2), docs_df
    )
