"""Validate each query on the sample tables against SQL, a brute-force reference, a library or held-out labels."""

import html
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_tokens import make_tiktoken_encoding
from tests.support import as_tuples, assert_same_rows
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.vocabulary import resolve_tokenizer_file
from tillhouse.llm.warc_records import payload_digest


@pytest.fixture(scope="module")
def rows(sample_tables):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_tables.dir}/{name}.parquet'"
        )
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(rows):
    return dict(rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.fixture
def run(spark, sample_tables):
    return lambda query: as_tuples(query(spark, sample_tables.dir))


def test_contamination_matches_reference_sql(run, rows):
    assert_same_rows(
        run(queries.benchmark_contamination), rows(queries_sql.BENCHMARK_CONTAMINATION)
    )


def test_quality_filter_agrees_with_labels(run, rows):
    results, labels = run(queries.document_quality), dict(
        rows("SELECT doc_id, quality FROM labels")
    )
    assert_same_rows([row[:7] for row in results], rows(queries_sql.QUALITY_COUNTS))
    low_quality_kept, high_quality_kept = (
        [row[7] for row in results if labels.get(row[0]) == label and not row[6]]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1


def test_near_duplicates_match_brute_force(run, texts):
    doc_ids = list(texts)
    expected = [
        (doc_ids[index], size, doc_ids[group], is_kept)
        for index, size, group, is_kept in brute_force_groups(texts.values())
    ]
    assert_same_rows(run(queries.near_duplicates), expected)


def test_language_accuracy_on_held_out_documents(run, rows):
    predictions = run(queries.document_languages)
    languages = dict(rows("SELECT doc_id, lang FROM documents"))
    assert_same_rows(
        [row[:2] for row in predictions],
        [(i, crc32(str(i).encode()) % 3 == 1) for i in languages],
    )
    assert (
        np.mean(
            [
                lang == languages[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_url_parsing_and_verdicts(run, rows):
    results = run(queries.url_verdicts)
    url_parts_sql = "SELECT page_id, lower(split_part(url, '/', 3)), regexp_extract(url, '://[^/]*([^?#]*)', 1) FROM pages"
    assert_same_rows([row[:3] for row in results], rows(url_parts_sql))
    assert {
        verdict
        for _, host, _, rule, verdict, _ in results
        if "casino" in host and not rule
    } <= {"block"}
    assert {
        verdict for *_, rule, verdict, terms in results if not rule and not terms
    } == {"allow"}


def test_token_counts_match_reference_tokenizer(run, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert_same_rows([row[:4] for row in run(queries.token_counts)], expected)


def test_token_round_trip(run, texts):
    tokenizer = make_tiktoken_encoding(queries.load_training_vocabulary())
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode_ordinary(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(run(queries.token_round_trip), expected)


def test_main_text_matches_article_content(run, rows):
    expected = []
    for page_id, url, page_html in rows("FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(run(queries.main_texts), expected)


def test_toxicity_predictions_on_held_out_documents(run, rows, texts):
    results, labels = run(queries.toxicity_scores), dict(
        rows("SELECT doc_id, toxic FROM labels")
    )
    assert_same_rows(
        [row[:2] for row in results],
        [(i, crc32(str(i).encode()) % 4 == 2) for i in texts],
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in results)
    clean_predictions, toxic_predictions = (
        [row[3] for row in results if row[1] and labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.03 and np.mean(toxic_predictions) > 0.85


def test_archive_round_trip(run, rows):
    expected = [
        (
            page_id,
            len(page_html.encode()),
            payload_digest(page_html.encode()),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, page_html, refers_to in rows(
            "SELECT page_id, html, nullif(max(page_id) OVER (PARTITION BY html), page_id) FROM pages"
        )
    ]
    assert_same_rows(run(queries.archive_round_trip), expected)
