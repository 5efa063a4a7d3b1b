"""Test that each pipeline stage drops exactly the documents designed to trigger it. These documents are synthetic."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.support import as_tuples, assert_same_rows, make_df
from tillhouse.llm.queries import read_table
from tillhouse.plans.scratch import checkpoint_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "lang_pred",
    "kept",
    "contaminated",
    "document",
    "token_ids",
)


@pytest.fixture(scope="module")
def planted(sample_tables):
    def query_texts(sql):
        return [
            text for (text,) in duckdb.sql(sql.format(sample_tables.dir)).fetchall()
        ]

    text_a, text_b, text_c = query_texts(
        "SELECT DISTINCT text FROM '{0}/documents.parquet' JOIN '{0}/labels.parquet' USING (doc_id) "
        "WHERE toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars BETWEEN 1000 AND 2000 ORDER BY md5(text) LIMIT 3"
    )
    (benchmark_text,) = query_texts(
        "SELECT text FROM '{}/benchmark.parquet' ORDER BY length(text) DESC LIMIT 1"
    )
    return {
        "clean": [(1, text_a), (None, text_b), (3, f"{text_c} " * 800)],
        "toxicity": [(0, f"{text_a} You stupid, worthless idiot, you pathetic moron.")],
        "language_id": [(10, None), (11, ""), (12, "123 456"), (13, "中文中文 中文")],
        "near_dedup": [(1, text_a), (20, text_a), (21, f"{text_a} And the end.")],
        "decontamination": [(30, f"{text_b[:300]} {benchmark_text}")],
    }


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, sample_tables, planted
):
    input_df = make_df(
        spark,
        [(*row, None, None, None) for rows in planted.values() for row in rows],
        SCHEMA,
    )
    docs = input_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).coalesce(2)
    expected_dtypes = docs.dtypes
    remaining = dict(planted)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = checkpoint_as_parquet(stage(spark, docs, sample_tables.dir), name)
        del remaining[name]
        assert docs.dtypes == expected_dtypes
        assert_same_rows(
            docs.select("doc_id", "text"),
            [row for rows in remaining.values() for row in rows],
        )
    assert set(as_tuples(docs.select(*CONFLICTING_COLUMNS))) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    expected = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in planted["clean"]
    ]
    assert_same_rows(
        encode(spark, docs, sample_tables.dir).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_pipeline_handles_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_tables.dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns


def test_pipeline_resumes_from_failed_stage(
    spark, sample_tables, tmp_path, monkeypatch
):
    def patch_stages(**predicates):
        stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    output_dir = f"{tmp_path}/output"
    failing_predicate = "assert_true(doc_id < 0, 'the power went out') IS NULL"
    patch_stages(english="lang = 'en'", long=failing_predicate)
    with pytest.raises(Exception, match="the power went out"):
        corpus_pipeline.run_with_checkpoints(spark, sample_tables.dir, output_dir)

    patch_stages(english=failing_predicate, long="n_chars > 2000")
    docs = read_table(spark, sample_tables.dir, "documents")
    results = corpus_pipeline.run_with_checkpoints(spark, sample_tables.dir, output_dir)
    assert_same_rows(results["long"], docs.filter("lang = 'en' AND n_chars > 2000"))

    docs.limit(1).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), output_dir)
