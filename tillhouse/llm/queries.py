"""Queries that run each operator on a directory of corpus tables with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<name>.parquet``.
Large values are returned as digests; call the operators directly for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.extraction import extract_main_text, train_extractor
from tillhouse.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.sampling import in_fold
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillhouse.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from tillhouse.llm.vocabulary import Vocabulary, resolve_tokenizer_file
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.plans.scratch import create_scratch_folder

CONTEXT_TOKENS = 512
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_vocabulary() -> Vocabulary:
    """Load the vocabulary used to encode the corpus."""
    return Vocabulary.from_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


def _is_language_holdout() -> Column:
    return in_fold("doc_id", 3, 1).alias("held_out")


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 4, 2).alias("held_out")


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, holding out a third of the documents."""
    return train_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out a quarter of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    quality_df = assess_quality(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    predictions_df = identify_language(
        read_table(spark, data_dir, "documents"), build_language_model(spark, data_dir)
    )
    return predictions_df.select("doc_id", _is_language_holdout(), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule and terms."""
    verdicts_df = judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    terms = F.concat_ws(",", "strict_hits", "soft_hits").alias("terms")
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", terms)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit in one context window."""
    vocabulary = Vocabulary.from_json(resolve_tokenizer_file("byte_bpe_50k.json"))
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary, CONTEXT_TOKENS
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids, decode them, and return the token count and digests."""
    decoded_df = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_training_vocabulary()
    )
    return decoded_df.select("doc_id", *round_trip_digests())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic."""
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scores_df.select("doc_id", _is_toxicity_holdout(), "score", "predicted")


def archive_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to ``location`` or a scratch folder, then read them back."""
    archive_dir = location or create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
