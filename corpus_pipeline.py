"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory, which
provides the model training data and the benchmark. All stages except the last preserve the input schema.
Empty input produces empty output, and columns other than ``doc_id`` and ``text`` may hold arbitrary values.

Submit this file to run the pipeline: ``spark-submit corpus_pipeline.py --data tables/ --output corpus/``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, queries
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_language
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.plans.scratch import checkpoint_as_parquet
from tillhouse.session import build_session
from tillhouse.sources.folders import Folder
from tillhouse.sources.stored_table import StoredTable

MIN_LANGUAGE_SCORE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty, and duplicate rows get the same result."""
    return _kept(
        score_toxicity(
            _pack_input_columns(docs), queries.build_toxicity_model(spark, sf_dir)
        ),
        F.col("predicted") == 0,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no trained language, including those whose text is null or has no letters."""
    scored_df = identify_language(
        _pack_input_columns(docs), queries.build_language_model(spark, sf_dir)
    )
    return _kept(scored_df, F.col("score") >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest ID. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are retained."""
    contamination_df = find_contamination(
        _pack_input_columns(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _kept(contamination_df, ~F.col("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` with digests of the tokens and the decoded text. Null text yields no tokens."""
    decoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), queries.load_training_vocabulary()
    )
    return decoded_df.select("doc_id", *queries.round_trip_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, location: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but save each stage's output as a table under ``location`` and return them by stage name.

    Each table is written atomically, and a rerun resumes at the first missing table. A location is therefore tied
    to one input snapshot: a different input directory is rejected, and rows added to the original are ignored.
    """
    source_metadata = {"input": Folder(spark, sf_dir).qualified().path}
    docs = queries.read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = StoredTable(spark, f"{location}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir), notes=source_metadata)
        elif table.notes() != source_metadata:
            raise FileExistsError(f"{table.location} was not made from {sf_dir}")
        docs = results[name] = table.read()
    return results


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where each stage's result is kept; a stopped run resumes",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    for name, docs in run_with_checkpoints(
        build_session(args.local), args.data, args.output
    ).items():
        print(f"{name}: {docs.count()} documents")


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("document"))


def _kept(scored_df: DataFrame, condition: Column) -> DataFrame:
    return scored_df.filter(condition).select("document.*")


if __name__ == "__main__":
    main()
