"""Run a log of submitted SQL queries, each under the submitting principal's grants and row policies."""

from collections.abc import Callable
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import ALLOWED, DENIED, ERROR
from tillhouse.operators.grants import get_readers
from tillhouse.plans.joins import lookup_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import literal_frame
from tillhouse.warehouse.reader import Reader, try_read

# Each run is a separate Spark query, so the number of runs is capped, as it is for other jobs.
MAX_RUNS = 100_000

_RUN_KEY = ("principal", "sql_text")


def run_submitted_queries(
    submissions_df: DataFrame,
    grants: DataFrame,
    reader_factory: Callable[[str], Reader],
    output_path: str,
) -> DataFrame:
    """Deduplicate submissions by principal and SQL text, and run each distinct pair once.

    Returns one row per ``query_id`` with its ``principal``, ``outcome``, ``num_rows`` and ``result_id`` (the
    pair's lowest ``query_id``). Results are written as Parquet to ``<output_path>/result-<result_id>``.
    A submission with a null principal or SQL text is an ``error``. A principal that may not run jobs is ``denied``
    without its SQL being parsed. A failed query does not stop the others.
    """
    spark = submissions_df.sparkSession
    root = Folder(submissions_df.sparkSession, output_path)
    if root.names():
        raise FileExistsError(f"{output_path} is not empty")
    deduped_df = (
        submissions_df.dropna(subset=_RUN_KEY)
        .groupBy(*_RUN_KEY)
        .agg(F.min("query_id").alias("result_id"))
    )
    runs = (
        deduped_df.join(get_readers(grants), "principal", "left_semi")
        .orderBy(*_RUN_KEY)
        .take(MAX_RUNS + 1)
    )
    if len(runs) > MAX_RUNS:
        raise ValueError(
            f"the log holds more than {MAX_RUNS} different queries; answer it in parts"
        )

    results = []
    for principal, principal_runs in groupby(runs, lambda run: run.principal):
        reader = reader_factory(principal)
        for _, text, result_id in principal_runs:
            outcome, count = try_read(
                partial(
                    _write_query_result,
                    reader,
                    text,
                    (root / f"result-{result_id}").path,
                )
            )
            results.append(
                (
                    principal,
                    text,
                    outcome,
                    *((count, result_id) if outcome == ALLOWED else (None, None)),
                )
            )

    schema = "principal string, sql_text string, outcome string, num_rows bigint, result_id bigint"
    default_outcome = F.when(
        F.col("principal").isNull() | F.col("sql_text").isNull(), ERROR
    ).otherwise(DENIED)
    return lookup_join(
        submissions_df.distinct(), literal_frame(spark, results, schema), _RUN_KEY
    ).select(
        "query_id",
        "principal",
        F.coalesce("outcome", default_outcome).alias("outcome"),
        "num_rows",
        "result_id",
    )


def _write_query_result(reader: Reader, text: str, path: str) -> int:
    result_df = reader.sql(text)
    result_df.write.parquet(path)
    return reader.spark.read.schema(result_df.schema).parquet(path).count()
