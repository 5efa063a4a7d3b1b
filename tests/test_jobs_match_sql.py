"""Every job with a reference SQL query returns exactly the same rows as that query."""

from importlib import import_module

import pytest

from tests.support import as_tuples, assert_same_rows
from tillhouse.jobs import deliveries_sql, warehouse_sql
from tillhouse.jobs import warehouse as warehouse_jobs


def _jobs_with_reference_sql():
    for module_name in (
        "reports",
        "deliveries",
        "warehouse",
        "access",
        "policies",
        "streams",
        "estimates",
    ):
        job_module = import_module(f"tillhouse.jobs.{module_name}")
        sql_module = import_module(f"tillhouse.jobs.{module_name}_sql")
        for name, sql in vars(sql_module).items():
            if name.isupper() and callable(getattr(job_module, name.lower(), None)):
                yield pytest.param(
                    getattr(job_module, name.lower()), sql, id=name.lower()
                )


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables.dir), tables.sql(sql))


def test_fact_build_preserves_rows_and_uses_single_processing_timestamp(spark, tables):
    fact_df = warehouse_jobs.fact_build(spark, tables.dir)
    assert_same_rows(fact_df.drop("_processed_at"), tables.sql(warehouse_sql.FACT_ROWS))
    timestamps = as_tuples(fact_df.select("_processed_at").distinct())
    assert len(timestamps) <= 1 and (None,) not in timestamps


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, tables
):
    partition_stats = as_tuples(warehouse_jobs.partition_compaction(spark, tables.dir))
    assert_same_rows(
        [row[:3] for row in partition_stats], tables.rows(warehouse_sql.COMPACTED_DAYS)
    )
    file_counts = tables.rows(
        f"SELECT sale_date, count(DISTINCT file_id), 1 FROM ({deliveries_sql.CSV_LOAD}) GROUP BY 1"
    )
    assert_same_rows([(row[0], *row[3:]) for row in partition_stats], file_counts)
