"""Tests that tasks that buffer rows in memory stay small, even when Spark would read the whole table in one task."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.support import make_arrow_table, assert_same_rows, make_df, write_tables
from tillhouse.jobs import warehouse as jobs
from tillhouse.model import (
    FACT_SALES,
    LINE_SCHEMA,
    SALE_SCHEMA,
    SALES_SUMMARY,
    STAGED_SALES,
)
from tillhouse.operators.delivery import SALE_HEADER, compare_with_staging
from tillhouse.operators.reports import summary_sql
from tillhouse.plans.scans import SMALL_TASK_BYTES_KEY
from tillhouse.warehouse.build import load_csv

FACT_BUILDERS = [
    jobs.governed_load,
    jobs.load_report,
    jobs.row_counts,
    jobs.warehouse_reload,
    jobs.warehouse_restart,
]

SKEWED_DAY = date(2023, 11, 24)
SKEWED_SALES = [(sale_id, SKEWED_DAY, *made_up.SALES[0][2:]) for sale_id in range(8000)]


def count_rows_per_file(location: str, table: str = "staging/sales") -> list[int]:
    """Return the row count of each file in the skewed partition. Each task that sorts part of it writes one file."""
    files = Path(location.removeprefix("file:"), table).rglob(
        f"sale_date={SKEWED_DAY}/*.parquet"
    )
    return [pq.read_metadata(file).num_rows for file in files]


@pytest.fixture(autouse=True)
def room_for_one_file(configure):
    configure("spark.sql.files.minPartitionNum", 1)
    configure(SMALL_TASK_BYTES_KEY, 50_000)


@pytest.fixture
def busy_tables(tmp_path, configure):
    """Write input tables with all sales on one day, in row groups that each exceed the small-task size limit."""
    configure(SMALL_TASK_BYTES_KEY, 2000)
    input_dir = write_tables(tmp_path, made_up.TABLES).dir
    pq.write_table(
        make_arrow_table(SKEWED_SALES, SALE_SCHEMA),
        f"{input_dir}/staged_sales.parquet",
        row_group_size=1000,
    )
    return input_dir


@pytest.fixture
def summary_by_task(monkeypatch):
    """Patch the summary view to produce one group per task that scans the fact table."""
    subquery = f"SELECT spark_partition_id() AS task, total FROM {FACT_SALES}"
    monkeypatch.setattr(
        "tillhouse.warehouse.build.SUMMARY_SQL", summary_sql(f"({subquery})", ["task"])
    )


@pytest.mark.parametrize("job", FACT_BUILDERS)
def test_fact_table_is_sorted_in_small_tasks(spark, tmp_path, location, job):
    job(spark, write_tables(tmp_path, made_up.TABLES).dir, location)
    # Files written by the same task share a name across date partitions.
    file_names = [
        file.name for file in Path(location, "core/fact_sales").rglob("*.parquet")
    ]
    assert len(set(file_names)) == len(file_names) > 1


def test_staged_rows_are_compared_in_small_tasks(spark, tmp_path):
    sales_df = make_df(
        spark,
        [(sale_id, *made_up.SALES[0][1:]) for sale_id in range(4000)],
        SALE_SCHEMA,
    )
    sales_df.coalesce(1).write.option("maxRecordsPerFile", 1000).parquet(
        str(tmp_path / "staged")
    )
    task_date_col = F.date_add(F.lit(made_up.JAN), F.spark_partition_id())
    staged_df = spark.read.parquet(str(tmp_path / "staged")).withColumn(
        "sale_date", task_date_col
    )
    assert_same_rows(
        compare_with_staging(staged_df, sales_df.limit(0)).select("rows_dropped"),
        [(1000,)] * 4,
    )


def test_csv_files_are_loaded_in_small_tasks(spark, warehouse, tmp_path, configure):
    # This advisory size keeps each scan task's rows in a separate output file.
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    sales_df = make_df(spark, SKEWED_SALES, SALE_SCHEMA).withColumn(
        "seller", F.lit("two\nlines")
    )
    sales_df.coalesce(1).write.options(
        header=True, escape='"', maxRecordsPerFile=1000
    ).csv(str(tmp_path / "delivery"))
    load_csv(warehouse, str(tmp_path / "delivery"), multi_line=True)
    assert count_rows_per_file(warehouse.location) == [1000] * 8
    assert_same_rows(warehouse.table(STAGED_SALES), sales_df)


def test_skewed_partition_is_written_in_small_tasks(spark, busy_tables, location):
    original_conf = spark.conf.getAll
    report_df = jobs.load_report(spark, busy_tables, location)
    assert (
        count_rows_per_file(location)
        == count_rows_per_file(location, "core/fact_sales")
        == [1000] * 8
    )
    assert_same_rows(report_df.select("num_rows", "num_partitions"), [(8000, 1)] * 2)
    assert spark.conf.getAll == original_conf


def test_summary_is_counted_in_small_tasks(spark, busy_tables, summary_by_task):
    counts_df = jobs.row_counts(spark, busy_tables)
    assert_same_rows(
        counts_df, [(STAGED_SALES, 8000), (FACT_SALES, 8000), (SALES_SUMMARY, 8)]
    )


def test_initial_load_and_reload_are_sorted_in_small_tasks(
    spark, busy_tables, location
):
    records = [
        f"{sale_id},{SKEWED_DAY},Velmarca,Tools,Drill,1,2.00,0,Omar"
        for sale_id in range(3999)
    ]
    lines = [
        (1, line_no, text) for line_no, text in enumerate([SALE_HEADER, *records], 1)
    ]
    pq.write_table(
        make_arrow_table(lines, LINE_SCHEMA),
        f"{busy_tables}/csv_lines.parquet",
        row_group_size=800,
    )
    summary_df = jobs.warehouse_reload(spark, busy_tables, location)
    assert sorted(count_rows_per_file(location)) == [799] + [800] * 4 + [1000] * 8
    assert_same_rows(summary_df, [("Velmarca", "Tools", "Omar", 3999, 7998, 2)])


def test_restart_builds_tables_and_computes_stats_in_small_tasks(
    spark, busy_tables, location, summary_by_task
):
    stats_df = jobs.warehouse_restart(spark, busy_tables, location)
    assert count_rows_per_file(location) == [1000] * 8
    assert_same_rows(
        stats_df.dropna(),
        [(FACT_SALES, 8000, 1_600_000), (SALES_SUMMARY, 8, 1_600_000)],
    )
