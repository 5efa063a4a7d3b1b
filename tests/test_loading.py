"""Tests for loads with schema inference, access-controlled loads, and reruns. All file contents are synthetic."""

from datetime import date

import pytest

from tests import awkward_tables as made_up
from tests.support import as_tuples, assert_same_rows, make_df, write_tables
from tillhouse import model
from tillhouse.jobs import warehouse as warehouse_jobs
from tillhouse.jobs import warehouse_sql
from tillhouse.model import FACT_SALES, STAGED_SALES
from tillhouse.operators import delivery
from tillhouse.warehouse import build
from tillhouse.warehouse.reader import AccessDenied
from tillhouse.warehouse.writer import Writer


def make_lines_df(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, text in enumerate(files)
        for line_no, line in enumerate(text.split(), 1)
    ]
    return make_df(spark, rows, model.LINE_SCHEMA)


def test_files_with_different_schemas_are_merged_into_one_table(spark, warehouse):
    files = [
        "day,area,n,a.b`c 2024-01-01,x,1,7",
        "n,area,day,Area,_load 2.5,,,y,z",
        "day,area,unused",
        "day,area 1,x",
    ]
    build.load_detected(warehouse, make_lines_df(spark, *files), "day", ["area"])
    staged_df = warehouse.table(STAGED_SALES)
    string_dtypes = dict.fromkeys(["area", "Area_", "column_load", "unused"], "string")
    assert dict(staged_df.dtypes) == {
        "day": "date",
        "n": "double",
        "a.b`c": "bigint",
        **string_dtypes,
    }
    expected = [(date(2024, 1, 1), "x", 1.0, None), (None, None, 2.5, "y")]
    assert_same_rows(staged_df.select("day", "area", "n", "Area_"), expected)
    assert as_tuples(
        warehouse.report("file_validation").read().filter("NOT accepted")
    ) == [(3, 1, False, 2)]
    assert as_tuples(warehouse.report("load").read()) == [
        (STAGED_SALES, 2, "day", "area", 2)
    ]

    with pytest.raises(build.LoadRejected):
        build.load_detected(
            warehouse,
            make_lines_df(spark, "day,day,area", "day,,area", "day 2024-01-01"),
            "day",
            ["area"],
        )
    assert warehouse.table(STAGED_SALES).count() == 2


@pytest.mark.parametrize(
    "held",
    [
        "staging:WRITER core:WRITER",
        "*:JOB_USER *:WRITER staging:READER core:READER",
        "*:JOB_USER core:WRITER",
    ],
)
def test_unauthorized_write_leaves_warehouse_unchanged(spark, warehouse, held):
    grants = [("kim", *grant.split(":")) for grant in held.split()]
    warehouse.stored_grants.replace(make_df(spark, grants, model.GRANT_SCHEMA))
    build.stage_sales(warehouse, make_df(spark, made_up.SALES[:1], model.SALE_SCHEMA))
    with pytest.raises(AccessDenied):
        Writer(warehouse, "kim").load_delivery(
            make_df(spark, made_up.LINES, model.LINE_SCHEMA)
        )
    with pytest.raises(AccessDenied):
        Writer(warehouse, "kim").build_fact()
    assert [
        warehouse.stored(name).version_number() for name in (STAGED_SALES, FACT_SALES)
    ] == [1, 0]
    assert not warehouse.report("file_validation").exists()


def test_principal_can_rebuild_fact_from_data_loaded_by_another(spark, tmp_path):
    grants = [*made_up.GRANTS, ("manager", "staging", "READER")]
    inputs = write_tables(tmp_path, made_up.TABLES | {"layer_grants": grants})
    attempts = as_tuples(warehouse_jobs.governed_load(spark, inputs.dir))
    assert_same_rows(attempts, inputs.sql(warehouse_sql.GOVERNED_LOAD))
    assert attempts[-1][:4] == ("manager", FACT_SALES, "allowed", 7)


def test_compaction_is_idempotent(spark, tmp_path, location):
    inputs = write_tables(tmp_path, made_up.TABLES)
    for _ in range(2):
        stats_df = warehouse_jobs.partition_compaction(spark, inputs.dir, location)
        assert_same_rows(
            stats_df.drop("files_before", "files_after"),
            inputs.rows(warehouse_sql.COMPACTED_DAYS),
        )


def test_valid_and_invalid_records_are_parsed_once(spark, sample_tables):
    lines_df = spark.read.parquet(f"{sample_tables.dir}/csv_lines.parquet")
    assert [
        df.inputFiles()
        for df in delivery.split_by_validity(delivery.validate_records(lines_df))
    ] == [[], []]
