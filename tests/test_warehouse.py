"""Tests for building, reloading, reopening and maintaining a warehouse."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.support import as_tuples, assert_same_rows, at, make_df, get_physical_plan
from tillhouse import model
from tillhouse.model import FACT_COLUMNS, FACT_SALES, SALES_SUMMARY, STAGED_SALES
from tillhouse.operators import corrections, reports
from tillhouse.operators.fact import price_sales
from tillhouse.sources.folders import Journal
from tillhouse.warehouse import access, build, upkeep
from tillhouse.warehouse.catalog import Warehouse, generate_unique_prefix
from tillhouse.warehouse.project import MissingInput, run_project
from tillhouse.warehouse.summaries import MaterializedSummary


@pytest.fixture
def sales(spark):
    return make_df(spark, made_up.SALES, model.SALE_SCHEMA)


@pytest.fixture
def lines(spark):
    return make_df(spark, made_up.LINES, model.LINE_SCHEMA)


@pytest.fixture
def accounts(spark):
    return make_df(spark, made_up.ACCOUNTS, model.ACCOUNT_SCHEMA)


@pytest.fixture
def built(warehouse, sales):
    build.build_from_sales(warehouse, sales)
    return warehouse


def refuse_to_publish(*_):
    raise OSError("storage is gone")


def test_layers_are_queryable_by_name_with_partition_pruning(spark, tmp_path, sales):
    warehouse = Warehouse.open(spark, str(tmp_path / "my warehouse"), "named_")
    build.build_from_sales(warehouse, sales)
    assert spark.table("named_staging.sales").dtypes == sales.dtypes
    assert_same_rows(
        spark.table("named_serving.sales_summary"),
        reports.sales_summary(price_sales(sales)),
    )
    properties = dict(spark.sql("SHOW TBLPROPERTIES named_core.fact_sales").collect())
    assert (properties["partition_by"], properties["cluster_by"]) == (
        "sale_date",
        "region",
    )

    plan = get_physical_plan(
        reports.build_period_report(
            warehouse.table(FACT_SALES), "South", date(2024, 3, 1), date(2024, 3, 31)
        )
    )
    assert "EqualTo(region,South)" in plan
    assert "sale_date=2024-03-02" in plan and "sale_date=2024-04-01" not in plan


def test_rejects_prefix_used_by_another_warehouse(spark, built, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse.open(spark, str(tmp_path), built.prefix).table(FACT_SALES)


def test_view_reflects_reloads_without_redefinition(spark, built, sales):
    for region in ("South", "East", "Even"):
        build.build_from_sales(built, sales.filter(F.col("region") == region))
        assert as_tuples(built.table(SALES_SUMMARY).select("region").distinct()) == [
            (region,)
        ]
    assert (
        spark.sql(f"SHOW TABLES IN {built.prefix}core")
        .filter("NOT isTemporary")
        .count()
        == 3
    )


def test_build_fact_stores_explicit_processing_time(built):
    build.build_fact(built, at=at("07-01 12:00"))
    assert as_tuples(built.table(FACT_SALES).select("_processed_at").distinct()) == [
        (at("07-01 12:00"),)
    ]


def test_strict_load_reports_error_location_and_preserves_table(built, lines):
    with pytest.raises(build.LoadRejected, match="first file 5 at line 3"):
        build.load_delivery(built, lines.filter("file_id IN (1, 5)"), strict=True)
    assert_same_rows(built.table(STAGED_SALES), made_up.SALES)
    build.load_delivery(built, lines.filter("file_id IN (2, 3)"), strict=True)
    assert built.table(STAGED_SALES).count() == 2


def test_build_resumes_from_storage_after_failed_fact_write(
    spark, warehouse, sales, monkeypatch
):
    build.stage_sales(warehouse, sales)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "publish", refuse_to_publish)
        build.finish_build(warehouse)

    reopened = Warehouse.open(spark, warehouse.location, generate_unique_prefix())
    assert reopened.table_names() == [STAGED_SALES]
    for _ in range(2):
        build.finish_build(reopened)
    assert [
        reopened.stored(name).published().number for name in (STAGED_SALES, FACT_SALES)
    ] == [1, 1]
    assert_same_rows(
        reopened.table(FACT_SALES).select(*FACT_COLUMNS), price_sales(sales)
    )


def test_reopen_restores_nested_views_in_dependency_order(spark, built):
    built.replace_view(
        "core.biggest", f"SELECT max(num_sales) AS n FROM {SALES_SUMMARY}"
    )
    assert as_tuples(
        Warehouse.open(spark, built.location, generate_unique_prefix()).sql(
            "TABLE core.biggest"
        )
    ) == [(4,)]


def test_reopen_succeeds_when_view_references_dropped_column(spark, built):
    built.stored(FACT_SALES).replace(built.table(FACT_SALES).drop("total"))
    reopened = Warehouse.open(spark, built.location, generate_unique_prefix())
    build.build_fact(reopened)
    assert not reopened.table(SALES_SUMMARY).isEmpty()


def test_failed_merge_preserves_existing_grants(
    spark, warehouse, accounts, monkeypatch
):
    warehouse.stored_grants.replace(make_df(spark, made_up.GRANTS, model.GRANT_SCHEMA))
    monkeypatch.setattr(warehouse.stored_grants._journal, "publish", refuse_to_publish)
    with pytest.raises(OSError):
        access.set_up_access(warehouse, accounts)
    assert_same_rows(warehouse.grants(), made_up.GRANTS)


def test_rerunning_individual_stages_is_idempotent(warehouse, lines, accounts):
    def snapshot_state():
        tables = (
            warehouse.grants(),
            warehouse.policies(),
            warehouse.report("access_probes").read(),
        )
        return [as_tuples(df) for df in tables]

    run_project(warehouse, lines, accounts)
    initial_state = snapshot_state()
    for stage in ("secure", "load", "grant", "build", "verify"):
        run_project(warehouse, lines, accounts, [stage])
    for before, after in zip(initial_state, snapshot_state()):
        assert_same_rows(after, before)
    assert warehouse.report("access_probes").read().filter("NOT matches").isEmpty()
    assert warehouse.report("grant_changes").read().filter("status = 'added'").isEmpty()


def test_run_project_stops_at_failed_stage(warehouse, lines, accounts):
    with pytest.raises(MissingInput):
        run_project(warehouse, lines, None)
    with pytest.raises(build.LoadRejected):
        run_project(warehouse, lines, accounts, strict=True)
    assert not warehouse.table_names() and not warehouse.stored_grants.exists()


def test_merge_corrections_rewrites_only_affected_partitions_and_is_idempotent(
    spark, built
):
    upsert_row = (
        1,
        at("07-01 00:00"),
        "upsert",
        3,
        made_up.JUN,
        "West",
        "Paint",
        "Primer",
        1,
        1.0,
        0,
        "Omar",
    )
    corrections_df = make_df(spark, [upsert_row], model.CORRECTION_SCHEMA)
    assert upkeep.merge_corrections(built, corrections_df) == {
        "2024-01-31",
        "2024-06-30",
    }
    assert as_tuples(
        built.table(FACT_SALES).filter("sale_id = 3").select("sale_date", "region")
    ) == [upsert_row[4:6]]
    assert upkeep.merge_corrections(built, corrections_df) == set()
    build.build_fact(built)
    assert len(upkeep.merge_corrections(built, corrections_df)) == 2


def test_incremental_summary_refresh_matches_full_recomputation(spark, built, sales):
    corrections_df = make_df(spark, made_up.CORRECTIONS, model.CORRECTION_SCHEMA)
    summary = MaterializedSummary(built, "summary")
    latest = corrections.LatestCorrections(corrections_df)
    summary.replace(reports.build_summary_state(price_sales(sales)))
    deltas_df = corrections.compute_summary_deltas(
        price_sales(latest.added()), price_sales(latest.removed(sales))
    )
    summary.refresh(deltas_df)
    upkeep.merge_corrections(built, corrections_df)
    assert_same_rows(
        reports.with_avg_ticket(summary.read()), built.table(SALES_SUMMARY)
    )


def test_grants_and_row_policy_control_principal_access(built):
    count_sql = f"SELECT count(*) FROM {FACT_SALES}"
    assert built.reader("kim").probe(count_sql)[0] == "denied"
    assert access.grant(built, "kim", "*", "JOB_USER") == "added"
    assert [access.grant(built, "kim", "core", "READER") for _ in range(2)] == [
        "added",
        "present",
    ]
    for predicate in ("TRUE", "region = 'Even'"):
        access.create_policy(built, FACT_SALES, "kims_rows", ["kim"], predicate)

    reader = built.reader("kim")
    assert as_tuples(reader.sql(count_sql)) == [(2,)]
    assert [
        reader.probe(sql)[0] for sql in (count_sql, f"{count_sql} WHERE territory = 1")
    ] == ["allowed", "error"]


def test_invalid_grants_and_policies_are_not_registered(built):
    with pytest.raises(access.InvalidRule):
        access.grant(built, "kim", "*", "READER")
    for table, predicate in ((SALES_SUMMARY, "TRUE"), (FACT_SALES, "rand() < 0.5")):
        with pytest.raises(access.InvalidRule):
            access.create_policy(built, table, "refused", ["kim"], predicate)
    assert not built.stored_grants.exists() and not built.stored_policies.exists()


def test_warehouse_lists_objects_with_dependencies(built):
    tables = [(STAGED_SALES, "staging", "table", ()), (FACT_SALES, "core", "table", ())]
    assert_same_rows(
        built.objects(), [*tables, (SALES_SUMMARY, "serving", "view", (FACT_SALES,))]
    )


def test_analyst_without_region_sees_no_rows_even_as_only_account(built, accounts):
    run_project(
        built, None, accounts.filter("principal = 'homeless'"), ["grant", "secure"]
    )
    assert built.reader("homeless").table(FACT_SALES).isEmpty()
