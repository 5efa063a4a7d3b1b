"""Tests for access control and row-level security as enforced for a single principal."""

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_df,
    get_physical_plan,
    write_tables,
)
from tillhouse import model
from tillhouse.jobs import row_security
from tillhouse.model import FACT_SALES, SALES_SUMMARY, STAGED_SALES
from tillhouse.operators.reports import build_regional_report
from tillhouse.warehouse import build
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.extracts import ExtractStore
from tillhouse.warehouse.reader import AccessDenied, CircularView, Reader
from tillhouse.warehouse.statements import UnsupportedQuery

HOME_REGION_ROW_COUNT = sum(sale[2] == "Velmarca" for sale in made_up.SALES)


@pytest.fixture(scope="module")
def governed(spark):
    warehouse = Warehouse.open(spark)
    warehouse.stored_grants.replace(make_df(spark, made_up.GRANTS, model.GRANT_SCHEMA))
    warehouse.stored_policies.replace(
        make_df(spark, made_up.POLICIES, model.POLICY_SCHEMA)
    )
    build.build_from_sales(warehouse, make_df(spark, made_up.SALES, model.SALE_SCHEMA))
    return warehouse


@pytest.fixture(scope="module")
def analyst(governed):
    return governed.reader("analyst")


def make_reader(governed, principal, **overrides) -> Reader:
    defaults = {
        "tables": {FACT_SALES: governed.table(FACT_SALES)},
        "views": {},
        "grants": governed.grants(),
        "policies": governed.policies(),
    }
    return Reader(principal, **(defaults | overrides))


@pytest.mark.parametrize(
    ("principal", "name"),
    [
        pytest.param("dormant", FACT_SALES, id="no job role"),
        pytest.param("loader", FACT_SALES, id="a policy but no layer grant"),
        pytest.param("misgranted", FACT_SALES, id="roles on the wrong scopes"),
        pytest.param("Analyst", FACT_SALES, id="a name in another case"),
        pytest.param("analyst", STAGED_SALES, id="another layer"),
        pytest.param("analyst", "core.missing", id="a missing object"),
        pytest.param("engineer", SALES_SUMMARY, id="no grant on the view's layer"),
        pytest.param("quoted", SALES_SUMMARY, id="no grant beneath the view"),
    ],
)
def test_unauthorized_read_is_denied(governed, principal, name):
    with pytest.raises(AccessDenied):
        governed.reader(principal).table(name)


def test_principal_without_valid_policy_sees_no_rows(governed):
    assert governed.reader("intern").table(FACT_SALES).isEmpty()


def test_all_rows_are_visible_with_true_predicate_or_no_policies(governed):
    assert_same_rows(
        governed.reader("engineer").table(FACT_SALES), governed.table(FACT_SALES)
    )
    unfiltered = make_reader(
        governed,
        "intern",
        policies=governed.policies().filter(F.col("table_name") != FACT_SALES),
    )
    assert_same_rows(unfiltered.table(FACT_SALES), governed.table(FACT_SALES))


def test_staging_policy_can_reference_derived_total_column(governed):
    visible_df = governed.reader("engineer").table(STAGED_SALES)
    assert visible_df.columns == list(model.SALE_COLUMNS)
    assert visible_df.count() == governed.table(FACT_SALES).filter("total > 5").count()


def test_policy_predicate_is_pushed_down_to_scan(analyst):
    plan = get_physical_plan(build_regional_report(analyst.table(FACT_SALES)))
    assert (
        "EqualTo(region,Velmarca)" in plan
        and "struct<region:string,total:decimal(18,2)>" in plan
    )


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT count(*) FROM core.fact_sales;",
        "SELECT count(fact_sales.region) FROM `CORE` . /* 🌿 */ `Fact_Sales` -- staging.sales",
        "SELECT count('🌿🌿 {braces} staging.sales') FROM core.fact_sales f WHERE TRUE OR f.region = 'South'",
        "SELECT (SELECT count(*) FROM core.fact_sales)",
        "SELECT sum(num_sales) FROM serving.sales_summary",
        "WITH f AS (TABLE core.fact_sales) SELECT count(*) FROM f WHERE region IN (SELECT region FROM core.fact_sales)",
        "WITH fact_sales AS (SELECT * FROM core.fact_sales WHERE FALSE) SELECT count(*) FROM core.fact_sales",
        "FROM core.fact_sales |> AGGREGATE count(*)",
    ],
)
def test_row_filter_applies_to_every_table_reference(analyst, sql):
    assert as_tuples(analyst.sql(sql)) == [(HOME_REGION_ROW_COUNT,)]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 1 WHERE EXISTS (SELECT * FROM staging.sales)",
        "SELECT * FROM {prefix}core.fact_sales",
        "SELECT * FROM spark_catalog.{prefix}core.fact_sales",
        "SELECT * FROM parquet.`{location}/core/fact_sales/data`",
        "SELECT * FROM IDENTIFIER('{prefix}core' || '.fact_sales')",
        "SELECT * FROM VALUES ((SELECT count(*) FROM {prefix}core.fact_sales))",
        "SELECT * FROM explode((SELECT collect_list(region) FROM {prefix}core.fact_sales))",
        "SELECT sum(1) OVER w FROM range(1) WINDOW w AS (ORDER BY (SELECT max(region) FROM {prefix}core.fact_sales))",
        "SELECT * FROM unguarded",
        "SELECT * FROM (WITH unguarded AS (SELECT 1) TABLE unguarded), unguarded",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
        "SELECT TRANSFORM(region) USING 'cat' FROM core.fact_sales",
        "DROP VIEW {prefix}core.fact_sales",
        "SELECT 1; SELECT 2",
    ],
)
def test_query_cannot_bypass_access_control(governed, analyst, sql):
    governed.table(FACT_SALES).createOrReplaceTempView("unguarded")
    with pytest.raises((AccessDenied, UnsupportedQuery)):
        analyst.sql(sql.format(prefix=governed.prefix, location=governed.location))


def test_sealed_reader_does_not_evaluate_predicates_on_hidden_rows(governed):
    fails_on_hidden_date = "assert_true(sale_date <> DATE '1970-01-01') IS NULL"
    sealed_reader = governed.reader("analyst", sealed=True)
    count_df = sealed_reader.sql(
        f"SELECT count(*) FROM {FACT_SALES} WHERE {fails_on_hidden_date}"
    )
    assert as_tuples(count_df) == [(HOME_REGION_ROW_COUNT,)]
    assert "EqualTo(region,Velmarca)" in get_physical_plan(
        count_df
    ) and "struct<region:string>" in get_physical_plan(count_df)


def test_query_without_tables_requires_job_role(governed, analyst):
    assert as_tuples(analyst.sql("SELECT '${env:HOME}'")) == [("${env:HOME}",)]
    with pytest.raises(AccessDenied):
        governed.reader("dormant").sql("SELECT 1")


def test_circular_view_dependency_raises(governed):
    with pytest.raises(CircularView):
        make_reader(
            governed,
            "analyst",
            views={"core.a": "TABLE core.b", "core.b": "TABLE core.a"},
        ).table("core.a")


def test_catalog_determines_table_layer(spark, governed):
    catalog_df = make_df(
        spark, [(FACT_SALES, "staging", "table", None)], model.OBJECT_SCHEMA
    )
    with pytest.raises(AccessDenied):
        make_reader(governed, "analyst", catalog=catalog_df).table(FACT_SALES)


def test_new_extract_release_fully_replaces_previous_release(
    spark, governed, analyst, tmp_path
):
    extracts = ExtractStore(spark, str(tmp_path), model.FACT_SCHEMA)
    extracts.release([analyst, governed.reader("manager")], FACT_SALES)
    extracts.release(
        [analyst, governed.reader("intern"), governed.reader("dormant")], FACT_SALES
    )

    counts = {
        principal: spark.read.parquet(folder).count()
        for principal, folder in extracts.folders().items()
    }
    assert counts == {"analyst": HOME_REGION_ROW_COUNT, "intern": 0}
    assert extracts.refused() == ["dormant"]
    assert extracts.read().count() == HOME_REGION_ROW_COUNT
    assert len(extracts.retired_folders()) == 1


def test_published_extract_path_retains_no_rows_from_previous_release(
    spark, governed, analyst, tmp_path
):
    extracts = ExtractStore(spark, str(tmp_path), model.FACT_SCHEMA)
    extracts.release([analyst], FACT_SALES)
    extract_path = extracts.folders()["analyst"]

    other_policies_df = governed.policies().filter("policy_id <> 'one_region'")
    extracts.release(
        [make_reader(governed, "analyst", policies=other_policies_df)], FACT_SALES
    )
    assert (
        extracts.folders() == {"analyst": extract_path}
        and spark.read.parquet(extract_path).isEmpty()
    )

    extracts.release([analyst], FACT_SALES)
    extracts.release(
        [make_reader(governed, "analyst", grants=governed.grants().limit(0))],
        FACT_SALES,
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(extract_path)


# This query fails on any row outside the analyst's region.
FAILS_OUTSIDE_REGION_SQL = (
    f"SELECT sum(CAST(IF(region = 'Velmarca', '1', 'x') AS INT)) AS n FROM {FACT_SALES}"
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    queries = [
        (1, "analyst", FAILS_OUTSIDE_REGION_SQL),
        (1, "analyst", FAILS_OUTSIDE_REGION_SQL),
        (2, "engineer", FAILS_OUTSIDE_REGION_SQL),
        (3, "analyst", FAILS_OUTSIDE_REGION_SQL),
        (4, "analyst", f"SELECT * FROM {STAGED_SALES}"),
        (5, "dormant", "SELECT ("),
        (6, "manager", f"DROP TABLE {FACT_SALES}"),
        (7, None, "SELECT 1"),
        (8, "analyst", None),
        (9, "engineer", f"SELECT seller AS principal FROM {FACT_SALES}"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        made_up.TABLES | {"submitted_queries": queries},
    )


def test_adhoc_query_preserves_columns_that_collide_with_metadata_columns(
    spark, inputs
):
    sql = f"SELECT seller AS principal, product AS Outcome FROM {FACT_SALES} WHERE sale_id = 3"
    result_df = row_security.governed_adhoc_query(spark, inputs.dir, sql, ["analyst"])
    assert result_df.columns == ["_principal", "_outcome", "principal", "Outcome"]
    assert as_tuples(result_df) == [("analyst", "allowed", "Omar", "Primer")]


def test_query_failure_for_one_principal_does_not_affect_others(spark, inputs):
    result_df = row_security.governed_adhoc_query(
        spark, inputs.dir, FAILS_OUTSIDE_REGION_SQL, ["engineer", "analyst", "dormant"]
    )
    expected = [
        ("engineer", "error", None),
        ("analyst", "allowed", HOME_REGION_ROW_COUNT),
        ("dormant", "denied", None),
    ]
    assert_same_rows(result_df, expected)


def test_untrusted_sql_uses_sealed_reader(spark, inputs, monkeypatch):
    plans = []
    monkeypatch.setattr(
        row_security, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    row_security.governed_adhoc_query(
        spark, inputs.dir, f"TABLE {FACT_SALES}", ["analyst"]
    )
    assert "SPARK_PARTITION_ID" in plans[0]


def test_query_log_runs_each_distinct_query_once_per_principal(spark, inputs, tmp_path):
    results = {
        row[0]: row[2:]
        for row in as_tuples(
            row_security.governed_query_log(spark, inputs.dir, str(tmp_path))
        )
    }
    denied = ("denied", None, None)
    error = ("error", None, None)
    allowed = {
        1: ("allowed", 1, 1),
        3: ("allowed", 1, 1),
        9: ("allowed", len(made_up.SALES), 9),
    }
    assert results == allowed | {
        2: error,
        4: denied,
        5: denied,
        6: error,
        7: error,
        8: error,
    }
    assert as_tuples(spark.read.parquet(f"{tmp_path}/result-1")) == [
        (HOME_REGION_ROW_COUNT,)
    ]
