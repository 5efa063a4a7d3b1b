"""Tests for predicate validation, large predicate sets, predicate runtime errors, and policy storage."""

import random

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.support import (
    as_tuples,
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    write_tables,
)
from tillhouse import model
from tillhouse.functions.sql_text import quote, quote_column
from tillhouse.jobs import access as access_jobs
from tillhouse.jobs import row_security as row_security_jobs
from tillhouse.jobs import streams
from tillhouse.model import FACT_SALES
from tillhouse.operators import policies, row_security
from tillhouse.operators.fact import price_sales
from tillhouse.operators.predicates import filter_valid_predicates
from tillhouse.operators.visibility import filter_visible_rows
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse import access

VALID_PREDICATES = [
    "TRUE",
    "false",
    "REGION = 'Cal d''Orvei'",
    "product = 'rand() or now() or (SELECT 1)'",
    "total >= 1000 -- large sales",
    "NOT (sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') OR seller IS NULL",
    "sale_date > DATE '2024-02-28'",
    "upper(category) LIKE '%TOOL%' AND quantity IN (1, 2)",
    "product = 'Today only' AND sale_date > DATE '2024-01-01'",
    "quantity = '2' AND sale_date > '2024-02-29'",
    "total / discount_pct > 1",
]
# Synthetic examples of malformed and malicious predicates.
INVALID_PREDICATES = [
    *made_up.INVALID_PREDICATES,
    " ",
    "*",
    "NULL",
    "'true'",
    "TRUE, TRUE",
    "TRUE AS allowed",
    "TRUE allowed",
    "TRUE; DROP TABLE core.fact_sales",
    "TRUE /* unclosed",
    "EXISTS (SELECT 1)",
    "(SELECT TRUE)",
    "bool_and(quantity > 0)",
    "row_number() OVER (ORDER BY total) = 1",
    "explode(array(TRUE, FALSE))",
    "uuid() > seller",
    "sale_date < current_date",
    "sale_date < now()",
    "seller = current_user()",
    "seller = user",
    "sale_date > DATE '2024-02-30'",
    "_processed_at IS NULL",
    "id = 0",
    "region = :name",
    "sale_date < DATE 'today'",
    "sale_date < TIMESTAMP 'now'",
    "sale_date < 'Yesterday'",
    "IF(quantity > 0, sale_date < try_cast('tomorrow' AS DATE), FALSE)",
    "quantity = 'two'",
    "sale_date > '2024-02-30'",
    "raise_error(seller) IS NULL",
    "assert_true(quantity > 0) IS NULL",
]


def test_predicate_must_be_a_single_deterministic_row_level_boolean_expression(spark):
    assert sorted(
        filter_valid_predicates(spark, INVALID_PREDICATES + VALID_PREDICATES)
    ) == sorted(VALID_PREDICATES)
    assert [
        predicate
        for predicate in INVALID_PREDICATES
        if filter_valid_predicates(spark, [predicate])
    ] == []


def test_quoted_strings_round_trip_and_form_valid_predicates(spark):
    rng = random.Random(11)
    fragments = [
        "'",
        '"',
        "\\",
        "${env:HOME}",
        "$",
        "{",
        "%",
        "_",
        "u0041",
        "n",
        "--",
        "/*",
        "`",
        "\n",
        " user ",
        "🌿",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(400)]
    literals = [quote(text) for text in texts]
    assert list(spark.sql(f"SELECT array({', '.join(literals)})").first()[0]) == texts

    quoted_df = make_df(spark, [(text,) for text in texts], "text string").select(
        quote_column(F.col("text"))
    )
    assert [literal for (literal,) in as_tuples(quoted_df)] == literals
    predicates = sorted({f"region = {literal}" for literal in literals})
    assert sorted(filter_valid_predicates(spark, predicates)) == predicates


def test_hundreds_of_predicates_apply_consistently_to_reads_reports_and_streams(
    spark, tmp_path
):
    predicates = [
        f"sale_id = {n}" if n % 4 == 1 else f"sale_id BETWEEN {n} AND {n}"
        for n in range(1, 1041, 2)
    ]
    policy_rows = [
        (FACT_SALES, predicate, ["dashboard"], predicate) for predicate in predicates
    ]
    inputs = write_tables(tmp_path, made_up.TABLES | {"row_policies": policy_rows})
    fact_df = price_sales(read_input(spark, inputs.dir, "staged_sales"))
    expected_df = fact_df.filter("sale_id % 2 = 1")

    visible_df = filter_visible_rows(
        fact_df, read_input(spark, inputs.dir, "row_policies"), "dashboard"
    )
    assert_same_rows(visible_df, expected_df)
    assert "Scan parquet" in get_physical_plan(
        visible_df
    ) and "INSET" in get_physical_plan(visible_df)
    comparison_df = row_security_jobs.rls_compare(spark, inputs.dir)
    assert_same_rows(
        comparison_df.select("region", "num_sales"),
        expected_df.groupBy("region").count(),
    )
    streamed_df = streams.stream_governed_daily_totals(spark, inputs.dir)
    assert_same_rows(
        streamed_df.drop("total_sold"),
        expected_df.groupBy("sale_date", "region").count(),
    )


# Maps each predicate that errors on some rows to a safe predicate that matches the same rows.
FAILING_PREDICATES = {
    "region = 1": "sale_id = -1",
    "region = 1 OR region = 2 OR CAST(region AS BIGINT) IS NULL": "region IS NULL AND TRUE",
    "total / discount_pct > 1": "try_divide(total, discount_pct) > 1",
    "seller RLIKE '('": "sale_id = -2",
    "sale_date > '2024-02-30'": "sale_id = -3",
}


@pytest.fixture(scope="module")
def failing_and_harmless(tmp_path_factory):
    def write_inputs(predicates):
        extra_policies = [
            (FACT_SALES, f"extra_{n}", ["analyst", "intern"], predicate)
            for n, predicate in enumerate(predicates)
        ]
        tables = made_up.TABLES | {"row_policies": made_up.POLICIES + extra_policies}
        return write_tables(tmp_path_factory.mktemp("inputs"), tables)

    return (
        write_inputs(FAILING_PREDICATES).dir,
        write_inputs(FAILING_PREDICATES.values()).dir,
    )


@pytest.mark.parametrize(
    "job",
    [
        row_security_jobs.rls_region_read,
        row_security_jobs.rls_compare,
        row_security_jobs.row_security_rollout,
        row_security_jobs.governed_request_replay,
        row_security_jobs.policy_change_impact,
        row_security_jobs.policy_overlap,
        row_security_jobs.row_exposure,
        access_jobs.access_validation,
    ],
)
def test_predicate_error_counts_as_no_match_without_failing_the_job(
    spark, failing_and_harmless, job
):
    actual_df, expected_df = (
        job(spark, input_dir) for input_dir in failing_and_harmless
    )
    columns = (
        ["rows_both"] if job is row_security_jobs.policy_overlap else actual_df.columns
    )
    assert_same_rows(actual_df.select(columns), expected_df.select(columns))


def test_single_and_multi_principal_reads_agree_on_a_custom_schema(spark):
    stock_df = make_df(
        spark, [("north", 1), ("north", 2), ("south", 3)], "depot string, units bigint"
    )
    policies_df = make_df(
        spark,
        [("core.stock", "north", ["analyst"], "depot = 'north'")],
        model.POLICY_SCHEMA,
    )
    principals_df = make_df(
        spark, [("analyst",), ("intern",), ("dormant",)], "principal string"
    )
    grants_df = make_df(spark, made_up.GRANTS, model.GRANT_SCHEMA)
    counts_df = row_security.count_rows_per_principal(
        principals_df,
        stock_df,
        "core.stock",
        {"core.stock": ()},
        grants_df,
        policies_df,
    )
    assert_same_rows(
        counts_df.select("principal", "row_count"),
        [("analyst", 2), ("intern", 0), ("dormant", None)],
    )
    assert filter_visible_rows(stock_df, policies_df, "analyst").count() == 2


def test_policy_is_stored_as_one_row_regardless_of_grantee_count(spark, warehouse):
    principals_df = spark.range(60_000).select(
        F.concat(F.lit("e"), "id").alias("principal")
    )
    engineers_df = principals_df.withColumns(
        {"profile": F.lit("engineer"), "home_region": F.lit(None).cast("string")}
    )
    access.roll_out_row_security(warehouse, engineers_df)
    assert as_tuples(warehouse.policies().select("policy_id", F.size("grantees"))) == [
        ("all_rows", 60_000)
    ]
    assert as_tuples(warehouse.report("fact_policies").read().drop("applies_to")) == [
        ("all_rows", "TRUE")
    ]
    history_df = policies.policy_history(
        warehouse.policies(), make_df(spark, [], model.POLICY_CHANGE_SCHEMA)
    )
    assert as_tuples(history_df.select("policy_id", "version_no")) == [("all_rows", 1)]

    replacement = (FACT_SALES, "all_rows", ("7",), "TRUE")
    result_df = policies.upsert_policies(
        warehouse.policies(), make_df(spark, [replacement], model.POLICY_SCHEMA)
    )
    assert as_tuples(result_df) == [(*replacement, "replaced")]


def test_stale_change_is_ignored_after_intervening_upserts(spark, warehouse):
    def make_change_df(change_id, timestamp, predicate):
        return make_df(
            spark,
            [(change_id, at(timestamp), FACT_SALES, "narrow", ["kim"], predicate)],
            model.POLICY_CHANGE_SCHEMA,
        )

    def get_policy_state(df):
        return as_tuples(
            df.filter("policy_id = 'narrow'").select("filter_predicate", "change_id")
        )

    catalog_df = make_df(spark, made_up.CATALOG, model.OBJECT_SCHEMA)
    stale_change_df = make_change_df(2, "07-01 00:00", "TRUE")
    access.apply_policy_changes(
        warehouse, make_change_df(1, "07-02 00:00", "region = 'X'"), catalog_df
    )
    access.upsert_policies(
        warehouse,
        make_df(spark, [(FACT_SALES, "other", [], "FALSE")], model.POLICY_SCHEMA),
    )
    assert get_policy_state(
        policies.latest_policies(warehouse.policies(), stale_change_df)
    ) == [("region = 'X'", 1)]

    access.upsert_policies(
        warehouse,
        make_df(spark, [(FACT_SALES, "narrow", [], "FALSE")], model.POLICY_SCHEMA),
    )
    access.apply_policy_changes(warehouse, stale_change_df, catalog_df)
    assert get_policy_state(warehouse.policies()) == [("FALSE", 1)]
