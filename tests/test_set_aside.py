"""Tests for job side outputs: rejected records, quarantine tables and reports."""

import pytest
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.support import as_tuples, assert_same_rows, make_df, write_tables
from tillhouse import model
from tillhouse.jobs import access, estimates, policies, row_security, streams
from tillhouse.jobs import warehouse as warehouse_jobs
from tillhouse.operators.fact import price_sales
from tillhouse.warehouse.access import probe_access
from tillhouse.warehouse.catalog import Warehouse


@pytest.fixture
def after(spark, tmp_path, location):
    """Provide a function that runs a job on the test tables and returns the resulting warehouse."""

    def run_job(job):
        job(spark, write_tables(tmp_path, made_up.TABLES).dir, location)
        return Warehouse.open(spark, location)

    return run_job


@pytest.mark.parametrize(
    "job", [warehouse_jobs.fact_merge_corrections, streams.stream_corrections_merge]
)
def test_reports_invalid_corrections(after, job):
    report_df = (
        after(job)
        .report("unusable_corrections")
        .read()
        .select("change_id", "change_type", "reason")
    )
    assert_same_rows(
        report_df,
        [
            (6, "Delete", "change_type"),
            (7, None, "change_type"),
            (8, "delete", "sale_id"),
        ],
    )


@pytest.mark.parametrize("job", [access.grant_merge, streams.stream_grant_merge])
def test_reports_invalid_grant_requests(after, job):
    expected = [
        (3, "", "core", "READER"),
        (4, None, "core", "READER"),
        (5, "intern", "*", "READER"),
        (6, "intern", "archive", "READER"),
        (7, "intern", "core", None),
    ]
    assert_same_rows(
        after(job).report("invalid_grant_requests").read().drop("requested_at"),
        expected,
    )


@pytest.mark.parametrize("job", [policies.policy_upsert, streams.stream_policy_upsert])
def test_reports_rejected_policy_changes(after, job):
    ids_by_verdict = {
        "bad_table": [5, 6],
        "incomplete": [7, 8, 9],
        "bad_predicate": range(10, 18),
    }
    report_df = (
        after(job)
        .report("rejected_policy_changes")
        .read()
        .select("change_id", "verdict")
    )
    assert_same_rows(
        report_df,
        [
            (change_id, verdict)
            for verdict, ids in ids_by_verdict.items()
            for change_id in ids
        ],
    )


def test_backfill_quarantines_invalid_lines(after):
    lines_by_reason = {
        "period": {1: [2, 4, 7], 2: [2, 3], 5: [11]},
        "header": {4: [2], 6: [2, 3, 4], 7: [2], 8: [2], 9: [2], 10: [2], 11: [2]},
        "shape": {5: [15, 16, 17, 18, 19]},
        "sale_id": {5: [3, 10]},
        "sale_date": {5: [4, 5, 6]},
        "quantity": {5: [7, 8, 9]},
        "unit_price": {5: [12, 13]},
        "discount_pct": {5: [14]},
    }
    raw_lines = {(file_id, line_no): text for file_id, line_no, text in made_up.LINES}
    expected = [
        (file_id, line_no, raw_lines[file_id, line_no], reason)
        for reason, lines_by_file in lines_by_reason.items()
        for file_id, line_numbers in lines_by_file.items()
        for line_no in line_numbers
    ]
    assert_same_rows(
        after(warehouse_jobs.period_backfill).report("backfill_quarantine").read(),
        expected,
    )


def test_reports_category_model_accuracy(spark, tmp_path, location):
    training = [("Tools", "Red drill"), ("Paint", "Blue primer")]
    holdout = [
        ("Tools", "Red drill"),
        ("Tools", "Red drill"),
        ("Tools", "Big drill"),
        ("Tools", "Green primer"),
    ]
    items_by_day = {made_up.MAR: training, made_up.JUN: holdout}
    sales = [
        (1, day, "South", *item, 1, 1.0, 0, "Omar")
        for day, items in items_by_day.items()
        for item in items
    ]
    estimates.category_prediction(
        spark, write_tables(tmp_path, {"staged_sales": sales}).dir, location
    )
    assert as_tuples(
        Warehouse.open(spark, location).report("category_accuracy").read()
    ) == [(4, 0.75, 0.5)]


def test_rollout_reports_fact_table_policies(after):
    expected = {
        "all_rows": "engineer, loader",
        "region_Velmarca": "analyst",
        "region_": "blank",
        f"region_{made_up.TRICKY_REGION}": "quoted",
        "one_region": "analyst, analyst",
        "large_or_decor": "manager, dashboard",
        "tools": "manager, dormant, loader",
        "broken": "intern, analyst",
        "nobody": None,
        "no_one": "",
        "nulls": "",
    }
    report_rows = as_tuples(
        after(row_security.row_security_rollout).report("fact_policies").read()
    )
    assert_same_rows(
        [(policy_id, grantees) for policy_id, _, grantees in report_rows],
        expected.items(),
    )
    assert ("region_Velmarca", "region = 'Velmarca'", "analyst") in report_rows


def test_offboarding_preserves_policies_and_remaining_grantee_order(
    spark, after, tmp_path, location
):
    warehouse = after(access.account_offboarding)
    remaining = {"all_rows": ["engineer"], "large_or_decor": [], "tools": ["loader"]}
    expected = [
        (table, name, remaining.get(name, grantees), predicate)
        for table, name, grantees, predicate in made_up.POLICIES
    ]
    assert_same_rows(warehouse.policies(), expected)
    active_accounts = {account[0] for account in made_up.ACCOUNTS}
    assert_same_rows(
        warehouse.grants(),
        [grant for grant in made_up.GRANTS if grant[0] in active_accounts],
    )
    assert (
        access.account_offboarding(spark, str(tmp_path), location)
        .filter("status = 'revoked'")
        .isEmpty()
    )


def test_access_probe_reports_error_for_unreadable_table_and_continues(spark):
    schemas = {
        "ACCOUNTS": model.ACCOUNT_SCHEMA,
        "GRANTS": model.GRANT_SCHEMA,
        "POLICIES": model.POLICY_SCHEMA,
    }
    accounts_df, *rule_dfs = (
        make_df(spark, getattr(made_up, name), schema)
        for name, schema in schemas.items()
    )
    sales_df = make_df(spark, made_up.SALES, model.SALE_SCHEMA)
    failing_df = sales_df.filter(F.assert_true(F.col("sale_id") < 0).isNull())
    tables = {made_up.STAGED: failing_df, made_up.FACT: price_sales(sales_df)}
    probes_df = probe_access(
        accounts_df.filter("display_name IS NOT NULL"),
        (made_up.STAGED, made_up.SUMMARY),
        tables,
        *rule_dfs,
    )
    expected = [
        ("engineer", made_up.STAGED, "error", False, None),
        ("engineer", made_up.SUMMARY, "denied", True, None),
        ("analyst", made_up.STAGED, "denied", True, None),
        ("analyst", made_up.SUMMARY, "allowed", True, 3),
    ]
    assert_same_rows(probes_df.drop("expected"), expected)
