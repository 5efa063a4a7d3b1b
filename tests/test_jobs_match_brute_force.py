"""Jobs that evaluate predicates match a brute-force evaluation over every principal and row."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from tests.brute_force import GovernanceOracle
from tests.support import assert_same_rows
from tillhouse.jobs import access, policies, row_security, streams, warehouse_sql
from tillhouse.jobs import warehouse as warehouse_jobs
from tillhouse.model import FACT_SALES, SALES_SUMMARY, STAGED_SALES, SUMMARY_KEY

MANAGED_ACCOUNTS_SQL = "SELECT principal, profile, home_region FROM service_accounts WHERE profile IN ('analyst', 'engineer')"


@pytest.fixture(scope="session")
def truth(tables):
    return GovernanceOracle(tables)


def get_visible_rows(oracle, principal, *layers):
    return (
        oracle.visible(principal)
        if oracle.may_read(principal, "core", *layers)
        else set()
    )


@pytest.mark.parametrize(
    ("job", "principal"),
    [
        (row_security.rls_region_read, "analyst"),
        (row_security.rls_admin_read, "engineer"),
    ],
)
def test_regional_report_for_single_principal(spark, tables, truth, job, principal):
    assert_same_rows(
        job(spark, tables.dir),
        truth.totals(get_visible_rows(truth, principal), "region"),
    )


def test_default_deny(spark, tables, truth):
    expected = [
        (
            (principal, "allowed", len(truth.visible(principal)))
            if truth.may_read(principal, "core")
            else (principal, "denied", None)
        )
        for principal in ("intern", "dormant")
    ]
    assert_same_rows(row_security.rls_default_deny(spark, tables.dir), expected)


def test_serving_view_filters_before_grouping(spark, tables, truth):
    expected = [
        (principal, *row)
        for principal in ("analyst", "manager")
        for row in truth.report(
            get_visible_rows(truth, principal, "serving"), *SUMMARY_KEY
        )
    ]
    assert_same_rows(row_security.rls_serving_view(spark, tables.dir), expected)


def test_reload_preserves_view_grants_and_policies(spark, tables):
    reloaded_oracle = GovernanceOracle(tables, warehouse_sql.LOADED_FACT_ROWS)
    expected = reloaded_oracle.report(
        get_visible_rows(reloaded_oracle, "analyst", "serving"), *SUMMARY_KEY
    )
    assert_same_rows(warehouse_jobs.warehouse_reload(spark, tables.dir), expected)


def test_governed_adhoc_query(spark, tables, truth):
    expected = []
    for principal in ("analyst", "manager", "dashboard", "engineer", "dormant"):
        if truth.may_read(principal, "core", "serving"):
            expected += [
                (principal, "allowed", *row)
                for row in truth.totals(truth.visible(principal), "region", "category")
            ]
        else:
            expected.append((principal, "denied", None, None, None, None))
    result_df = row_security.governed_adhoc_query(spark, tables.dir)
    assert_same_rows(result_df.drop("num_sellers", "num_returns"), expected)


def test_governed_extract(spark, tables, truth):
    expected = [
        (principal, *truth.fact[row_index].values())
        for principal in ("analyst", "manager", "intern", "dormant")
        for row_index in get_visible_rows(truth, principal)
    ]
    assert_same_rows(row_security.governed_extract(spark, tables.dir), expected)


def test_governed_stream(spark, tables, truth):
    expected = truth.totals(get_visible_rows(truth, "dashboard"), "sale_date", "region")
    assert_same_rows(streams.stream_governed_daily_totals(spark, tables.dir), expected)


def test_rls_comparison_across_all_readers(spark, tables, truth):
    expected = [
        (principal, *row)
        for principal in truth.readers()
        for row in truth.totals(truth.visible(principal), "region")
    ]
    assert_same_rows(row_security.rls_compare(spark, tables.dir), expected)


def test_row_security_rollout(spark, tables, truth):
    accounts = tables.rows(MANAGED_ACCOUNTS_SQL)
    grantees_by_policy = defaultdict(list)
    for principal, profile, home_region in accounts:
        if profile == "engineer":
            grantees_by_policy["all_rows", "TRUE"].append(principal)
        elif home_region is not None:
            grantees_by_policy[
                f"region_{home_region}",
                "region = '{}'".format(home_region.replace("'", "''")),
            ].append(principal)
    updated_policies = truth.policies | {
        (FACT_SALES, policy_id): (grantees, predicate)
        for (policy_id, predicate), grantees in grantees_by_policy.items()
    }
    expected = [
        (principal, *row)
        for principal, _, _ in accounts
        if truth.may_read(principal)
        for row in truth.totals(
            truth.visible(principal, policies=updated_policies), "region"
        )
    ]
    assert_same_rows(row_security.row_security_rollout(spark, tables.dir), expected)


def test_access_validation(spark, tables, truth):
    expected = []
    for principal, profile, _ in tables.rows(MANAGED_ACCOUNTS_SQL):
        staged_count = (
            len(truth.visible(principal, STAGED_SALES))
            if truth.may_read(principal, "staging")
            else None
        )
        summary_rows = truth.report(truth.visible(principal), *SUMMARY_KEY)
        summary_count = (
            len(summary_rows) if truth.may_read(principal, "core", "serving") else None
        )
        for target, count, allowed_profile in (
            (STAGED_SALES, staged_count, "engineer"),
            (SALES_SUMMARY, summary_count, "analyst"),
        ):
            intended = "allowed" if profile == allowed_profile else "denied"
            outcome = "denied" if count is None else "allowed"
            expected.append(
                (principal, target, intended, outcome, intended == outcome, count)
            )
    assert_same_rows(access.access_validation(spark, tables.dir), expected)


def test_governed_request_replay(spark, tables, truth):
    get_daily_totals = cache(
        lambda principal: truth.totals(truth.visible(principal), "sale_date")
    )
    expected = []
    for request_id, requested_at, principal, target, _ in tables.rows(
        "SELECT DISTINCT * FROM read_requests"
    ):
        if target == FACT_SALES and truth.may_read(principal, "core"):
            totals = [
                (count, amount or 0)
                for day, count, amount in get_daily_totals(principal)
                if day and day <= requested_at.date()
            ]
            expected.append(
                (
                    request_id,
                    principal,
                    "allowed",
                    sum(row[0] for row in totals),
                    sum(row[1] for row in totals),
                )
            )
        elif target == FACT_SALES and principal is not None:
            expected.append((request_id, principal, "denied", None, None))
    assert_same_rows(row_security.governed_request_replay(spark, tables.dir), expected)


def test_policy_change_impact(spark, tables, truth):
    updated_policies = {
        key: versions[-1][:2] for key, versions in truth.versions().items()
    }
    expected = []
    for principal in truth.readers():
        before = truth.visible(principal)
        after = truth.visible(principal, policies=updated_policies)
        if before != after:
            expected.append(
                (
                    principal,
                    len(before),
                    len(after),
                    len(after - before),
                    len(before - after),
                )
            )
    assert_same_rows(row_security.policy_change_impact(spark, tables.dir), expected)


def test_policy_overlap(spark, tables, truth):
    predicates = sorted(
        {
            predicate
            for (table, _), (_, predicate) in truth.policies.items()
            if table == FACT_SALES
        }
    )
    expected = []
    for predicate_a, predicate_b in combinations(predicates, 2):
        a = truth.admitted(predicate_a) or set()
        b = truth.admitted(predicate_b) or set()
        if a & b:
            relation = (
                "same"
                if a == b
                else "a_in_b" if a < b else "b_in_a" if b < a else "partial"
            )
            expected.append(
                (predicate_a, predicate_b, len(a), len(b), len(a & b), relation)
            )
    assert_same_rows(row_security.policy_overlap(spark, tables.dir), expected)


def test_row_exposure(spark, tables, truth):
    reader_counts = Counter(
        row_index
        for principal in truth.readers()
        for row_index in truth.visible(principal)
    )
    row_counts = Counter(
        (row["region"], reader_counts[row_index])
        for row_index, row in enumerate(truth.fact)
    )
    assert_same_rows(
        row_security.row_exposure(spark, tables.dir),
        [(*key, count) for key, count in row_counts.items()],
    )


def test_redundant_policy_grants(spark, tables, truth):
    expected = []
    for key, (grantees, predicate) in truth.policies.items():
        matched_rows = truth.admitted(predicate) or set()
        other_policies = truth.policies | {key: ((), predicate)}
        for principal in set(grantees or ()) - {None} if key[0] == FACT_SALES else ():
            if matched_rows <= truth.visible(principal, policies=other_policies):
                expected.append((principal, key[1], predicate, len(matched_rows)))
    assert_same_rows(row_security.redundant_policy_grants(spark, tables.dir), expected)


def test_excess_access_audit(spark, tables, truth):
    intended_grants = {
        "analyst": {("serving", "READER")},
        "engineer": {("staging", "READER"), ("staging", "WRITER")},
    }
    expected = []
    for principal, profile, home_region in tables.rows(MANAGED_ACCOUNTS_SQL):
        actual_grants = {
            grant[1:] for grant in truth.grants if grant[0] == principal
        } - {("*", "JOB_USER"), ("core", "READER")}
        expected += [
            (principal, "grant", *grant, None)
            for grant in actual_grants - intended_grants[profile]
        ]
        for (table, policy_id), (grantees, predicate) in truth.policies.items():
            if (
                profile == "analyst"
                and table == FACT_SALES
                and principal in (grantees or ())
            ):
                excess_count = sum(
                    home_region is None or truth.fact[i]["region"] != home_region
                    for i in truth.admitted(predicate) or ()
                )
                expected += (
                    [(principal, "policy", table, policy_id, excess_count)]
                    if excess_count
                    else []
                )
    assert_same_rows(row_security.excess_access_audit(spark, tables.dir), expected)


def test_policy_change_validation(spark, tables, truth):
    expected = [
        (change[0], change[2], change[3], change[-1])
        for change in truth.judged_changes()
    ]
    assert_same_rows(policies.policy_validation(spark, tables.dir), expected)


def test_policy_upsert(spark, tables, truth):
    expected = [
        (
            *key,
            *versions[-1][:2],
            (
                "created"
                if key not in truth.policies
                else "replaced" if versions[1:] else "kept"
            ),
        )
        for key, versions in truth.versions().items()
    ]
    assert_same_rows(policies.policy_upsert(spark, tables.dir), expected)


def test_streaming_policy_upsert(spark, tables, truth):
    expected = [
        (*key, *versions[-1][:2], versions[-1][3])
        for key, versions in truth.versions().items()
    ]
    assert_same_rows(streams.stream_policy_upsert(spark, tables.dir), expected)


def test_policy_history(spark, tables, truth):
    expected = [
        (
            *key,
            version_no,
            *version[:3],
            versions[version_no][2] if version_no < len(versions) else None,
        )
        for key, versions in truth.versions().items()
        for version_no, version in enumerate(versions, 1)
    ]
    assert_same_rows(policies.policy_history(spark, tables.dir), expected)
