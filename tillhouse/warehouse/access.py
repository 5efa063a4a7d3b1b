"""Management of grants and row-level security policies, and verification of each account's effective access."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import (
    ALLOWED,
    ANALYST,
    DENIED,
    ENGINEER,
    FACT_SALES,
    GRANT_KEY,
    GRANT_SCHEMA,
    POLICY_COLUMNS,
    POLICY_KEY,
    POLICY_SCHEMA,
    SALES_SUMMARY,
    STAGED_SALES,
    SUMMARY_KEY,
)
from tillhouse.operators import grants, policies, row_security
from tillhouse.operators.predicates import filter_valid_predicates
from tillhouse.operators.visibility import get_predicate_schema
from tillhouse.plans.groups import get_latest_changes
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.inputs import literal_frame
from tillhouse.warehouse.catalog import Warehouse

# The objects each profile should be able to read once access is set up.
EXPECTED_READS_BY_PROFILE = {
    ANALYST: (FACT_SALES, SALES_SUMMARY),
    ENGINEER: (STAGED_SALES, FACT_SALES),
}

# Maps each table to the objects that expose its rows, and each object to its grouping columns.
_DEPENDENT_OBJECTS = {
    STAGED_SALES: {STAGED_SALES: ()},
    FACT_SALES: {FACT_SALES: (), SALES_SUMMARY: SUMMARY_KEY},
}

_ENTITLEMENT_COLUMNS = ("principal", "kind", "target", "entitlement")


class InvalidRule(ValueError):
    """Raised when a grant or row policy fails validation."""


def get_managed_accounts(accounts: DataFrame) -> DataFrame:
    """Return the ``principal`` and ``profile`` of accounts whose access is managed by the warehouse."""
    return accounts.filter(F.col("profile").isin(*EXPECTED_READS_BY_PROFILE)).select(
        "principal", "profile"
    )


def add_grants(warehouse: Warehouse, requested_grants: DataFrame) -> DataFrame:
    """Insert the requested grants that do not exist yet, and return all grants with their merge status.

    The result is also saved as the ``grant_changes`` report.
    """
    current_grants = warehouse.grants()
    report = warehouse.report("grant_changes")
    report.replace(grants.merge_grants(current_grants, requested_grants))
    added_grants = report.read().filter(F.col("status") == "added").select(*GRANT_KEY)
    warehouse.stored_grants.replace(
        current_grants.distinct().unionByName(added_grants, allowMissingColumns=True)
    )
    return report.read()


def grant(warehouse: Warehouse, principal: str, scope: str, role: str) -> str:
    """Grant a role to a principal. Return ``added``, or ``present`` if the grant already existed."""
    request_df = literal_frame(
        warehouse.spark, [(principal, scope, role)], GRANT_SCHEMA
    )
    if grants.valid_requests(request_df).isEmpty():
        raise InvalidRule(f"{role} on {scope} for {principal!r} is not a valid grant")
    return (
        add_grants(warehouse, request_df)
        .join(request_df, list(GRANT_KEY))
        .first()
        .status
    )


def merge_grant_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply valid requests with :func:`add_grants` and write the rest to the ``invalid_grant_requests`` report."""
    warehouse.report("invalid_grant_requests").replace(
        grants.get_invalid_requests(requests)
    )
    return add_grants(warehouse, grants.valid_requests(requests))


def set_up_access(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Allow analysts and engineers to run jobs, and grant each profile access to only the layer it needs."""
    return add_grants(
        warehouse, grants.get_required_grants(accounts, grants.BASE_GRANTS)
    )


def upsert_policies(warehouse: Warehouse, new_policies: DataFrame) -> DataFrame:
    """Upsert the given policies, and return all policies with their merge status."""
    merged_policies = checkpoint(
        policies.upsert_policies(warehouse.policies(), new_policies)
    )
    warehouse.stored_policies.replace(merged_policies.drop("status"))
    return merged_policies.select(*POLICY_COLUMNS, "status")


def create_policy(
    warehouse: Warehouse,
    table: str,
    policy_id: str,
    grantees: Sequence[str],
    predicate: str,
) -> None:
    """Create a row policy on a table, replacing any existing one with the same ``policy_id``."""
    if table not in warehouse.table_names():
        raise InvalidRule(f"{table} is not a table of the warehouse")
    if not filter_valid_predicates(
        warehouse.spark, [predicate], get_predicate_schema(warehouse.table(table))
    ):
        raise InvalidRule(
            f"{predicate!r} is not a deterministic condition on one row of {table}"
        )
    policy = (table, policy_id, list(grantees), predicate)
    upsert_policies(warehouse, literal_frame(warehouse.spark, [policy], POLICY_SCHEMA))


def apply_policy_changes(
    warehouse: Warehouse, changes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Apply the latest accepted change for each policy with :func:`upsert_policies`.

    Rejected changes are written to the ``rejected_policy_changes`` report.
    """
    validated = checkpoint(policies.validate_changes(changes, catalog))
    warehouse.report("rejected_policy_changes").replace(
        policies.get_rejected_changes(validated)
    )
    return upsert_policies(
        warehouse,
        get_latest_changes(policies.get_accepted_changes(validated), POLICY_KEY),
    )


def roll_out_row_security(warehouse: Warehouse, accounts: DataFrame) -> None:
    """Restrict analysts to their home region and allow engineers all rows, then grant both access to the fact table.

    Policies are applied before grants, so analysts can never read the fact table unfiltered. The table's
    policies are listed in the ``fact_policies`` report.
    """
    upsert_policies(warehouse, policies.build_profile_policies(accounts))
    add_grants(
        warehouse, grants.get_required_grants(accounts, grants.ROW_SECURITY_GRANTS)
    )
    warehouse.report("fact_policies").replace(
        policies.list_policies(warehouse.policies())
    )


def _rights(warehouse: Warehouse) -> DataFrame:
    """Return all stored grants and policy memberships as ``principal``, ``kind``, ``target`` and ``entitlement``."""
    role_grants = warehouse.grants().select(
        "principal", F.lit("grant"), "scope", "role"
    )
    memberships = policies.explode_grantees(warehouse.policies()).select(
        "principal", F.lit("policy"), *POLICY_KEY
    )
    return role_grants.union(memberships).toDF(*_ENTITLEMENT_COLUMNS)


def offboard_principals(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Revoke the grants and policy memberships of principals without an account.

    A policy left with no grantees is retained, so its table remains filtered. Returns every previous
    entitlement with a ``status`` of ``kept`` or ``revoked``, determined by re-reading the updated tables.
    """
    before_df = _rights(warehouse).withColumn("is_held", F.lit(False))
    warehouse.stored_grants.replace(
        warehouse.grants().distinct().join(accounts, "principal", "left_semi")
    )
    warehouse.stored_policies.replace(
        policies.remove_orphaned_grantees(warehouse.policies(), accounts)
    )
    combined_df = before_df.union(_rights(warehouse).withColumn("is_held", F.lit(True)))
    return combined_df.groupBy(*_ENTITLEMENT_COLUMNS).agg(
        F.when(F.bool_or("is_held"), "kept").otherwise("revoked").alias("status")
    )


def find_excess_access(
    accounts: DataFrame,
    fact_df: DataFrame,
    grants_df: DataFrame,
    row_policies: DataFrame,
) -> DataFrame:
    """Find grants that exceed a profile's intended privileges, and policies that expose other regions to an analyst."""
    excess_grants = grants.find_excess_grants(accounts, grants_df).select(
        "principal", F.lit("grant"), "scope", "role", F.lit(None)
    )
    out_of_region = row_security.find_out_of_region_policies(
        fact_df, accounts, row_policies
    )
    excess_policies = out_of_region.select(
        "principal", F.lit("policy"), F.lit(FACT_SALES), "policy_id", "rows_outside"
    )
    return excess_grants.union(excess_policies).toDF(
        *_ENTITLEMENT_COLUMNS, "rows_outside"
    )


def probe_access(
    accounts: DataFrame,
    object_names: Collection[str],
    tables: Mapping[str, DataFrame],
    grants_df: DataFrame,
    row_policies: DataFrame,
) -> DataFrame:
    """Count the rows each analyst and engineer can see in each object, and compare actual and expected access."""
    probes = []
    for table, dependents in _DEPENDENT_OBJECTS.items():
        if targets := {
            name: keys for name, keys in dependents.items() if name in object_names
        }:
            managed_accounts = get_managed_accounts(accounts)
            probes.append(
                row_security.count_rows_per_principal(
                    managed_accounts,
                    tables[table],
                    table,
                    targets,
                    grants_df,
                    row_policies,
                )
            )
    should_allow = F.lit(False)
    for profile, readable_objects in EXPECTED_READS_BY_PROFILE.items():
        should_allow |= (F.col("profile") == profile) & F.col("object_name").isin(
            *readable_objects
        )
    expected = F.when(should_allow, ALLOWED).otherwise(DENIED)
    return reduce(DataFrame.union, probes).select(
        "principal",
        "object_name",
        expected.alias("expected"),
        "outcome",
        (expected == F.col("outcome")).alias("matches"),
        "row_count",
    )


def verify_access(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Check access to all three objects under the stored grants and policies, and save the ``access_probes`` report."""
    report = warehouse.report("access_probes")
    tables = {name: warehouse.table(name) for name in _DEPENDENT_OBJECTS}
    report.replace(
        probe_access(
            accounts,
            [*tables, SALES_SUMMARY],
            tables,
            warehouse.grants(),
            warehouse.policies(),
        )
    )
    return report.read()
