"""Jobs for layer access control, access auditing and view lineage."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs._shared import load_access_rules, open_governed_warehouse
from tillhouse.model import FACT_SALES, SALES_SUMMARY, STAGED_SALES
from tillhouse.operators import audit, grants, lineage
from tillhouse.operators.fact import price_sales
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.warehouse import access


def access_setup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Grant least-privilege access to every analyst and engineer, preserving existing grants."""
    accounts_df = read_input(spark, data_dir, "service_accounts")
    return access.set_up_access(
        open_governed_warehouse(spark, data_dir, location, policies=False), accounts_df
    )


def grant_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge valid grant requests into the existing grants and report the status of each grant."""
    requests_df = read_input(spark, data_dir, "grant_requests")
    return access.merge_grant_requests(
        open_governed_warehouse(spark, data_dir, location, policies=False), requests_df
    )


def account_offboarding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Revoke the grants and policy memberships of closed accounts and report the status of each entitlement."""
    return access.offboard_principals(
        open_governed_warehouse(spark, data_dir, location),
        read_input(spark, data_dir, "service_accounts"),
    )


def access_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each analyst's and engineer's access with one read that should succeed and one that should be denied."""
    accounts_df, staged_df, grants_df, policies_df = read_inputs(
        spark,
        data_dir,
        "service_accounts",
        "staged_sales",
        "layer_grants",
        "row_policies",
    )
    tables = {STAGED_SALES: staged_df, FACT_SALES: price_sales(staged_df)}
    return access.probe_access(
        accounts_df, (STAGED_SALES, SALES_SUMMARY), tables, grants_df, policies_df
    )


def access_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's effective permissions on each layer."""
    return grants.build_access_matrix(
        *read_inputs(spark, data_dir, "service_accounts", "layer_grants")
    )


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged read's outcome under current grants (allowed, denied or error) with the expected one."""
    return audit.audit_reads(
        read_input(spark, data_dir, "read_requests"), load_access_rules(spark, data_dir)
    )


def access_audit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged read against the grants as of its request time, and again including later grants."""
    input_dfs = read_inputs(
        spark,
        data_dir,
        "read_requests",
        "layer_grants",
        "grant_requests",
        "catalog_objects",
    )
    return audit.audit_reads_as_of(*input_dfs)


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused or redundant read grants that can be revoked under least privilege."""
    requests_df, grants_df = read_inputs(
        spark, data_dir, "read_requests", "layer_grants"
    )
    return audit.find_unused_grants(
        requests_df, grants_df, load_access_rules(spark, data_dir)
    )


def missing_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grants that principals are missing for reads that were expected to succeed."""
    return audit.find_missing_grants(
        read_input(spark, data_dir, "read_requests"), load_access_rules(spark, data_dir)
    )


def view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each view."""
    return lineage.build_view_lineage(read_input(spark, data_dir, "catalog_objects"))


def view_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's build level in dependency order, or the reason it cannot be built."""
    return lineage.resolve_read_requirements(
        read_input(spark, data_dir, "catalog_objects")
    ).drop("layers")


def table_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream views, read requests and principals affected by a change to each table."""
    return lineage.compute_table_impact(
        *read_inputs(spark, data_dir, "catalog_objects", "read_requests")
    )
