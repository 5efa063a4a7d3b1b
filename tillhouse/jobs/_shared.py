"""Setup helpers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.audit import AccessRules
from tillhouse.operators.fact import price_sales
from tillhouse.operators.policies import validate_changes
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.warehouse.catalog import Warehouse


def build_fact_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales with their net totals, without writing a table."""
    return price_sales(read_input(spark, data_dir, "staged_sales"))


def load_access_rules(spark: SparkSession, data_dir: str) -> AccessRules:
    """Build access rules from the input grants and catalog."""
    return AccessRules(*read_inputs(spark, data_dir, "layer_grants", "catalog_objects"))


def judged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted policy changes with their validation results."""
    return validate_changes(
        *read_inputs(spark, data_dir, "policy_changes", "catalog_objects")
    )


def open_governed_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    *,
    grants: bool = True,
    policies: bool = True
) -> Warehouse:
    """Open a warehouse, seeding its grant and row policy tables from the inputs if they do not exist."""
    warehouse = Warehouse.open(spark, location)
    if policies and not warehouse.stored_policies.exists():
        warehouse.stored_policies.replace(read_input(spark, data_dir, "row_policies"))
    if grants and not warehouse.stored_grants.exists():
        warehouse.stored_grants.replace(read_input(spark, data_dir, "layer_grants"))
    return warehouse
