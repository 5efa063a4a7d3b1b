"""Row policy management jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs._shared import judged_changes, open_governed_warehouse
from tillhouse.operators import policies
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.warehouse import access
from tillhouse.warehouse.catalog import Warehouse


def policy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted policy so that invalid or unsafe predicates are never registered."""
    return judged_changes(spark, data_dir).select(
        "change_id", "table_name", "policy_id", "verdict"
    )


def policy_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert accepted changes into the stored policies, leaving other policies unchanged."""
    warehouse = open_governed_warehouse(spark, data_dir, location, grants=False)
    return access.apply_policy_changes(
        warehouse, *read_inputs(spark, data_dir, "policy_changes", "catalog_objects")
    )


def policy_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's policies with their predicates and grantees."""
    return policies.list_policies(read_input(spark, data_dir, "row_policies"))


def policy_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store every version of each policy with its validity interval."""
    accepted_df = policies.get_accepted_changes(judged_changes(spark, data_dir))
    history_table = Warehouse.open(spark, location).report("policy_history")
    history_table.replace(
        policies.policy_history(
            read_input(spark, data_dir, "row_policies"), accepted_df
        )
    )
    return history_table.read()


def policy_grant_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals whose grants and row policies on the fact table are inconsistent."""
    return policies.find_policy_grant_gaps(
        *read_inputs(spark, data_dir, "layer_grants", "row_policies")
    )
