"""Validate, upsert, list and audit row-level security policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import quote_column
from tillhouse.model import (
    ANALYST,
    ENGINEER,
    FACT_SALES,
    FACT_SCHEMA,
    POLICY_COLUMNS,
    POLICY_KEY,
    get_layer,
)
from tillhouse.operators.grants import resolve_permissions
from tillhouse.operators.predicates import PredicateIndex
from tillhouse.plans.groups import get_latest_changes, scan_groups
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.inputs import literal_frame

ACCEPTED = "accepted"
_VERSION_COLUMNS = ("changed_at", "change_id")


def get_table_policies(policies: DataFrame, table: str) -> DataFrame:
    """Return the policies for the given table."""
    return policies.filter(F.col("table_name") == table)


def explode_grantees(policies: DataFrame) -> DataFrame:
    """Explode ``grantees`` into one row per policy and distinct non-null ``principal``."""
    exploded = policies.withColumn(
        "principal", F.explode(F.array_distinct("grantees"))
    ).drop("grantees")
    return exploded.filter(F.col("principal").isNotNull())


def list_policies(policies: DataFrame, table: str = FACT_SALES) -> DataFrame:
    """Return a table's policies, with the grantees formatted as a comma-separated string."""
    applies_to = F.array_join("grantees", ", ").alias("applies_to")
    return get_table_policies(policies, table).select(
        "policy_id", "filter_predicate", applies_to
    )


def validate_changes(
    changes: DataFrame, catalog: DataFrame, schema: StructType = FACT_SCHEMA
) -> DataFrame:
    """Deduplicate the submitted changes and add each one's validation result as ``verdict``.

    The result is ``incomplete`` if a required field is null, ``bad_table`` if the target is not a table in the
    catalog, ``bad_predicate`` if the predicate is invalid for ``schema``, and ``accepted`` otherwise.
    """
    tables = catalog.filter(F.col("kind") == "table").select(
        F.col("object_name").alias("table_name"), "kind"
    )
    enriched = lookup_join(changes.distinct(), tables, ["table_name"])
    enriched = lookup_join(
        enriched, PredicateIndex(changes, schema).table, ["filter_predicate"]
    )
    is_incomplete = (
        F.col("table_name").isNull()
        | F.col("policy_id").isNull()
        | F.col("filter_predicate").isNull()
    )
    validation_result = (
        F.when(is_incomplete, "incomplete")
        .when(F.col("kind").isNull(), "bad_table")
        .when(F.col("predicate_id").isNull(), "bad_predicate")
        .otherwise(ACCEPTED)
    )
    return enriched.select(*changes.columns, validation_result.alias("verdict"))


def get_accepted_changes(validated: DataFrame) -> DataFrame:
    """Return the changes that passed validation."""
    return validated.filter(F.col("verdict") == ACCEPTED).drop("verdict")


def get_rejected_changes(validated: DataFrame) -> DataFrame:
    """Return the changes that failed validation, with the reason in ``verdict``."""
    return validated.filter(F.col("verdict") != ACCEPTED)


def upsert_policies(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert policies by table and policy ID, setting ``status`` to ``created``, ``replaced`` or ``kept``.

    Version columns (``changed_at`` and ``change_id``) are preserved if either input has them. A versioned change
    does not overwrite a newer one. An unversioned change always applies and inherits the version of the policy it
    replaces, so older changes are still ignored.
    """
    combined = current.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True)), True
    )
    version_columns = [name for name in _VERSION_COLUMNS if name in combined.columns]
    policy_struct = F.struct(*version_columns, "grantees", "filter_predicate")
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("is_new")
    versions = [
        F.struct(F.lit(0), *[side[name] for name in version_columns])
        for side in (old, new)
    ]
    is_stale = (
        (versions[1] < versions[0]) & new[version_columns[0]].isNotNull()
        if version_columns
        else F.lit(False)
    )
    status = (
        F.when(old.isNull(), "created")
        .when(new.isNull() | is_stale, "kept")
        .otherwise("replaced")
    )
    effective_policy = F.when(status == "kept", old).otherwise(new)
    return (
        combined.groupBy(*POLICY_KEY)
        .agg(
            F.max(F.when(~is_new, policy_struct)).alias("old"),
            F.max(F.when(is_new, policy_struct)).alias("new"),
        )
        .select(
            *POLICY_KEY,
            *[
                effective_policy[name].alias(name)
                for name in ("grantees", "filter_predicate")
            ],
            *[
                F.coalesce(effective_policy[name], old[name]).alias(name)
                for name in version_columns
            ],
            status.alias("status"),
        )
    )


def latest_policies(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the latest version of each policy, with the version columns of the change that set it.

    An unversioned stored policy is superseded by any change; a versioned one only by a newer change.
    """
    return get_latest_changes(
        current.unionByName(accepted, allowMissingColumns=True), POLICY_KEY
    )


def remove_orphaned_grantees(policies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate policies and remove grantees that have no account, preserving grantee order and null entries."""
    policies = policies.dropDuplicates(list(POLICY_KEY))
    exploded = policies.select(
        *POLICY_KEY, F.posexplode("grantees").alias("place", "principal")
    )
    flagged = lookup_join(
        exploded,
        accounts.select("principal", F.lit(True).alias("is_open")).distinct(),
        ["principal"],
    )
    remaining = (
        flagged.filter(F.col("is_open") | F.col("principal").isNull())
        .groupBy(*POLICY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "principal")))[
                "principal"
            ].alias("remaining")
        )
    )
    empty_or_null = F.slice("grantees", 1, 0)
    joined = policies.join(remaining, list(POLICY_KEY), "left")
    return joined.withColumn("grantees", F.coalesce("remaining", empty_or_null)).select(
        *policies.columns
    )


def policy_history(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return every version of each policy, numbered from 1, with its validity interval (SCD Type 2)."""
    key = list(POLICY_KEY)
    accepted = checkpoint(accepted)
    first_change = accepted.groupBy(*key).agg(F.min("changed_at").alias("following"))
    initial_versions = (
        current.select(*POLICY_COLUMNS)
        .join(first_change, key, "left")
        .withColumn("position", F.lit(1))
    )
    # A placeholder with a null timestamp reserves version 1 for each existing policy.
    timeline = accepted.unionByName(
        current.select(*key).distinct(), allowMissingColumns=True
    )
    changes = scan_groups(timeline, key, ["changed_at", "change_id"]).filter(
        F.col("change_id").isNotNull()
    )
    return changes.unionByName(initial_versions, allowMissingColumns=True).select(
        *key,
        F.col("position").cast("int").alias("version_no"),
        "grantees",
        "filter_predicate",
        F.col("changed_at").alias("valid_from"),
        F.col("following").alias("valid_to"),
    )


def build_profile_policies(accounts: DataFrame, table: str = FACT_SALES) -> DataFrame:
    """Build one policy per home region for its analysts, and an ``all_rows`` policy for engineers.

    Each policy is a single row, regardless of the number of grantees.
    """
    all_rows_id, true_predicate = "all_rows", "TRUE"
    is_engineer = F.col("profile") == ENGINEER
    region = F.when(~is_engineer, F.col("home_region"))
    members = accounts.filter(
        is_engineer | ((F.col("profile") == ANALYST) & region.isNotNull())
    ).select(
        "principal",
        F.coalesce(F.concat(F.lit("region_"), region), F.lit(all_rows_id)).alias(
            "policy_id"
        ),
        F.coalesce(
            F.concat(F.lit("region = "), quote_column(region)), F.lit(true_predicate)
        ).alias("filter_predicate"),
    )
    # Emit this policy even without engineers, because a table with no policies has no row restrictions.
    placeholder = literal_frame(
        accounts.sparkSession,
        [(None, all_rows_id, true_predicate)],
        members.schema.toNullable(),
    )
    return (
        members.union(placeholder)
        .groupBy("policy_id", "filter_predicate")
        .agg(F.sort_array(F.collect_list("principal")).alias("grantees"))
        .withColumn("table_name", F.lit(table))
        .select(*POLICY_COLUMNS)
    )


def find_policy_grant_gaps(
    grants: DataFrame, policies: DataFrame, table: str = FACT_SALES
) -> DataFrame:
    """Find a table's policy grantees who lack read access, and readers not covered by any of its policies."""
    table_policies = get_table_policies(policies, table)
    policy_counts = (
        explode_grantees(table_policies)
        .groupBy("principal")
        .agg(F.count("*").alias("num_policies"))
    )
    has_policy = F.col("num_policies") > 0
    can_run = F.col("can_run_jobs")
    can_read_layer = F.coalesce(
        F.array_contains("readable", get_layer(table)), F.lit(False)
    )
    gap = (
        F.when(has_policy & ~can_run, "no_job_role")
        .when(has_policy & ~can_read_layer, "no_layer_grant")
        .when(
            ~has_policy
            & can_run
            & can_read_layer
            & F.lit(not table_policies.isEmpty()),
            "no_policy",
        )
    )
    return (
        resolve_permissions(grants)
        .join(policy_counts, "principal", "full")
        .fillna({"num_policies": 0, "can_run_jobs": False})
        .select("principal", gap.alias("gap"), "num_policies")
        .filter(F.col("gap").isNotNull())
    )
