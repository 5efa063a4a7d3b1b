"""Role mining over direct grants and row policies.

A role is a set of permissions shared by many principals. A principal is assigned a role only if it
already has all of the role's permissions, so migrating to the roles never expands access.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import READER
from tillhouse.operators.audit import AccessRules, find_unused_grants
from tillhouse.operators.grants import allows_reading, allows_running_jobs, get_readers
from tillhouse.operators.policies import explode_grantees
from tillhouse.plans.groups import first_rows
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint


def get_required_permissions(
    reads: DataFrame, grants: DataFrame, policies: DataFrame, rules: AccessRules
) -> DataFrame:
    """Return ``principal`` and ``permission`` pairs for the principals that can run queries.

    Permissions include each principal's grants and the row filters of the policies that apply to it.
    Read grants that are unused according to the read log are excluded.
    """
    unused = find_unused_grants(reads, grants, rules).select(
        "principal", "scope", F.lit(READER).alias("role")
    )
    required = grants.filter(allows_running_jobs() | allows_reading()).join(
        unused, unused.columns, "left_anti"
    )
    granted = required.select(
        "principal", F.concat_ws(" on ", "role", "scope").alias("permission")
    )
    filters = explode_grantees(policies).select(
        "principal", F.concat_ws(" where ", "table_name", "filter_predicate")
    )
    return lookup_join(
        granted.union(filters).distinct(),
        get_readers(grants),
        ["principal"],
        "left_semi",
    )


def _select_candidate_roles(permissions: DataFrame, min_members: int) -> DataFrame:
    """Select each principal's candidate permission set with the highest coverage (members times set size).

    With permissions sorted by descending frequency, similar principals share a prefix, so counting
    prefixes finds frequent sets without enumerating every subset.
    """
    frequent = (
        permissions.groupBy("permission").count().filter(F.col("count") >= min_members)
    )
    sorted_permissions = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "permission"))
    )["permission"]
    prefixes = (
        lookup_join(permissions, frequent, ["permission"], "inner")
        .groupBy("principal")
        .agg(sorted_permissions.alias("held"))
        .filter(F.size("held") > 1)
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("held"))))
        .select(
            "principal",
            F.sort_array(F.slice("held", 1, F.col("length"))).alias("permissions"),
        )
    )
    candidates = _join_frequent_permission_sets(checkpoint(prefixes), min_members)
    coverage = F.col("num_members") * F.size("permissions")
    selected = first_rows(
        candidates, ["principal"], [coverage.desc(), F.size("permissions").desc()]
    )
    return _join_frequent_permission_sets(
        checkpoint(selected.select(*prefixes.columns)), min_members
    ).drop("num_members")


def _join_frequent_permission_sets(
    permission_sets: DataFrame, min_members: int, how: str = "inner"
) -> DataFrame:
    member_counts = permission_sets.groupBy("permissions").agg(
        F.count("*").alias("num_members")
    )
    return lookup_join(
        permission_sets,
        member_counts.filter(F.col("num_members") >= min_members),
        ["permissions"],
        how,
    )


def assign_roles(
    permissions: DataFrame, least_share: float = 0.01, max_sets_per_principal: int = 2
) -> DataFrame:
    """Group each principal's permissions into ``role_id`` and ``permissions`` rows without changing its access.

    To limit the number of roles, each must have at least ``least_share`` of the principals as members.
    A principal gets up to ``max_sets_per_principal`` multi-permission roles, then a single-permission role
    for each remaining permission that meets the threshold. The rest stay directly assigned, with a null
    ``role_id``.
    """
    remaining = checkpoint(permissions)
    min_members = max(
        2, ceil(least_share * remaining.select("principal").distinct().count())
    )
    permission_sets = remaining.select(
        "principal", F.array("permission").alias("permissions")
    ).limit(0)
    for _ in range(max_sets_per_principal):
        selected_roles = _select_candidate_roles(remaining, min_members)
        covered = selected_roles.select(
            "principal", F.explode("permissions").alias("permission")
        )
        remaining = checkpoint(remaining.join(covered, covered.columns, "left_anti"))
        permission_sets = permission_sets.union(selected_roles)
    assigned = _join_frequent_permission_sets(
        permission_sets.union(remaining.select("principal", F.array("permission"))),
        min_members,
        "left",
    )
    role_id = F.concat(
        F.lit("role_"), F.left(F.sha2(F.to_json("permissions"), 256), F.lit(12))
    )
    return assigned.select(
        "principal",
        F.when(F.col("num_members").isNotNull(), role_id).alias("role_id"),
        "permissions",
    )


def describe_roles(assignments: DataFrame) -> DataFrame:
    """Return each role with its member count and the number of direct permissions it replaces."""
    return (
        assignments.filter(F.col("role_id").isNotNull())
        .groupBy("role_id", "permissions")
        .agg(
            F.count("*").alias("num_members"),
            F.sum(F.size("permissions")).alias("num_replaced"),
        )
    )
