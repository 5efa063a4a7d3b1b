"""Derive required grants, merge grant requests and resolve effective permissions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import (
    ANALYST,
    CORE,
    ENGINEER,
    GRANT_KEY,
    JOB_USER,
    LAYERS,
    PROJECT_SCOPE,
    READER,
    SERVING,
    STAGING,
    WRITER,
)

# Least-privilege grants for each profile, as (scope, role) pairs.
BASE_GRANTS = {
    ANALYST: [(PROJECT_SCOPE, JOB_USER), (SERVING, READER)],
    ENGINEER: [(PROJECT_SCOPE, JOB_USER), (STAGING, WRITER)],
}
# A row policy filters rows but grants no access, so its grantees also need read access to the fact table's layer.
ROW_SECURITY_GRANTS = {ANALYST: [(CORE, READER)], ENGINEER: [(CORE, READER)]}


def allows_running_jobs() -> Column:
    """Return a predicate matching grants that let a principal run queries."""
    return (F.col("scope") == PROJECT_SCOPE) & (F.col("role") == JOB_USER)


def allows_reading() -> Column:
    """Return a predicate matching grants that give read access to a layer. Write access implies read access."""
    return (F.col("scope") != PROJECT_SCOPE) & F.col("role").isin(READER, WRITER)


def _is_valid_request() -> Column:
    is_valid_grant = allows_running_jobs() | (
        allows_reading() & F.col("scope").isin(*LAYERS)
    )
    return F.coalesce((F.col("principal") != "") & is_valid_grant, F.lit(False))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-empty principal and a role that is valid for the requested scope."""
    return requests.filter(_is_valid_request())


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that :func:`valid_requests` filters out."""
    return requests.filter(~_is_valid_request())


def get_required_grants(
    accounts: DataFrame, grants_by_profile: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """Return the grants each account requires, given the (scope, role) pairs for each profile."""
    grant_structs = [
        F.struct(
            F.lit(profile).alias("meant_for"),
            F.lit(scope).alias("scope"),
            F.lit(role).alias("role"),
        )
        for profile, pairs in grants_by_profile.items()
        for scope, role in pairs
    ]
    candidates = accounts.select(
        "principal", "profile", F.inline(F.array(*grant_structs))
    )
    return candidates.filter(F.col("profile") == F.col("meant_for")).select(*GRANT_KEY)


def merge_grants(current: DataFrame, requested: DataFrame) -> DataFrame:
    """Merge and deduplicate grants, setting ``status`` to ``added``, ``present`` or ``untouched``."""
    existing = current.select(*GRANT_KEY, F.lit(True).alias("held"))
    combined = existing.union(requested.select(*GRANT_KEY, F.lit(False)))
    status = (
        F.when(F.bool_and("held"), "untouched")
        .when(F.bool_or("held"), "present")
        .otherwise("added")
    )
    return combined.groupBy(*GRANT_KEY).agg(status.alias("status"))


def merge_dated_grants(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge valid requests into the current grants, keeping the earliest ``granted_at`` for each grant.

    A null timestamp marks a grant that existed from the start, and is preserved.
    """
    requested = valid_requests(requests).select(
        *GRANT_KEY, F.col("requested_at").alias("granted_at")
    )
    combined = current.unionByName(requested, allowMissingColumns=True)
    earliest = F.when(F.bool_and(F.col("granted_at").isNotNull()), F.min("granted_at"))
    return combined.groupBy(*GRANT_KEY).agg(earliest.alias("granted_at"))


def resolve_permissions(grants: DataFrame) -> DataFrame:
    """Return each principal's ``can_run_jobs`` flag and ``readable`` layers."""
    return grants.groupBy("principal").agg(
        F.bool_or(allows_running_jobs()).alias("can_run_jobs"),
        F.collect_set(F.when(allows_reading(), F.col("scope"))).alias("readable"),
    )


def get_readers(grants: DataFrame, *layers: str) -> DataFrame:
    """Return the principals that can run queries and read all the given layers."""
    is_authorized = F.bool_or(allows_running_jobs())
    for layer in layers:
        is_authorized &= F.bool_or(allows_reading() & (F.col("scope") == layer))
    return (
        grants.groupBy("principal")
        .agg(is_authorized.alias("qualified"))
        .filter("qualified")
        .select("principal")
    )


def get_writers(grants: DataFrame, layer: str) -> DataFrame:
    """Return the principals that can run jobs and write to the given layer."""
    is_authorized = F.bool_or(allows_running_jobs()) & F.bool_or(
        (F.col("scope") == layer) & (F.col("role") == WRITER)
    )
    return (
        grants.groupBy("principal")
        .agg(is_authorized.alias("qualified"))
        .filter("qualified")
        .select("principal")
    )


def find_excess_grants(accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct analyst and engineer grants that exceed their profile. Write access implies read access."""
    allowed = {
        profile: [*BASE_GRANTS[profile], *ROW_SECURITY_GRANTS[profile]]
        for profile in BASE_GRANTS
    }
    for pairs in allowed.values():
        pairs += [(scope, READER) for scope, role in pairs if role == WRITER]
    actual = grants.select(*GRANT_KEY).join(
        accounts.filter(F.col("profile").isin(*allowed)), "principal", "left_semi"
    )
    return actual.subtract(get_required_grants(accounts, allowed))


def build_access_matrix(
    accounts: DataFrame, grants: DataFrame, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Return every known principal's effective permissions on every layer, including layers it cannot access."""

    def get_layer_role(layer: str) -> Column:
        is_writer, is_reader = (
            F.bool_or((F.col("role") == role) & (F.col("scope") == layer))
            for role in (WRITER, READER)
        )
        return F.when(is_writer, WRITER).when(is_reader, READER).otherwise("NONE")

    roles = [
        F.struct(F.lit(layer).alias("layer"), get_layer_role(layer).alias("layer_role"))
        for layer in layers
    ]
    can_run = F.col("can_run_jobs")
    role = F.col("layer_role")
    return (
        grants.unionByName(accounts.select("principal"), allowMissingColumns=True)
        .groupBy("principal")
        .agg(
            (F.count_if(allows_running_jobs()) > 0).alias("can_run_jobs"),
            F.array(*roles).alias("roles"),
        )
        .select("principal", F.inline("roles"), "can_run_jobs")
        .withColumns(
            {
                "can_read": can_run & (role != "NONE"),
                "can_write": can_run & (role == WRITER),
            }
        )
    )
