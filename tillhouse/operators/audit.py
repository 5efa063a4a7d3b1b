"""Audit logged read requests against grants, and use the access log to find unused or missing grants."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    DAY,
    to_microseconds,
    time_bucket_index,
    utc_hour_start,
)
from tillhouse.model import (
    ALLOWED,
    DENIED,
    ERROR,
    GRANT_KEY,
    JOB_USER,
    PROJECT_SCOPE,
    READER,
    WRITER,
)
from tillhouse.operators.grants import (
    allows_reading,
    allows_running_jobs,
    merge_dated_grants,
    resolve_permissions,
)
from tillhouse.operators.lineage import (
    CYCLE,
    MISSING_INPUT,
    OK,
    resolve_read_requirements,
)
from tillhouse.plans.joins import Lookup, lookup_join


def _outcome(can_run_jobs: Column, readable: Column) -> Column:
    """Return the outcome of a read joined to its object's requirements. Unknown names yield nulls and are denied."""
    permitted = (
        can_run_jobs
        & (F.col("status") != MISSING_INPUT)
        & (F.size(F.array_except("layers", readable)) == 0)
    )
    return (
        F.when(F.col("principal").isNull() | F.col("object_name").isNull(), ERROR)
        .when(permitted, F.when(F.col("status") == CYCLE, ERROR).otherwise(ALLOWED))
        .otherwise(DENIED)
    )


class AccessRules:
    """Access rules resolved once from the grants and catalog, then reused to evaluate reads.

    Views run with the caller's permissions: a read requires ``JOB_USER`` and a grant on the layers of the
    object and all its upstream dependencies. A missing grant or object is ``denied``. A null principal or
    object name, or a view with a circular dependency, is an ``error``.
    """

    def __init__(self, grants: DataFrame, catalog: DataFrame):
        self._needs = Lookup(resolve_read_requirements(catalog).drop("build_level"))
        self._rights = Lookup(resolve_permissions(grants))

    def explain(
        self, reads: DataFrame, access_log: DataFrame | None = None
    ) -> DataFrame:
        """Add the object's requirements, the principal's permissions and the resulting ``outcome`` to each read.

        If ``reads`` was aggregated from an ``access_log``, pass it so the joins can use it to detect hot keys.
        """
        enriched = self._needs.join(reads, ["object_name"], keys_from=access_log)
        enriched = self._rights.join(
            enriched, ["principal"], keys_from=access_log or reads
        )
        return enriched.withColumn(
            "outcome", _outcome(F.col("can_run_jobs"), F.col("readable"))
        )

    def judge(self, reads: DataFrame, access_log: DataFrame | None = None) -> DataFrame:
        """Evaluate each read, adding only the ``outcome`` column."""
        return self.explain(reads, access_log).select(*reads.columns, "outcome")


def audit_reads(reads: DataFrame, rules: AccessRules) -> DataFrame:
    """Return deduplicated reads with their outcome and whether it ``matches`` the expected outcome."""
    outcomes = rules.judge(
        reads.select("request_id", "principal", "object_name", "expected").distinct(),
        reads,
    )
    return outcomes.withColumn("matches", F.col("outcome") == F.col("expected"))


def count_hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count total and unexpected reads per UTC hour and outcome."""
    return outcomes.groupBy(
        utc_hour_start("requested_at").alias("hour_start"), "outcome"
    ).agg(
        F.count("*").alias("num_requests"),
        F.count_if(F.col("expected") != F.col("outcome")).alias("num_unexpected"),
    )


def audit_reads_as_of(
    reads: DataFrame, grants: DataFrame, grant_requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate each read against both the grants in effect at request time and all current grants.

    Grants are never revoked, so a principal's history is one start time per grant. This reduces the
    as-of join to an equi-join with a few timestamped grants per principal.
    """
    dated_grants = merge_dated_grants(grants, grant_requests).filter(
        allows_running_jobs() | allows_reading()
    )
    history = dated_grants.groupBy("principal").agg(
        F.collect_list(F.struct("scope", "granted_at")).alias("held")
    )
    distinct_reads = reads.select(
        "request_id", "requested_at", "principal", "object_name"
    ).distinct()
    enriched = Lookup(resolve_read_requirements(catalog)).join(
        distinct_reads, ["object_name"], keys_from=reads
    )
    enriched = Lookup(history).join(enriched, ["principal"], keys_from=reads)

    def evaluate(grants_col: Column) -> Column:
        return _outcome(
            F.array_contains(grants_col["scope"], PROJECT_SCOPE),
            F.array_remove(grants_col["scope"], PROJECT_SCOPE),
        )

    as_of_grants = F.filter(
        "held",
        lambda grant: grant.granted_at.isNull()
        | (grant.granted_at <= F.col("requested_at")),
    )
    return enriched.select(
        "request_id",
        evaluate(as_of_grants).alias("outcome_then"),
        evaluate(F.col("held")).alias("outcome_now"),
    )


def find_used_layers(reads: DataFrame, rules: AccessRules) -> DataFrame:
    """Return the distinct (``principal``, ``scope``) pairs for the layers required by allowed reads."""
    outcomes = rules.explain(reads.select("principal", "object_name").distinct(), reads)
    return (
        outcomes.filter(F.col("outcome") == ALLOWED)
        .select("principal", F.explode("layers").alias("scope"))
        .distinct()
    )


def find_unused_grants(
    reads: DataFrame, grants: DataFrame, rules: AccessRules
) -> DataFrame:
    """Return the ``READER`` grants that could be revoked without denying any allowed read."""
    reader_grants = (
        grants.groupBy("principal", "scope")
        .agg(
            F.bool_or(F.col("role") == READER).alias("reads"),
            F.bool_or(F.col("role") == WRITER).alias("writes"),
        )
        .filter("reads")
    )
    used_layers = find_used_layers(reads, rules).withColumn("used", F.lit(True))
    reason = F.when(F.col("writes"), "covered_by_writer").when(
        F.col("used").isNull(), "never_used"
    )
    return (
        reader_grants.join(used_layers, ["principal", "scope"], "left")
        .select("principal", "scope", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_missing_grants(reads: DataFrame, rules: AccessRules) -> DataFrame:
    """Return the missing grants for reads of valid objects that were expected to be allowed."""
    attempts = (
        reads.filter((F.col("expected") == ALLOWED) & F.col("principal").isNotNull())
        .select("request_id", "requested_at", "principal", "object_name")
        .distinct()
        .groupBy("principal", "object_name")
        .agg(
            F.count("*").alias("num_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    empty_array = F.array().cast("array<string>")
    missing_scopes = F.concat(
        F.when(F.col("can_run_jobs"), empty_array).otherwise(
            F.array(F.lit(None).cast("string"))
        ),
        F.array_except("layers", F.coalesce("readable", empty_array)),
    )
    missing_layer = F.col("lacking_layer")
    return (
        rules.explain(attempts, reads)
        .filter(F.col("status") == OK)
        .withColumn("lacking_layer", F.explode(missing_scopes))
        .withColumn("scope", F.coalesce(missing_layer, F.lit(PROJECT_SCOPE)))
        .withColumn("role", F.when(missing_layer.isNull(), JOB_USER).otherwise(READER))
        .groupBy(*GRANT_KEY)
        .agg(
            F.sum("num_requests").alias("num_requests"),
            F.max("last_requested_at").alias("last_requested_at"),
        )
    )


def denial_followups(
    denials: DataFrame, grant_requests: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Join each grant request to the same principal's denied reads within the ``lookback`` window.

    The range join uses time buckets of length ``lookback``. A request can only match reads in its own bucket
    or the previous one, which avoids a Cartesian product over a high-volume principal's full history.
    """
    bucket = time_bucket_index("requested_at", lookback)
    bucketed_denials = denials.select(
        "request_id",
        "principal",
        "object_name",
        F.col("requested_at").alias("denied_at"),
        bucket.alias("slot"),
    )
    candidate_buckets = F.explode(F.array(bucket, bucket - 1)).alias("slot")
    bucketed_requests = grant_requests.select(
        "grant_request_id", "requested_at", *GRANT_KEY, candidate_buckets
    )
    delay_micros = F.unix_micros("requested_at") - F.unix_micros("denied_at")
    return (
        lookup_join(bucketed_denials, bucketed_requests, ["principal", "slot"], "inner")
        .filter(delay_micros.between(0, to_microseconds(lookback)))
        .select(
            "grant_request_id", "request_id", *GRANT_KEY, "object_name", "denied_at"
        )
    )
