"""Incremental sessionization of reads, where late-arriving reads can extend or merge sessions.

The state has one row, called a *visit*, per session and object: ``principal``, the session's
``started_at`` and ``ended_at``, ``object_name`` and ``num_requests``. A single read uses the same
schema, so adding reads and merging sessions are the same operation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import to_microseconds, time_bucket_index
from tillhouse.plans.joins import Lookup, lookup_join

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("principal", "started_at", "ended_at")


def reads_to_sessions(reads: DataFrame) -> DataFrame:
    """Convert each read with a non-null principal into a single-request session."""
    return reads.filter(F.col("principal").isNotNull()).select(
        "principal",
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        "object_name",
        F.lit(1).cast("bigint").alias("num_requests"),
    )


def find_affected_sessions(
    visits: DataFrame, new_reads: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the keys of the sessions in ``visits`` that are within ``gap`` of a new read by the same principal.

    New reads are reduced to their first and last timestamps per time bucket, and each session is
    joined to its overlapping and adjacent buckets.
    """
    buckets = new_reads.groupBy(
        "principal", time_bucket_index("started_at", gap).alias("slot")
    ).agg(
        F.unix_micros(F.min("started_at")).alias("first"),
        F.unix_micros(F.max("started_at")).alias("last"),
    )
    buckets = Lookup(buckets)
    candidates = lookup_join(
        visits.select(*SESSION_KEY),
        buckets.table.select("principal"),
        ["principal"],
        "left_semi",
    ).distinct()
    bucket_range = F.sequence(
        time_bucket_index("started_at", gap) - 1, time_bucket_index("ended_at", gap) + 1
    )
    lower_bound = F.unix_micros("started_at") - to_microseconds(gap)
    upper_bound = F.unix_micros("ended_at") + to_microseconds(gap)
    return (
        buckets.join(
            candidates.withColumn("slot", F.explode(bucket_range)),
            ["principal", "slot"],
            "inner",
        )
        .filter((F.col("last") >= lower_bound) & (F.col("first") <= upper_bound))
        .select(*SESSION_KEY)
        .distinct()
    )


def merge_visits(visits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each principal's sessions that are at most ``gap`` apart.

    Visits that start in the same time bucket of length ``gap`` always share a session. The window
    therefore sorts one row per bucket, which bounds its partition size by the time range even for
    the most active principal.
    """
    bucketed_visits = visits.withColumn("slot", time_bucket_index("started_at", gap))
    principal_window = Window.partitionBy("principal").orderBy("slot")
    previous_end = F.max("last").over(
        principal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("principal", "session_no")
    session_bounds = (
        bucketed_visits.groupBy("principal", "slot")
        .agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
        .withColumn(
            "opens",
            F.unix_micros("first") - F.unix_micros(previous_end) > to_microseconds(gap),
        )
        .withColumn("session_no", F.count_if("opens").over(principal_window))
        .select(
            "principal",
            "slot",
            F.min("first").over(session_window).alias("started_at"),
            F.max("last").over(session_window).alias("ended_at"),
        )
    )
    return (
        lookup_join(
            bucketed_visits.drop("started_at", "ended_at"),
            session_bounds,
            ["principal", "slot"],
            "inner",
        )
        .groupBy(*SESSION_KEY, "object_name")
        .agg(F.sum("num_requests").alias("num_requests"))
    )


def sessions(visits: DataFrame) -> DataFrame:
    """Aggregate merged visits into one row per session, with request and distinct object counts."""
    return visits.groupBy(*SESSION_KEY).agg(
        F.sum("num_requests").alias("num_requests"),
        F.count("object_name").alias("num_objects"),
    )
