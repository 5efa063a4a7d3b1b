"""Streaming jobs for reads, grant requests and policy changes. Redeliveries are deduplicated and late data is kept."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import DAY, to_microseconds, utc_day
from tillhouse.model import (
    DENIED,
    GRANT_KEY,
    GRANT_REQUEST_SCHEMA,
    GRANT_SCHEMA,
    POLICY_KEY,
    POLICY_SCHEMA,
    READ_SCHEMA,
)
from tillhouse.operators import audit, grants, policies, sessions
from tillhouse.plans.joins import Lookup
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.stored_table import Layout, StoredTable, collect_partition_values
from tillhouse.streaming.batches import Batch, Trigger, start
from tillhouse.streaming.event_log import EventLog
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.upkeep import compact_if_fragmented


def audit_log(warehouse: Warehouse) -> EventLog:
    """Return the log of reads and their access outcomes maintained by :func:`audit_reads`."""
    return EventLog(warehouse, "audit_log", "request_id")


def audit_reads(
    warehouse: Warehouse,
    rules: audit.AccessRules,
    reads: DataFrame,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Deduplicate streamed reads and append them to the audit log with their access outcomes."""
    log = audit_log(warehouse)
    return start(
        warehouse,
        "audit",
        reads,
        lambda b: log.record(b, rules.judge(log.unseen(b.rows))),
        trigger,
    )


def session_visits(warehouse: Warehouse) -> StoredTable:
    """Return the visits table maintained by :func:`track_sessions`, partitioned by session end date."""
    return warehouse.state("session_visits", Layout("end_day"))


def track_sessions(
    warehouse: Warehouse,
    reads: DataFrame,
    gap: timedelta = sessions.SESSION_GAP,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally sessionize each principal's reads. A late read may extend a session or merge two.

    Each batch merges only the sessions within ``gap`` of one of its reads, and rewrites only their
    end-date partitions. Entirely new sessions are appended.
    """
    log = EventLog(warehouse, "session_reads", "request_id")
    table = session_visits(warehouse)

    def with_end_day(visits: DataFrame) -> DataFrame:
        return visits.withColumn("end_day", utc_day("ended_at"))

    def merge_sessions(visits: DataFrame, batch: Batch) -> None:
        lookback_start = utc_day(
            F.timestamp_micros(
                F.unix_micros(F.min("started_at")) - to_microseconds(gap)
            )
        )
        first_day = visits.agg(lookback_start.cast("string")).collect()[0][0]
        candidate_days = {
            day for day in table.partitions() if first_day and day >= first_day
        }
        affected = Lookup(
            sessions.find_affected_sessions(
                table.read_or_empty(visits.schema, candidate_days), visits, gap
            )
        )
        days = collect_partition_values(affected.table, utc_day("ended_at"))
        existing = table.read_or_empty(visits.schema, days).select(*visits.columns)
        merged = sessions.merge_visits(
            affected.join(existing, sessions.SESSION_KEY, "left_semi").union(visits),
            gap,
        )
        retained = affected.join(existing, sessions.SESSION_KEY, "left_anti")
        table.merge_partitions(
            with_end_day(retained),
            with_end_day(merged),
            days,
            notes=batch.notes,
            kept_in_place=affected.fits_broadcast,
        )
        compact_if_fragmented(table)

    def process_batch(batch: Batch) -> None:
        new_reads = log.unseen(batch.rows)
        if batch.is_new_to(table):
            merge_sessions(sessions.reads_to_sessions(new_reads), batch)
        log.record(batch, new_reads.select("request_id", "requested_at"))

    return start(warehouse, "sessions", reads.drop("expected"), process_batch, trigger)


def merge_grant_requests(
    warehouse: Warehouse, requests: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert valid grant requests into the grants table, keeping the earliest request time for each grant."""

    def process_batch(batch: Batch) -> None:
        batch.append_to(
            warehouse.report("invalid_grant_requests"),
            grants.get_invalid_requests(batch.rows),
        )
        valid_requests = grants.valid_requests(batch.rows)
        batch.merge_into(
            warehouse.stored_grants,
            GRANT_SCHEMA,
            GRANT_KEY,
            valid_requests,
            grants.merge_dated_grants,
        )

    return start(warehouse, "grant_requests", requests, process_batch, trigger)


def apply_policy_changes(
    warehouse: Warehouse,
    catalog: DataFrame,
    changes: DataFrame,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert streamed policy changes. Each policy records its latest change, so an older one cannot overwrite it."""

    def process_batch(batch: Batch) -> None:
        validated = checkpoint(policies.validate_changes(batch.rows, catalog))
        batch.append_to(
            warehouse.report("rejected_policy_changes"),
            policies.get_rejected_changes(validated),
        )
        accepted = policies.get_accepted_changes(validated)
        batch.merge_into(
            warehouse.stored_policies,
            POLICY_SCHEMA,
            POLICY_KEY,
            accepted,
            policies.latest_policies,
        )

    return start(warehouse, "policy_changes", changes, process_batch, trigger)


def get_followups_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of denial and grant request pairs maintained by :func:`match_denials`."""
    return warehouse.report("denial_followups")


def match_denials(
    warehouse: Warehouse,
    rules: audit.AccessRules,
    reads: DataFrame,
    requests: DataFrame,
    within: timedelta = DAY,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Join streamed grant requests to the denied reads that occurred at most ``within`` before them.

    A stream-stream join without a watermark would accumulate unbounded state. Instead, each side is
    logged to a date-partitioned table, and new rows are joined only to nearby partitions of the other
    side. A match is written when the second of its two rows arrives.
    """
    denial_log = EventLog(warehouse, "denied_reads", "request_id")
    request_log = EventLog(warehouse, "grant_requests", "grant_request_id")
    window_days = ceil(within / DAY)

    def read_window(
        log: EventLog, events: DataFrame, template_df: DataFrame, direction: int
    ) -> DataFrame:
        if not log.table.exists():
            return template_df.limit(0)
        day = utc_day("requested_at")
        return log.read(
            collect_partition_values(
                events,
                F.explode(F.sequence(day, F.date_add(day, direction * window_days))),
            )
        )

    def process_batch(batch: Batch) -> None:
        batch_reads = batch.rows.filter(F.col("request_id").isNotNull()).select(
            *READ_SCHEMA.names
        )
        evaluated_reads = rules.judge(batch_reads.distinct(), batch_reads)
        new_denials = denial_log.unseen(
            evaluated_reads.filter(F.col("outcome") == DENIED).drop(
                "expected", "outcome"
            )
        )
        new_requests = request_log.unseen(
            grants.valid_requests(batch.rows.select(*GRANT_REQUEST_SCHEMA.names))
        )
        if batch.is_new_to(get_followups_table(warehouse)):
            all_denials = new_denials.unionByName(
                read_window(denial_log, new_requests, new_denials, -1)
            )
            new_request_matches = audit.denial_followups(
                all_denials, new_requests, within
            )
            old_request_matches = audit.denial_followups(
                new_denials,
                read_window(request_log, new_denials, new_requests, 1),
                within,
            )
            batch.append_to(
                get_followups_table(warehouse),
                new_request_matches.union(old_request_matches),
            )
        denial_log.record(batch, new_denials)
        request_log.record(batch, new_requests)

    combined_stream = reads.unionByName(requests, allowMissingColumns=True)
    return start(warehouse, "denial_followups", combined_stream, process_batch, trigger)
