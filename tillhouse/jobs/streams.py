"""Streaming jobs that replay the input tables in several batches, restarting after each batch.

Jobs are idempotent: a rerun on the same location resumes unfinished work and ingests new input rows
without reprocessing earlier ones.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs._shared import load_access_rules, open_governed_warehouse
from tillhouse.model import FACT_COLUMNS, FACT_SALES, FACT_SCHEMA, POLICY_COLUMNS
from tillhouse.operators import audit, reports, sessions
from tillhouse.plans.groups import get_latest_changes
from tillhouse.plans.joins import SparseLookup
from tillhouse.sources.inputs import empty_frame, read_input
from tillhouse.streaming import access, sales
from tillhouse.streaming.replay import Feed, replay
from tillhouse.warehouse import build, upkeep
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.reader import AccessDenied

log = logging.getLogger(__name__)


def _replay_inputs(
    warehouse: Warehouse, job: partial, data_dir: str, *table_names: str
) -> None:
    """Replay input tables through a streaming job, using each table's first column as the arrival order."""
    feeds = []
    for table_name in table_names:
        input_df = read_input(warehouse.spark, data_dir, table_name)
        feed_dir = f"{warehouse.location}/feeds/{job.func.__name__}/{table_name}"
        feeds.append(
            Feed(
                input_df,
                input_df.columns[0],
                feed_dir,
                whole_groups=table_name == "csv_lines",
            )
        )
    replay(job, *feeds)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each incoming CSV file to the fact table exactly once, and return totals per day and region."""
    warehouse = Warehouse.open(spark, location)
    _replay_inputs(
        warehouse, partial(sales.ingest_lines, warehouse), data_dir, "csv_lines"
    )
    return reports.aggregate_sales_by(
        warehouse.table(FACT_SALES), "sale_date", "region"
    )


def stream_sales_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update a materialized summary from the sales stream."""
    warehouse = Warehouse.open(spark, location)
    _replay_inputs(
        warehouse, partial(sales.maintain_summary, warehouse), data_dir, "staged_sales"
    )
    return reports.with_avg_ticket(sales.live_summary(warehouse).read())


def stream_corrections_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge streamed corrections into the fact table, and return each row with its latest ``change_id``, if any."""
    warehouse = Warehouse.open(spark, location)
    if not warehouse.stored(FACT_SALES).exists():
        build.write_fact(warehouse, read_input(spark, data_dir, "staged_sales"))
    _replay_inputs(
        warehouse,
        partial(sales.apply_corrections, warehouse),
        data_dir,
        "sale_corrections",
    )
    applied_df = get_latest_changes(
        upkeep.get_applied_corrections_table(warehouse).read(), ["sale_id"]
    ).select("sale_id", "change_id")
    return SparseLookup(applied_df, ["sale_id"]).join(
        warehouse.table(FACT_SALES).select(*FACT_COLUMNS)
    )


def stream_governed_daily_totals(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    principal: str = "dashboard",
) -> DataFrame:
    """Maintain totals per day and region from only the streamed sales visible to a principal."""
    warehouse = open_governed_warehouse(spark, data_dir, location)
    try:
        _replay_inputs(
            warehouse,
            partial(sales.maintain_daily_totals, warehouse, principal),
            data_dir,
            "staged_sales",
        )
    except AccessDenied as exc:
        log.info("%s", exc)
        return reports.aggregate_sales_by(
            empty_frame(spark, FACT_SCHEMA), "sale_date", "region"
        )
    return sales.daily_totals(warehouse, principal).read()


def stream_access_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Log access decisions for streamed reads to an audit table, and count allowed, denied and unexpected ones per hour."""
    warehouse = Warehouse.open(spark, location)
    rules = load_access_rules(spark, data_dir)
    _replay_inputs(
        warehouse,
        partial(access.audit_reads, warehouse, rules),
        data_dir,
        "read_requests",
    )
    return audit.count_hourly_outcomes(access.audit_log(warehouse).read())


def stream_request_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each principal's streamed reads to help detect scans across many objects."""
    warehouse = Warehouse.open(spark, location)
    _replay_inputs(
        warehouse, partial(access.track_sessions, warehouse), data_dir, "read_requests"
    )
    return sessions.sessions(access.session_visits(warehouse).read())


def stream_grant_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge streamed requests into the grants table, deduplicating and keeping the earliest request time."""
    warehouse = open_governed_warehouse(spark, data_dir, location, policies=False)
    _replay_inputs(
        warehouse,
        partial(access.merge_grant_requests, warehouse),
        data_dir,
        "grant_requests",
    )
    return warehouse.grants()


def stream_policy_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the stored policies from a stream of create-or-replace statements."""
    warehouse = open_governed_warehouse(spark, data_dir, location, grants=False)
    catalog_df = read_input(spark, data_dir, "catalog_objects")
    _replay_inputs(
        warehouse,
        partial(access.apply_policy_changes, warehouse, catalog_df),
        data_dir,
        "policy_changes",
    )
    return warehouse.policies().select(*POLICY_COLUMNS, "change_id")


def stream_denial_followups(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join streamed grant requests to denied reads from the preceding 24 hours, to give approvers context."""
    warehouse = Warehouse.open(spark, location)
    rules = load_access_rules(spark, data_dir)
    _replay_inputs(
        warehouse,
        partial(access.match_denials, warehouse, rules),
        data_dir,
        "read_requests",
        "grant_requests",
    )
    return access.get_followups_table(warehouse).read()
