"""Incremental table maintenance: merges, backfills and compaction. Only affected partitions are rewritten."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FACT_SALES, SALE_COLUMNS
from tillhouse.operators import delivery
from tillhouse.operators.corrections import STAMP_COLUMNS, LatestCorrections
from tillhouse.operators.fact import to_fact
from tillhouse.plans.joins import deterministic_salt
from tillhouse.plans.scans import small_tasks, size_scan_tasks_by_bytes
from tillhouse.sources.stored_table import (
    NULL_PARTITION,
    StoredTable,
    collect_partition_values,
)
from tillhouse.warehouse.build import BUILD_ID
from tillhouse.warehouse.catalog import Warehouse

FILE_BYTES = 256 * 2**20
FOLDERS_PER_PARTITION = 16


def build_id(warehouse: Warehouse) -> str:
    """Return the ID of the build that produced the current fact table."""
    return str(warehouse.stored(FACT_SALES).notes().get(BUILD_ID, 0))


def get_applied_corrections_table(warehouse: Warehouse) -> StoredTable:
    """Return the state table that tracks merged corrections. Each rebuild of the fact table starts a new one."""
    return warehouse.state(f"applied_corrections_{build_id(warehouse)}")


def merge_corrections(
    warehouse: Warehouse, corrections_df: DataFrame
) -> set[str | None]:
    """Merge corrections into the fact table and return the date partitions that changed.

    Only partitions with removed rows are rewritten; insert-only partitions get an additional file.
    A correction that is not newer than one already merged is skipped. Corrections are recorded as applied
    only after the fact table is published, so a run that fails in between can safely be retried.
    """
    fact = warehouse.stored(FACT_SALES)
    applied_table = get_applied_corrections_table(warehouse)
    latest = LatestCorrections(
        corrections_df, applied_table.read() if applied_table.exists() else None
    )
    added_df = to_fact(latest.added().select(*SALE_COLUMNS))
    removed_df = latest.removed(
        fact.read().filter(latest.in_id_range()).select("sale_id", "sale_date")
    )
    with small_tasks(warehouse.spark):
        rewrite_days = collect_partition_values(removed_df, "sale_date")
        insert_days = collect_partition_values(added_df, "sale_date")
        if rewrite_days or insert_days:
            in_place_df, moved_df = latest.kept(fact.read(rewrite_days))
            fact.merge_partitions(
                in_place_df, added_df.unionByName(moved_df), rewrite_days
            )
    applied_table.append(latest.changes.select(*STAMP_COLUMNS))
    compact_if_fragmented(applied_table)
    compact_if_fragmented(fact)
    return rewrite_days | insert_days


def backfill_period(
    warehouse: Warehouse, lines: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite an inclusive date range of the fact table with a delivery's valid records.

    Days in the range that are missing from the delivery are cleared. Rejected records go to the
    ``backfill_quarantine`` report; otherwise valid records outside the range get the reason ``period``.
    """
    out_of_range = ~F.coalesce(
        F.col("sale_date").between(start_date, end_date), F.lit(False)
    )
    validated_df = delivery.validate_records(lines).withColumn(
        "reason", F.coalesce("reason", F.when(out_of_range, "period"))
    )
    days = [
        (start_date + timedelta(days=offset)).isoformat()
        for offset in range((end_date - start_date).days + 1)
    ]
    valid_df, invalid_df = delivery.split_by_validity(validated_df)
    warehouse.report("backfill_quarantine").replace(invalid_df)
    warehouse.stored(FACT_SALES).replace_partitions(to_fact(valid_df), days)


def compact_if_fragmented(table: StoredTable) -> None:
    """Compact a table if it has accumulated too many folders for its partition count or size.

    Compacting an unpartitioned table is a full rewrite, so its folder threshold grows with its size.
    """
    version = table.published()
    num_partitions = len(table.partitions()) if version.layout.partition_by else 1
    excess_folders = len(version.folders) - FOLDERS_PER_PARTITION * num_partitions
    if excess_folders <= 0:
        return
    if (
        version.layout.partition_by
        or (table.files().agg(F.sum("num_bytes")).first()[0] or 0)
        < excess_folders * FILE_BYTES
    ):
        compact(table)


def compact(table: StoredTable, file_bytes: int = FILE_BYTES) -> set[str | None]:
    """Compact partitions that have more files than their size requires, and return their partition values.

    Each partition is assigned its own range of tasks, one per target file, so a small partition ends up in
    exactly one file and a large one is still written in parallel. An unpartitioned table is rewritten in full.
    """
    partition_column = table.published().layout.partition_by
    if partition_column is None:
        table.replace(table.read().hint("rebalance"))
        return set()
    target_files = F.ceil(F.col("num_bytes") / file_bytes)
    with size_scan_tasks_by_bytes(table.spark):
        plan = dict(
            table.files()
            .filter(F.col("num_files") > target_files)
            .select("partition", target_files)
            .collect()
        )
    if not plan:
        return set()
    offsets = list(accumulate(plan.values(), initial=0))
    partition_values = F.lit(
        [NULL_PARTITION if value is None else value for value in plan]
    )
    partition_value = F.coalesce(
        F.col(partition_column).cast("string"), F.lit(NULL_PARTITION)
    )
    index = F.array_position(partition_values, partition_value).cast("int")
    df = table.read(plan)
    task_id = F.element_at(F.lit(offsets), index) + deterministic_salt(
        df, F.element_at(F.lit(list(plan.values())), index)
    )
    df = df.withColumn("_task", task_id.cast("int")).repartitionById(
        offsets[-1], "_task"
    )
    with size_scan_tasks_by_bytes(table.spark):
        table.replace_partitions(df, plan, shuffle=False)
    return set(plan)
