"""Warehouse build, reload and maintenance jobs."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs._shared import open_governed_warehouse
from tillhouse.model import (
    ALLOWED,
    DENIED,
    FACT_COLUMNS,
    FACT_SALES,
    MONEY_SUM,
    SALES_SUMMARY,
    STAGED_SALES,
)
from tillhouse.operators import corrections, quality, reports
from tillhouse.operators.detection import DELIVERED_AS
from tillhouse.operators.fact import price_sales, with_total
from tillhouse.plans.scans import small_tasks, size_scan_tasks_by_bytes
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.inputs import literal_frame, read_input, read_inputs
from tillhouse.warehouse import build, upkeep
from tillhouse.warehouse.catalog import Warehouse, generate_unique_prefix
from tillhouse.warehouse.project import run_project
from tillhouse.warehouse.reader import AccessDenied
from tillhouse.warehouse.summaries import MaterializedSummary
from tillhouse.warehouse.writer import Writer

log = logging.getLogger(__name__)


def warehouse_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the staging table, fact table and summary view from the error-free delivered files, and return the view."""
    warehouse = Warehouse.open(spark, location)
    build.build_from_delivery(warehouse, read_input(spark, data_dir, "csv_lines"))
    build.publish_reports(warehouse)
    return warehouse.table(SALES_SUMMARY)


def governed_warehouse_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a warehouse with grants and row policies, then count each object's rows as each analyst and engineer."""
    warehouse = Warehouse.open(spark, location)
    run_project(
        warehouse, *read_inputs(spark, data_dir, "csv_lines", "service_accounts")
    )
    return (
        warehouse.report("access_probes")
        .read()
        .select("principal", "object_name", "outcome", "row_count")
    )


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    principal: str = "analyst",
) -> DataFrame:
    """Reload a governed warehouse from the delivered files, and read the existing summary view as a principal."""
    warehouse = open_governed_warehouse(spark, data_dir, location)
    build.build_from_sales(warehouse, read_input(spark, data_dir, "staged_sales"))
    build.build_from_delivery(warehouse, read_input(spark, data_dir, "csv_lines"))
    try:
        return warehouse.reader(principal).table(SALES_SUMMARY)
    except AccessDenied as exc:
        log.info("%s", exc)
        return warehouse.table(SALES_SUMMARY).limit(0)


def failed_load_keeps_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attempt an atomic overwrite of the existing staging table, and return its daily row counts and the load status."""
    warehouse = Warehouse.open(spark, location)
    build.stage_sales(warehouse, read_input(spark, data_dir, "staged_sales"))
    try:
        build.load_delivery(
            warehouse, read_input(spark, data_dir, "csv_lines"), strict=True
        )
        status = "loaded"
    except build.LoadRejected as exc:
        log.warning("%s", exc)
        status = "failed"
    grouped_sales = warehouse.table(STAGED_SALES).groupBy("sale_date")
    return grouped_sales.agg(
        F.count("*").alias("num_rows"), F.lit(status).alias("load_status")
    )


def autodetect_staging_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    partition_by: str = "sale_date",
    cluster_by: Sequence[str] = ("region",),
) -> DataFrame:
    """Load the staging table with a schema inferred from the files, and return daily control totals."""
    warehouse = Warehouse.open(spark, location)
    try:
        build.load_detected(
            warehouse,
            read_input(spark, data_dir, "csv_lines"),
            partition_by,
            cluster_by,
        )
    except build.LoadRejected as exc:
        log.warning("%s", exc)
        staged_df, partition_col, source_columns = (
            literal_frame(spark, [], "day date"),
            "day",
            [partition_by],
        )
    else:
        version, staged_df = warehouse.stored(
            STAGED_SALES
        ).published(), warehouse.table(STAGED_SALES)
        partition_col, source_columns = version.layout.partition_by, [
            field.metadata[DELIVERED_AS] for field in version.schema
        ]
    totals_df = quality.compute_control_totals(staged_df, partition_col, source_columns)
    return totals_df.select(
        totals_df[0].cast("date").alias(partition_by), *totals_df.columns[1:]
    )


def governed_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    principals: Sequence[str] = ("analyst", "dormant", "engineer", "manager"),
) -> DataFrame:
    """Attempt a staging reload and fact rebuild as each principal, recording the outcome and table totals after each."""
    staged_df, lines_df = read_inputs(spark, data_dir, "staged_sales", "csv_lines")
    warehouse = open_governed_warehouse(spark, data_dir, location, policies=False)
    build.build_from_sales(warehouse, staged_df)
    attempts, totals_by_version = [], {}
    for principal in principals:
        writer = Writer(warehouse, principal)
        for table, write in {
            STAGED_SALES: partial(writer.load_delivery, lines_df),
            FACT_SALES: writer.build_fact,
        }.items():
            try:
                write()
                outcome = ALLOWED
            except AccessDenied as exc:
                log.info("%s", exc)
                outcome = DENIED
            # Published versions are immutable, so compute the totals only once per version.
            version_key = table, warehouse.stored(table).version_number()
            if version_key not in totals_by_version:
                totals_by_version[version_key] = reports.aggregate_sales_by(
                    with_total(warehouse.table(table))
                ).collect()[0]
            attempts.append(
                (principal, table, outcome, *totals_by_version[version_key])
            )
    schema = "principal string, table_name string, outcome string, row_count bigint, total_sold decimal(28, 2)"
    return literal_frame(spark, attempts, schema)


def warehouse_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stop a build after staging, resume it from persisted state only, and return row counts and totals per object."""
    interrupted_warehouse = open_governed_warehouse(spark, data_dir, location)
    build.stage_sales(
        interrupted_warehouse, read_input(spark, data_dir, "staged_sales")
    )

    warehouse = Warehouse.open(
        spark, interrupted_warehouse.location, prefix=generate_unique_prefix()
    )
    build.finish_build(warehouse)
    objects = {
        STAGED_SALES: (warehouse.table(STAGED_SALES), F.lit(None)),
        FACT_SALES: (warehouse.table(FACT_SALES), F.sum("total")),
        SALES_SUMMARY: (warehouse.table(SALES_SUMMARY), F.sum("total_sold")),
        "layer_grants": (warehouse.grants(), F.lit(None)),
        "row_policies": (warehouse.policies(), F.lit(None)),
    }
    totals_dfs = [
        df.agg(F.lit(name), F.count("*"), total_expr.cast(MONEY_SUM))
        for name, (df, total_expr) in objects.items()
    ]
    with small_tasks(spark):
        return checkpoint(
            reduce(DataFrame.union, totals_dfs).toDF(
                "object_name", "row_count", "total_sold"
            )
        )


def partitioned_clustered_write(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write sales partitioned by day and sorted by region within each file, then aggregate the stored rows."""
    warehouse = Warehouse.open(spark, location)
    build.stage_sales(warehouse, read_input(spark, data_dir, "staged_sales"))
    grouped_sales = warehouse.table(STAGED_SALES).groupBy("sale_date", "region")
    return grouped_sales.agg(
        F.count("*").alias("num_rows"), F.sum("quantity").alias("total_quantity")
    )


def load_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the staging and fact tables, and report the row count and layout of each."""
    warehouse = Warehouse.open(spark, location)
    build.build_from_sales(warehouse, read_input(spark, data_dir, "staged_sales"))
    return warehouse.describe([STAGED_SALES, FACT_SALES])


def fact_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create or replace the fact table from all staged rows, adding the net total and processing timestamp."""
    warehouse = Warehouse.open(spark, location)
    build.write_fact(warehouse, read_input(spark, data_dir, "staged_sales"))
    return warehouse.table(FACT_SALES)


def row_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the three warehouse objects and return their row counts by qualified name."""
    warehouse = Warehouse.open(spark, location)
    build.build_from_sales(warehouse, read_input(spark, data_dir, "staged_sales"))
    count_dfs = [
        reports.row_count(warehouse.table(name)).select(
            F.lit(name).alias("object_name"), "row_count"
        )
        for name in (STAGED_SALES, FACT_SALES, SALES_SUMMARY)
    ]
    # Use small tasks: counting the view aggregates the whole fact table, and each scan task keeps its groups in memory.
    with small_tasks(spark):
        return checkpoint(reduce(DataFrame.union, count_dfs))


def partition_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each delivered file separately, compact the table, and compare file counts per partition before and after."""
    warehouse = Warehouse.open(spark, location)
    build.append_delivery(warehouse, read_input(spark, data_dir, "csv_lines"))
    staging_table = warehouse.stored(STAGED_SALES)
    with size_scan_tasks_by_bytes(spark):
        files_before_df = checkpoint(staging_table.files())
    upkeep.compact(staging_table)

    grouped_sales = staging_table.read().groupBy("sale_date")
    report_df = grouped_sales.agg(
        F.count("*").alias("num_rows"), F.count_distinct("region").alias("num_regions")
    )
    for name, files_df in {
        "files_before": files_before_df,
        "files_after": staging_table.files(),
    }.items():
        counts_df = files_df.select("partition", F.col("num_files").alias(name))
        report_df = report_df.join(
            counts_df, F.col("sale_date").cast("string").eqNullSafe(F.col("partition"))
        ).drop("partition")
    return report_df


def fact_merge_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge late-arriving sales, updates and cancellations into the fact table, rewriting only affected partitions."""
    staged_df, corrections_df = read_inputs(
        spark, data_dir, "staged_sales", "sale_corrections"
    )
    warehouse = Warehouse.open(spark, location)
    build.write_fact(warehouse, staged_df)
    warehouse.report("unusable_corrections").replace(
        corrections.unusable_corrections(corrections_df)
    )
    upkeep.merge_corrections(warehouse, corrections_df)
    return warehouse.table(FACT_SALES).select(*FACT_COLUMNS)


def period_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Overwrite a date range of the fact table from the delivered files, and return the table's daily totals."""
    warehouse = Warehouse.open(spark, location)
    build.write_fact(warehouse, read_input(spark, data_dir, "staged_sales"))
    upkeep.backfill_period(
        warehouse, read_input(spark, data_dir, "csv_lines"), first_day, last_day
    )
    return reports.aggregate_sales_by(warehouse.table(FACT_SALES), "sale_date")


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize the summary, refresh it incrementally from the corrections, and return the groups that changed."""
    staged_df, corrections_df = read_inputs(
        spark, data_dir, "staged_sales", "sale_corrections"
    )
    summary = MaterializedSummary(Warehouse.open(spark, location), "sales_summary")
    summary.replace(reports.build_summary_state(price_sales(staged_df)))
    latest_corrections = corrections.LatestCorrections(corrections_df)
    deltas_df = corrections.compute_summary_deltas(
        price_sales(latest_corrections.added()),
        price_sales(latest_corrections.removed(staged_df)),
    )
    return reports.with_avg_ticket(summary.refresh(deltas_df))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue per region between staging and the corrected fact table."""
    return corrections.reconcile(
        *read_inputs(spark, data_dir, "staged_sales", "sale_corrections")
    )
