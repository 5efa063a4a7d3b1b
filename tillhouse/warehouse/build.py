"""Build the warehouse layers: CSV delivery to staging, staging to fact, fact to serving view.

Each step publishes its table atomically and is safe to rerun.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.model import (
    FACT_SALES,
    SALE_COLUMNS,
    SALE_SCHEMA,
    SALES_SUMMARY,
    STAGED_SALES,
)
from tillhouse.operators import delivery, reports
from tillhouse.operators.detection import DELIVERED_AS, UntypedDelivery
from tillhouse.operators.fact import to_fact
from tillhouse.plans.scans import small_tasks
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.csv_files import read_csv_header, read_csv
from tillhouse.sources.inputs import fingerprint
from tillhouse.sources.stored_table import BY_DAY_AND_REGION, Layout
from tillhouse.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

SUMMARY_SQL = reports.summary_sql(FACT_SALES)

# Table metadata keys: the last load to modify staging, the last to truncate it, and the build that wrote the fact table.
LOAD_ID = "load_id"
TRUNCATION_ID = "truncation_id"
BUILD_ID = "build_id"


class LoadRejected(ValueError):
    """Raised when input files fail validation and the load is aborted without changing the target table."""


def _new_truncation_metadata() -> dict[str, str]:
    return dict.fromkeys([LOAD_ID, TRUNCATION_ID], uuid4().hex)


def stage_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Truncate and load the staging table, partitioned by day and clustered by region."""
    warehouse.create_layers()
    warehouse.stored(STAGED_SALES, BY_DAY_AND_REGION).replace(
        sales_df, notes=_new_truncation_metadata()
    )


def load_csv(warehouse: Warehouse, path: str, *, multi_line: bool = False) -> None:
    """Overwrite the staging table from CSV files, mapping the nine sale columns by position rather than name.

    Uses Spark's built-in CSV reader in a single pass. A value that does not match the schema fails the load.
    Set ``multi_line`` if quoted values may contain line breaks.
    """
    header = read_csv_header(warehouse.spark, path)
    if len(header) != len(SALE_COLUMNS):
        raise LoadRejected(
            f"{path} has the columns {header}, which cannot stand for {SALE_COLUMNS}"
        )
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, SALE_SCHEMA)]
    )
    stage_sales(
        warehouse,
        read_csv(warehouse.spark, path, schema, multi_line=multi_line).toDF(
            *SALE_COLUMNS
        ),
    )


def load_detected(
    warehouse: Warehouse,
    lines: DataFrame,
    partition_by: str,
    cluster_by: Sequence[str],
    table_name: str = STAGED_SALES,
) -> None:
    """Truncate and load a table from CSV lines, inferring the schema.

    The table is partitioned by the date column ``partition_by`` and sorted by ``cluster_by``. Per-file results
    go to the ``file_validation`` report, and the row count and layout to the ``load`` report. If no file
    can be loaded, raises :class:`LoadRejected` and leaves the table unchanged.
    """
    raw_delivery = UntypedDelivery(lines, partition_by, cluster_by)
    report = warehouse.report("file_validation")
    report.replace(raw_delivery.verdicts)
    df = raw_delivery.rows()
    if not df.columns:
        raise LoadRejected(f"no delivered file can be loaded; see {report.location}")
    column_mapping = {field.metadata[DELIVERED_AS]: field.name for field in df.schema}
    layout = Layout(
        column_mapping[partition_by], tuple(column_mapping[name] for name in cluster_by)
    )
    warehouse.stored(table_name, layout).replace(df, notes=_new_truncation_metadata())
    warehouse.report("load").replace(warehouse.describe([table_name]))


def load_delivery(
    warehouse: Warehouse, lines: DataFrame, *, strict: bool = False
) -> None:
    """Overwrite the staging table with the files in a delivery that have no validation errors.

    Per-file results are written to the ``file_validation`` report. With ``strict``, any rejected
    file fails the whole load with :class:`LoadRejected`.
    """
    # The staging write inherits the checkpoint's partitioning, so tasks must already be small here.
    with small_tasks(lines.sparkSession):
        parsed_df = checkpoint(delivery.parse_lines(lines))
    report = warehouse.report("file_validation")
    report.replace(delivery.validate_files(parsed_df))
    validation_df = report.read()
    first_error = F.min(F.struct("file_id", "first_bad_line"))
    num_rejected, error = (
        validation_df.filter(~F.col("accepted"))
        .agg(F.count("*"), first_error)
        .collect()[0]
    )
    if num_rejected:
        message = (
            f"{num_rejected} delivered files are rejected, first file {error.file_id} at line {error.first_bad_line}; "
            f"see {report.location}"
        )
        if strict:
            raise LoadRejected(message)
        log.info(message)
    stage_sales(warehouse, delivery.get_accepted_sales(parsed_df, validation_df))


def append_delivery(warehouse: Warehouse, lines: DataFrame) -> None:
    """Idempotently append a delivery's valid records to the staging table and quarantine the invalid ones.

    Equivalent to one append per source file, but runs as a single job: no data file mixes rows from
    different source files. This produces many small files, which are compacted later.
    """
    staging = warehouse.stored(STAGED_SALES, BY_DAY_AND_REGION)
    quarantine = warehouse.report("quarantine")
    delivery_key = f"appended_{fingerprint(lines)}"
    if delivery_key in staging.notes() and staging.notes()[
        delivery_key
    ] == staging.notes().get(TRUNCATION_ID, ""):
        return
    valid_df, invalid_df = delivery.split_by_validity(delivery.validate_records(lines))
    if delivery_key not in quarantine.notes():
        quarantine.append(invalid_df, notes={delivery_key: ""})
    metadata = {
        LOAD_ID: uuid4().hex,
        delivery_key: staging.notes().get(TRUNCATION_ID, ""),
    }
    staging.append(valid_df, notes=metadata, apart_by="file_id")


def write_fact(
    warehouse: Warehouse, sales_df: DataFrame, at: datetime | None = None
) -> None:
    """Create or replace the fact table from ``sales_df``, bypassing the staging table."""
    metadata = {LOAD_ID: "", BUILD_ID: uuid4().hex}
    warehouse.stored(FACT_SALES, BY_DAY_AND_REGION).replace(
        to_fact(sales_df, at), notes=metadata
    )


def build_fact(
    warehouse: Warehouse, at: datetime | None = None, staged: DataFrame | None = None
) -> None:
    """Create or replace the fact table from the staging table, or from the subset passed as ``staged``.

    Staging is already partitioned by day, so no shuffle is needed. Each task sorts its input,
    so tasks are kept small regardless of table size.
    """
    metadata = {LOAD_ID: _get_staged_load_id(warehouse), BUILD_ID: uuid4().hex}
    fact_df = to_fact(warehouse.table(STAGED_SALES) if staged is None else staged, at)
    with small_tasks(warehouse.spark):
        warehouse.stored(FACT_SALES, BY_DAY_AND_REGION).replace(
            fact_df, notes=metadata, shuffle=False
        )


def _get_staged_load_id(warehouse: Warehouse) -> str:
    return warehouse.stored(STAGED_SALES).published().notes[LOAD_ID]


def create_summary_view(warehouse: Warehouse) -> None:
    """Create or replace the serving view over the fact table."""
    warehouse.replace_view(SALES_SUMMARY, SUMMARY_SQL)


def finish_build(warehouse: Warehouse) -> None:
    """Rebuild the fact table if it is out of sync with staging, and create the summary view if it is missing."""
    if warehouse.stored(FACT_SALES).notes().get(LOAD_ID) != _get_staged_load_id(
        warehouse
    ):
        build_fact(warehouse)
    if SALES_SUMMARY not in warehouse.views():
        create_summary_view(warehouse)


def build_from_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Build all three layers from typed sales records."""
    stage_sales(warehouse, sales_df)
    finish_build(warehouse)


def build_from_delivery(
    warehouse: Warehouse, lines: DataFrame, *, strict: bool = False
) -> None:
    """Build or reload all three layers from a CSV delivery, preserving grants and row policies."""
    load_delivery(warehouse, lines, strict=strict)
    finish_build(warehouse)


def publish_reports(warehouse: Warehouse) -> None:
    """Write the build reports: table row counts and layouts, sales by region, and the top five sales groups."""
    warehouse.report("load").replace(warehouse.describe([STAGED_SALES, FACT_SALES]))
    warehouse.report("sales_by_region").replace(
        reports.build_regional_report(warehouse.table(FACT_SALES))
    )
    warehouse.report("top_sales_groups").replace(
        reports.get_top_groups(warehouse.table(SALES_SUMMARY))
    )
