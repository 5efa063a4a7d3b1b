"""Streaming jobs for sales, CSV files and corrections. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import FACT_SALES
from tillhouse.operators import delivery
from tillhouse.operators.corrections import compute_summary_deltas, unusable_corrections
from tillhouse.operators.fact import price_sales, to_fact
from tillhouse.operators.reports import aggregate_sales_by
from tillhouse.session import session_setting
from tillhouse.sources.csv_files import number_lines, with_file_metadata
from tillhouse.sources.folders import folder_name
from tillhouse.sources.stored_table import BY_DAY_AND_REGION, StoredTable
from tillhouse.streaming.batches import Batch, Trigger, start
from tillhouse.warehouse import upkeep
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.reader import Reader
from tillhouse.warehouse.summaries import MaterializedSummary

_DAILY_STATE_PARTITIONS = 8


def _ingest(warehouse: Warehouse, batch: Batch, lines: DataFrame) -> None:
    valid_df, invalid_df = delivery.split_by_validity(delivery.validate_records(lines))
    fact_table = warehouse.stored(FACT_SALES, BY_DAY_AND_REGION)
    batch.append_to(warehouse.report("quarantine"), invalid_df)
    batch.append_to(fact_table, to_fact(valid_df.drop("file_id")))


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Append valid records from streamed CSV lines to the fact table, and invalid ones to the ``quarantine`` report.

    All lines of a file must arrive in the same batch.
    """
    return start(
        warehouse,
        "csv_lines",
        lines,
        lambda batch: _ingest(warehouse, batch, batch.rows),
        trigger,
    )


def ingest_files(
    warehouse: Warehouse, input_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Like :func:`ingest_lines`, but for CSV files arriving in ``input_dir``."""
    raw_lines = with_file_metadata(warehouse.spark.readStream.text(input_dir))
    return start(
        warehouse,
        "csv_files",
        raw_lines,
        lambda b: _ingest(warehouse, b, number_lines(b.rows)),
        trigger,
    )


def live_summary(warehouse: Warehouse) -> MaterializedSummary:
    """Return the additive summary maintained by :func:`maintain_summary`."""
    return MaterializedSummary(warehouse, "live_summary")


def maintain_summary(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the materialized summary with each batch of sales.

    Group cardinality grows with the number of sellers, so state is kept in the table itself instead of in memory.
    """
    summary = live_summary(warehouse)

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(summary.table):
            summary.refresh(
                compute_summary_deltas(price_sales(batch.rows)), batch.notes
            )

    return start(warehouse, "sales_summary", sales, process_batch, trigger)


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Merge each batch of corrections into the fact table; an older change never overwrites a newer one.

    The checkpoint is scoped to one build of the fact table. After a rebuild, the stream restarts from the beginning.
    """

    def process_batch(batch: Batch) -> None:
        write_fn = batch.append_to if batch.number else batch.replace
        write_fn(
            warehouse.report("unusable_corrections"), unusable_corrections(batch.rows)
        )
        upkeep.merge_corrections(warehouse, batch.rows)

    return start(
        warehouse,
        f"corrections_{upkeep.build_id(warehouse)}",
        corrections,
        process_batch,
        trigger,
    )


def daily_totals(warehouse: Warehouse, principal: str) -> StoredTable:
    """Return the table maintained by :func:`maintain_daily_totals` for a principal."""
    return warehouse.report(f"daily_totals/{folder_name(principal)}")


def maintain_daily_totals(
    warehouse: Warehouse, principal: str, sales: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain totals by day and region for the streamed sales visible to ``principal``.

    Grants and policies are read once at startup; ``AccessDenied`` is raised if the required grants are
    missing. Row-level security is applied before rows reach the streaming state, whose size is
    bounded by the number of days and regions.
    """
    reader = Reader(
        principal,
        {FACT_SALES: price_sales(sales)},
        {},
        warehouse.grants(),
        warehouse.policies(),
    )
    totals = aggregate_sales_by(reader.table(FACT_SALES), "sale_date", "region")
    table = daily_totals(warehouse, principal)
    stream_name = f"daily_totals/{folder_name(principal)}"
    # Use few shuffle partitions: the state is small, and every batch commits every state store partition.
    with session_setting(
        warehouse.spark, "spark.sql.shuffle.partitions", _DAILY_STATE_PARTITIONS
    ):
        return start(
            warehouse,
            stream_name,
            totals,
            lambda batch: table.replace(batch.rows),
            trigger,
            "complete",
        )
