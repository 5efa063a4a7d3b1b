"""Idempotent micro-batch writes to stored tables, for exactly-once processing.

After a failure, Spark retries a batch with the same batch ID. Each table commits the last processed
batch ID in the same version as the batch's rows, and skips batches it has already committed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.plans.joins import Lookup
from tillhouse.sources.bucketed_table import BucketedTable, AffectedRows
from tillhouse.sources.stored_table import Notes, StoredTable
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.upkeep import compact_if_fragmented

Trigger = Mapping[str, bool | str] | None


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a stream."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> Notes:
        return {f"last_batch_of_{self.stream_id}": self.number}

    def is_new_to(self, table: StoredTable) -> bool:
        return table.notes().get(f"last_batch_of_{self.stream_id}", -1) < self.number

    def append_to(self, table: StoredTable, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(df, notes=self.notes)
            compact_if_fragmented(table)

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.replace(df, notes=self.notes)

    def merge_into(
        self,
        table: StoredTable,
        schema: StructType,
        key_cols: Sequence[str],
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes``, replacing the rows that match on ``key_cols`` with ``merge_fn(matched, changes)``.

        A table that is not hash-bucketed yet is fully rewritten once. Later batches rewrite only the affected buckets.
        """
        if not self.is_new_to(table):
            return
        target = BucketedTable(table, key_cols)
        if target.is_bucketed():
            affected_rows = AffectedRows(
                target, Lookup(changes.select(*key_cols).distinct()), schema
            )
            affected_rows.replace(merge_fn(affected_rows.read(), changes), self.notes)
        else:
            target.replace(merge_fn(table.read_or_empty(schema), changes), self.notes)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    on_batch: Callable[[Batch], None],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse's checkpoint for ``name`` if there is one.

    By default it processes all available data and then stops, which suits scheduled runs. Pass
    ``{"processingTime": "1 minute"}`` as ``trigger`` to keep it running.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batches from a new checkpoint are not mistaken for retries.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        on_batch(Batch(batch_df, query_id or name, batch_id))

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/streams/{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
