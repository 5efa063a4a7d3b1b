"""Deduplication of redelivered events, however late they arrive, without unbounded streaming state."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.functions.times import utc_day
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.stored_table import Layout, collect_partition_values
from tillhouse.streaming.batches import Batch
from tillhouse.warehouse.catalog import Warehouse

EVENT_DAY = "event_day"


class EventLog:
    """A deduplicated event table, partitioned by the UTC date of ``requested_at``.

    A redelivered event is an exact duplicate, so it falls in the same partition. Each batch is therefore
    checked only against the partitions it touches, and needs no watermark that would drop late events.
    """

    def __init__(self, warehouse: Warehouse, name: str, id_column: str):
        self.table = warehouse.state(name, Layout(EVENT_DAY))
        self._id = id_column

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that are not yet in the log."""
        events = events.distinct()
        if self.table.exists():
            logged_events = self.table.read(
                collect_partition_values(events, utc_day("requested_at"))
            )
            events = events.join(logged_events.select(self._id), self._id, "left_anti")
        return checkpoint(events)

    def record(self, batch: Batch, events: DataFrame) -> None:
        """Append events to the log. Call this last, so a retried batch does not drop them as duplicates."""
        batch.append_to(
            self.table, events.withColumn(EVENT_DAY, utc_day("requested_at"))
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the logged events, optionally limited to the given date partitions."""
        return self.table.read(days).drop(EVENT_DAY)
