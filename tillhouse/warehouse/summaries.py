"""A materialized sales summary that is refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import SUMMARY_KEY
from tillhouse.operators.corrections import apply_deltas
from tillhouse.plans.joins import Lookup
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.bucketed_table import BucketedTable, AffectedRows
from tillhouse.sources.stored_table import Notes
from tillhouse.warehouse.catalog import Warehouse


class MaterializedSummary(BucketedTable):
    """The sales summary stored as additive aggregates, partitioned by a hash bucket of the grouping key."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.state(name), SUMMARY_KEY)

    def refresh(self, deltas_df: DataFrame, notes: Notes | None = None) -> DataFrame:
        """Merge deltas into the summary and return the changed groups with their ``status``.

        Only affected buckets are read and rewritten, and only affected groups are re-aggregated. If many groups
        change across all buckets, the whole summary is re-aggregated, which shuffles less than filtering for them.
        """
        delta_lookup = Lookup(deltas_df)
        affected_rows = AffectedRows(self, delta_lookup, deltas_df.schema)
        target = (
            self
            if self.is_bucketed() and affected_rows.are_everywhere()
            else affected_rows
        )
        updated_df = checkpoint(apply_deltas(target.read(), delta_lookup.table))
        target.replace(updated_df.filter(F.col("num_sales") > 0).drop("status"), notes)
        return updated_df.filter(F.col("status").isNotNull())
