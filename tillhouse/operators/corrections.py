"""Corrections for late-arriving sales, restatements and cancellations.

The latest correction for a sale id deletes every row with that id; an upsert then inserts the new row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import mean_sql, coalesce_zero
from tillhouse.model import SALE_COLUMNS, SUMMARY_KEY
from tillhouse.operators.fact import price_sales
from tillhouse.operators.reports import state_merge_aggregates
from tillhouse.plans.groups import first_rows, newest_first
from tillhouse.plans.joins import SparseLookup, lookup_join
from tillhouse.plans.scratch import checkpoint

UPSERT, DELETE = "upsert", "delete"
STAMP_COLUMNS = ("sale_id", "changed_at", "change_id")


def _is_valid_correction() -> Column:
    return F.col("sale_id").isNotNull() & F.coalesce(
        F.col("change_type").isin(UPSERT, DELETE), F.lit(False)
    )


def unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections with a null sale id or unknown change type. ``reason`` names the invalid column."""
    reason = F.when(F.col("sale_id").isNull(), "sale_id").otherwise("change_type")
    return corrections.filter(~_is_valid_correction()).withColumn("reason", reason)


class LatestCorrections:
    """The latest valid correction for each sale id.

    ``applied`` holds the versions (``STAMP_COLUMNS``) of previously merged corrections. A correction that is not
    newer than its sale's applied version is ignored, so stale and duplicate deliveries have no effect. Only the
    versions of the sales being corrected are ranked.
    """

    def __init__(self, corrections: DataFrame, applied: DataFrame | None = None):
        candidates = corrections.filter(_is_valid_correction())
        if applied is not None:
            prior_versions = lookup_join(
                applied,
                candidates.select("sale_id").distinct(),
                ["sale_id"],
                "left_semi",
            )
            candidates = candidates.unionByName(
                prior_versions, allowMissingColumns=True
            )
        # An applied version has a null change type, so it sorts before a redelivery of the same correction.
        order = [*newest_first(), F.asc_nulls_first("change_type")]
        self.changes = checkpoint(
            first_rows(candidates, ["sale_id"], order)
            .filter(_is_valid_correction())
            .drop("place")
        )
        self._ids = SparseLookup(
            self.changes.select("sale_id", F.lit(True).alias("is_removed")), ["sale_id"]
        )

    def in_id_range(self) -> Column:
        """Return a range predicate covering all corrected sale ids, so scans can skip row groups outside it."""
        min_id, max_id = self.changes.agg(F.min("sale_id"), F.max("sale_id")).collect()[
            0
        ]
        return F.col("sale_id").between(min_id, max_id)

    def added(self) -> DataFrame:
        """Return the upserted sales, each with its ``change_id``."""
        return self.changes.filter(F.col("change_type") == UPSERT).select(
            *SALE_COLUMNS, "change_id"
        )

    def removed(self, df: DataFrame) -> DataFrame:
        """Return the rows that a correction replaces or deletes."""
        return self._ids.join(df, "left_semi")

    def kept(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unaffected rows in two parts: those found without a shuffle, and the few that required one."""
        return self._ids.unmatched(df)

    def marked(self, df: DataFrame) -> DataFrame:
        """Add an ``is_removed`` flag that is true for the rows returned by :meth:`removed` and null otherwise."""
        return self._ids.join(df)


def reconcile(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts between staging and the corrected fact table, per region."""
    latest = LatestCorrections(corrections)
    old = latest.marked(
        price_sales(staged).select("sale_id", "region", "total")
    ).withColumn("is_added", F.lit(False))
    new = price_sales(latest.added()).select(
        "region", "total", F.lit(True).alias("is_added")
    )
    filters = {
        "staged": ~F.col("is_added"),
        "removed": F.col("is_removed"),
        "added": F.col("is_added"),
        "fact": F.col("is_removed").isNull(),
    }
    counts = [
        F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"{name}_rows")
        for name, cond in filters.items()
    ]
    amounts = [
        coalesce_zero(F.sum(F.when(cond, F.col("amount")))).alias(f"{name}_amount")
        for name, cond in filters.items()
    ]
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("region", "is_added", "is_removed")
        .agg(F.count("*").alias("n"), F.sum("total").alias("amount"))
        .groupBy("region")
        .agg(*counts, *amounts)
    )


def compute_summary_deltas(
    added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute the net change in each summary group's counts and amount from added and removed fact rows."""
    row_deltas = added.select(*SUMMARY_KEY, "total", F.lit(1).alias("sign"))
    if removed is not None:
        row_deltas = row_deltas.union(
            removed.select(*SUMMARY_KEY, -F.col("total"), F.lit(-1))
        )
    return row_deltas.groupBy(*SUMMARY_KEY).agg(
        F.sum("sign").alias("num_sales"),
        F.sum("total").alias("total_sold"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0)).alias(
            "num_totals"
        ),
    )


def apply_deltas(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge deltas into the additive summary and return each group's new row and ``status``.

    The status is ``created``, ``removed`` (no sales remain), ``updated``, or null if the serving-layer
    values are unchanged.
    """
    combined = state.withColumn("is_old", F.lit(True)).unionByName(
        deltas.withColumn("is_old", F.lit(False))
    )
    measures = ("num_sales", "total_sold", "num_totals")
    old_measures = [
        F.max(F.when(F.col("is_old"), F.col(name))).alias(f"old_{name}")
        for name in measures
    ]
    merged = combined.groupBy(*SUMMARY_KEY).agg(
        *state_merge_aggregates(), *old_measures
    )
    is_unchanged = (
        (F.col("num_sales") == F.col("old_num_sales"))
        & F.col("total_sold").eqNullSafe(F.col("old_total_sold"))
        & F.expr(
            f"{mean_sql('total_sold', 'num_totals')} <=> {mean_sql('old_total_sold', 'old_num_totals')}"
        )
    )
    status = (
        F.when(F.col("old_num_sales").isNull(), "created")
        .when(F.col("num_sales") == 0, "removed")
        .when(~is_unchanged, "updated")
    )
    return merged.select(*SUMMARY_KEY, *measures, status.alias("status"))
