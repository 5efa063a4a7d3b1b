"""Skew-resistant ordered operations within groups that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quote_name
from tillhouse.plans.joins import Lookup, lookup_join, rows_per_task, deterministic_salt
from tillhouse.plans.scratch import checkpoint


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``limit``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def newest_first() -> list[Column]:
    """Return the sort order for changes: latest ``changed_at`` first, with ties broken by highest ``change_id``."""
    return [F.desc("changed_at"), F.desc("change_id")]


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``changes``, keeping the latest change for each key."""
    return first_rows(changes, keys, newest_first()).drop("place")


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute a distributed prefix sum over each group, in ascending ``order_by`` order.

    ``order_by`` must uniquely identify the rows within a group. Adds three columns:

    - ``position``: the running sum of ``weight``, or the row number if there is no weight;
    - ``group_size``: the group's last position;
    - ``following``: the next row's value of the first ``order_by`` column, or null for the last row.

    The rows are range-partitioned and each partition is processed independently. Only one summary row
    per group and partition is joined back, and only for the few groups that span partitions.
    """
    weighted_df = df.withColumn("_weight", F.lit(1) if weight is None else weight)
    partitioned_df = checkpoint(
        weighted_df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]

    group_window = Window.partitionBy(*keys)
    ordered_group_window = group_window.orderBy("_range")
    range_offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_size"), F.min(order_by[0]).alias("_head"))
        .select(
            *range_keys,
            (F.sum("_size").over(ordered_group_window) - F.col("_size")).alias(
                "_before"
            ),
            F.lead("_head").over(ordered_group_window).alias("_next_head"),
            F.sum("_size").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_ranges"),
        )
        .filter(F.col("_ranges") > 1)
    )

    range_window = Window.partitionBy(*range_keys)
    ordered_range_window = range_window.orderBy(*order_by)
    return lookup_join(
        partitioned_df, range_offsets, range_keys, null_safe=True
    ).select(
        *df.columns,
        (
            F.sum("_weight").over(ordered_range_window)
            + F.coalesce("_before", F.lit(0))
        ).alias("position"),
        F.coalesce("_total", F.sum("_weight").over(range_window)).alias("group_size"),
        F.coalesce(F.lead(order_by[0]).over(ordered_range_window), "_next_head").alias(
            "following"
        ),
    )


def repartition_by_group(df: DataFrame, key: str) -> DataFrame:
    """Repartition so that each partition holds at most one value of ``key``. Large groups get several partitions.

    The groups are counted first, so ``df`` is read twice.
    """
    keyed_df = df.withColumn("_group", F.col(quote_name(key)))
    task_counts = checkpoint(
        keyed_df.groupBy("_group").agg(
            F.ceil(F.count("*") / rows_per_task(df)).alias("_tasks")
        )
    )
    cumulative_counts = scan_groups(task_counts, [], ["_group"], F.col("_tasks"))
    end_offsets = Lookup(
        cumulative_counts.select("_group", "_tasks", F.col("position").alias("_end"))
    )
    num_partitions = end_offsets.table.agg(F.max("_end")).first()[0] or 1
    partition_id = (F.col("_end") - 1 - deterministic_salt(df, F.col("_tasks"))).cast(
        "int"
    )
    partitioned_df = (
        end_offsets.join(keyed_df, ["_group"], null_safe=True)
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
    )
    return partitioned_df.select(*map(quote_name, df.columns))
