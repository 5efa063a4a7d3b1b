"""Reports on the data visible under grants and row policies, computed for all principals at once.

A row is visible to a reader if it matches any policy assigned to that reader. Tables without policies
are unfiltered. Policies apply on top of grants and never replace them.
"""

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import utc_day
from tillhouse.model import ALLOWED, ANALYST, DENIED, ERROR, FACT_SALES, get_layer
from tillhouse.operators.grants import get_readers, resolve_permissions
from tillhouse.operators.policies import explode_grantees, get_table_policies
from tillhouse.operators.predicates import PredicateIndex
from tillhouse.operators.reports import sale_measures
from tillhouse.operators.visibility import (
    Cells,
    with_audience,
    get_principal_predicates,
    build_index_and_audiences,
    get_predicate_schema,
)
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

log = logging.getLogger(__name__)


def compare_principals(
    fact: DataFrame,
    grants: DataFrame,
    policies: DataFrame,
    keys: Sequence[str] = ("region",),
    table: str = FACT_SALES,
) -> DataFrame:
    """Aggregate the sales visible to each reader of the table by ``keys``."""
    index, viewers = build_index_and_audiences(
        get_readers(grants, get_layer(table)), get_table_policies(policies, table), fact
    )
    return Cells.of_rows(fact, index, keys, sale_measures()).per_viewer(viewers)


def count_rows_per_principal(
    principals: DataFrame,
    table_df: DataFrame,
    table: str,
    keys_by_object: Mapping[str, Sequence[str]],
    grants: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Count the rows visible to each principal in a table or its aggregate views.

    ``keys_by_object`` maps each object name to its grouping columns, which are empty for the table itself.
    Returns one row per principal and ``object_name`` with the ``outcome`` and a ``row_count``, null unless allowed.
    If the table cannot be read, the outcome is ``error`` for principals with the required grants.
    """
    readable_layers = F.col("readable")
    object_name = F.col("object_name")
    has_access = (
        F.col("can_run_jobs")
        & F.array_contains(readable_layers, get_layer(table))
        & F.array_contains(readable_layers, F.substring_index(object_name, ".", 1))
    )
    access_checks = (
        principals.join(resolve_permissions(grants), "principal", "left")
        .withColumn("object_name", F.explode(F.lit(list(keys_by_object))))
        .select(
            *principals.columns,
            object_name,
            F.when(has_access, ALLOWED).otherwise(DENIED).alias("outcome"),
        )
    )
    is_allowed = F.col("outcome") == ALLOWED
    try:
        counts = _with_row_counts(
            access_checks, table_df, keys_by_object, get_table_policies(policies, table)
        )
    except (PySparkException, Py4JJavaError) as exc:
        log.warning("%s cannot be read: %s", table, exc)
        counts = access_checks.withColumns(
            {
                "outcome": F.when(is_allowed, ERROR).otherwise(DENIED),
                "row_count": F.lit(None),
            }
        )
    row_count = F.when(is_allowed, F.coalesce("row_count", F.lit(0))).cast("bigint")
    return counts.select(*access_checks.columns, row_count.alias("row_count"))


def _with_row_counts(
    access_checks: DataFrame,
    table_df: DataFrame,
    keys_by_object: Mapping[str, Sequence[str]],
    policies: DataFrame,
) -> DataFrame:
    if policies.isEmpty():
        row_counts = [
            (table_df.select(*keys).distinct() if keys else table_df).count()
            for keys in keys_by_object.values()
        ]
        return access_checks.withColumn(
            "row_count",
            F.map_from_arrays(F.lit([*keys_by_object]), F.lit(row_counts))[
                F.col("object_name")
            ],
        )
    index, viewers = build_index_and_audiences(access_checks, policies, table_df)
    return Cells.of_objects(table_df, index, keys_by_object).per_viewer(viewers, "left")


def replay_reads(
    reads: DataFrame,
    fact: DataFrame,
    grants: DataFrame,
    policies: DataFrame,
    table: str = FACT_SALES,
) -> DataFrame:
    """For each logged read of the table, aggregate the visible sales dated on or before the day of the read.

    Running totals are computed once per audience and day, then joined to the reads, so the number of
    totals per audience is bounded by the date range.
    """
    index, viewers = build_index_and_audiences(
        get_readers(grants, get_layer(table)), get_table_policies(policies, table), fact
    )
    distinct_reads = (
        reads.filter((F.col("object_name") == table) & F.col("principal").isNotNull())
        .select("request_id", "principal", utc_day("requested_at").alias("sale_date"))
        .distinct()
    )
    requests = checkpoint(lookup_join(distinct_reads, viewers, ["principal"]))
    request_dates = (
        requests.filter(F.col("audience").isNotNull())
        .select("audience", "sale_date")
        .distinct()
    )

    cells = Cells.of_rows(
        fact.filter(F.col("sale_date").isNotNull()),
        index,
        ["sale_date"],
        sale_measures(),
    )
    cumulative_window = Window.partitionBy("audience").orderBy("sale_date")
    running_totals = (
        cells.per_audience(request_dates)
        .unionByName(
            request_dates.withColumn("is_asked", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "audience",
            "sale_date",
            "is_asked",
            F.coalesce(F.sum("num_sales").over(cumulative_window), F.lit(0)).alias(
                "row_count"
            ),
            coalesce_zero(F.sum("total_sold").over(cumulative_window)).alias(
                "total_sold"
            ),
        )
        .filter("is_asked")
    )
    outcome = F.when(F.col("audience").isNull(), DENIED).otherwise(ALLOWED)
    return lookup_join(requests, running_totals, ["audience", "sale_date"]).select(
        "request_id", "principal", outcome.alias("outcome"), "row_count", "total_sold"
    )


def compute_change_impact(
    fact: DataFrame,
    grants: DataFrame,
    before: DataFrame,
    after: DataFrame,
    table: str = FACT_SALES,
) -> DataFrame:
    """Count the rows each reader gains and loses when the ``after`` policies replace the ``before`` policies.

    Only three counts are needed: the rows visible before, after and in their union ("either").
    Rows gained are ``either - before``, and rows lost are ``either - after``.
    """
    readers = checkpoint(get_readers(grants, get_layer(table)))
    before, after = (
        get_principal_predicates(readers, get_table_policies(policies, table))
        for policies in (before, checkpoint(after))
    )
    index = PredicateIndex(before.unionByName(after), get_predicate_schema(fact))
    readers = with_audience(readers, before, index).withColumnRenamed(
        "audience", "before"
    )
    readers = with_audience(readers, after, index).withColumnRenamed(
        "audience", "after"
    )
    scenarios = ["before", "after", "either"]
    viewers = (
        readers.filter(F.col("before") != F.col("after"))
        .withColumn("either", F.sort_array(F.array_union("before", "after")))
        .unpivot("principal", scenarios, "moment", "audience")
    )
    before_count, after_count, union_count = (
        F.sum(F.when(F.col("moment") == scenario, F.col("row_count")).otherwise(0))
        for scenario in scenarios
    )
    return (
        Cells.of_rows(fact, index)
        .per_viewer(viewers)
        .groupBy("principal")
        .agg(
            before_count.alias("rows_before"),
            after_count.alias("rows_after"),
            (union_count - before_count).alias("rows_gained"),
            (union_count - after_count).alias("rows_lost"),
        )
        .filter((F.col("rows_gained") > 0) | (F.col("rows_lost") > 0))
    )


def find_predicate_overlaps(
    fact: DataFrame, policies: DataFrame, table: str = FACT_SALES
) -> DataFrame:
    """Find pairs of a table's predicates that match a common row, and classify their overlap on the actual data.

    Pairs are generated from the aggregated cells, so their number does not grow with the row count.
    """
    index = PredicateIndex(
        get_table_policies(policies, table), get_predicate_schema(fact)
    )
    overlaps = checkpoint(
        Cells.of_rows(fact, index)
        .table.withColumn("id_a", F.explode("admitted_by"))
        .withColumn("id_b", F.explode("admitted_by"))
        .groupBy("id_a", "id_b")
        .agg(F.sum("row_count").alias("rows_both"))
    )
    self_pairs = overlaps.filter(F.col("id_a") == F.col("id_b")).select(
        F.col("id_a").alias("predicate_id"), "rows_both"
    )
    match_counts = self_pairs.join(index.table, "predicate_id")
    for side in "ab":
        overlaps = lookup_join(
            overlaps,
            match_counts.toDF(f"id_{side}", f"rows_{side}", f"predicate_{side}"),
            [f"id_{side}"],
            "inner",
        )
    a_in_b = F.col("rows_both") == F.col("rows_a")
    b_in_a = F.col("rows_both") == F.col("rows_b")
    relation = (
        F.when(a_in_b & b_in_a, "same")
        .when(a_in_b, "a_in_b")
        .when(b_in_a, "b_in_a")
        .otherwise("partial")
    )
    return overlaps.filter(F.col("predicate_a") < F.col("predicate_b")).select(
        "predicate_a",
        "predicate_b",
        "rows_a",
        "rows_b",
        "rows_both",
        relation.alias("relation"),
    )


def compute_row_exposure(
    fact: DataFrame,
    grants: DataFrame,
    policies: DataFrame,
    keys: Sequence[str] = ("region",),
    table: str = FACT_SALES,
) -> DataFrame:
    """Count each group's sales by the number of readers who can see them, including sales with no readers."""
    index, viewers = build_index_and_audiences(
        get_readers(grants, get_layer(table)), get_table_policies(policies, table), fact
    )
    cells = Cells.of_rows(fact, index, keys).with_viewer_counts(viewers)
    return cells.groupBy(*keys, "num_readers").agg(
        F.sum("row_count").alias("num_sales")
    )


def find_redundant_policies(
    fact: DataFrame, policies: DataFrame, table: str = FACT_SALES
) -> DataFrame:
    """Find (principal, policy) pairs where the policy adds no rows beyond the principal's other policies.

    Each pair is evaluated with all others in place, so two policies that match the same rows are both reported.
    """
    assignments = explode_grantees(
        get_table_policies(policies, table).select(
            "policy_id", "grantees", "filter_predicate"
        )
    )
    assignments = checkpoint(assignments.distinct())
    index = PredicateIndex(assignments, get_predicate_schema(fact))
    cells = Cells.of_rows(fact, index)
    viewers = checkpoint(
        with_audience(assignments.select("principal").distinct(), assignments, index)
    )
    assigned_once = (
        assignments.groupBy("principal", "filter_predicate")
        .count()
        .filter(F.col("count") == 1)
    )
    essential = lookup_join(
        cells.essential_predicates(viewers), index.table, ["predicate_id"]
    )
    required = lookup_join(viewers, essential, ["audience"], "inner").join(
        assigned_once, ["principal", "filter_predicate"]
    )
    match_counts = lookup_join(cells.per_predicate(), index.table, ["predicate_id"])
    redundant = assignments.join(
        required, ["principal", "filter_predicate"], "left_anti"
    )
    return lookup_join(redundant, match_counts, ["filter_predicate"]).select(
        "principal",
        "policy_id",
        "filter_predicate",
        F.coalesce("row_count", F.lit(0)).alias("rows_admitted"),
    )


def find_out_of_region_policies(
    fact: DataFrame, accounts: DataFrame, policies: DataFrame, table: str = FACT_SALES
) -> DataFrame:
    """Find each analyst's policies that match rows outside their home region, counted in ``rows_outside``.

    Rows are counted once per predicate and region. The home region's count is then subtracted from the predicate's total.
    """
    analysts = accounts.filter(F.col("profile") == ANALYST).select(
        "principal", F.col("home_region").alias("region")
    )
    assignments = explode_grantees(
        get_table_policies(policies, table).select(
            "policy_id", "grantees", "filter_predicate"
        )
    )
    assignments = checkpoint(assignments.join(analysts, "principal").distinct())
    index = PredicateIndex(assignments, get_predicate_schema(fact))
    region_counts = checkpoint(
        lookup_join(
            Cells.of_rows(fact, index, ["region"]).per_predicate(),
            index.table,
            ["predicate_id"],
        )
    )
    totals = region_counts.groupBy("filter_predicate").agg(
        F.sum("row_count").alias("total")
    )
    counts = lookup_join(
        lookup_join(assignments, totals, ["filter_predicate"], "inner"),
        region_counts,
        ["filter_predicate", "region"],
    )
    rows_outside = F.col("total") - F.coalesce("row_count", F.lit(0))
    return counts.filter(rows_outside > 0).select(
        "principal", "policy_id", rows_outside.alias("rows_outside")
    )
