"""Resolve direct and transitive view dependencies.

Both graph traversals double the known path length in each iteration, so views nested ``d`` deep take
about ``log2(d)`` joins. The graph stays in DataFrames and may contain cycles and dangling references.
Both sides of those joins grow with the catalog, so the size of each is measured, and paths through a
heavily referenced object are salted according to their fan-out.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.joins import Lookup, lookup_join
from tillhouse.plans.scratch import checkpoint

OK = "ok"
MISSING_INPUT = "missing_input"
CYCLE = "cycle"

# A convergence check costs as much as an iteration, so it is skipped until paths reach this length.
_TYPICAL_DEPTH = 16


def get_direct_dependencies(catalog: DataFrame) -> DataFrame:
    """Return ``object_name`` and ``input_name`` for each distinct object that a view references directly."""
    return (
        catalog.filter(F.col("kind") == "view")
        .select(
            "object_name", F.explode(F.array_distinct("depends_on")).alias("input_name")
        )
        .filter(F.col("input_name").isNotNull())
    )


def resolve_read_requirements(catalog: DataFrame) -> DataFrame:
    """Return each object's read requirements, covering the object and its transitive dependencies.

    - ``layers``: their distinct layers;
    - ``status``: ``missing_input`` if one is not in the catalog, else ``cycle`` if a view among them
      depends on itself, else ``ok``;
    - ``build_level``: for an ``ok`` object, the length of its longest dependency chain.

    The full transitive closure is never materialized. Each row is either an unresolved path, which
    ends in an ``input_name``, or a resolved one, which holds the ``layer`` reached (null for a missing object).
    """
    null_string = F.lit(None).cast("string")
    paths = (
        catalog.select("object_name", null_string, "layer", F.lit(0), F.lit(0))
        .union(
            get_direct_dependencies(catalog).select(
                "*", null_string, F.lit(1), F.lit(1)
            )
        )
        .toDF("object_name", "input_name", "layer", "nearest", "farthest")
    )
    has_unresolved = F.bool_or(_is_unresolved())
    has_missing = F.bool_or(~_is_unresolved() & F.col("layer").isNull())
    status = (
        F.when(has_missing, MISSING_INPUT).when(has_unresolved, CYCLE).otherwise(OK)
    )
    # The depth at which an object was fully resolved or, if unresolved, last reached a new layer or missing input.
    last_change_depth = F.when(
        has_unresolved, F.max(F.when(~_is_unresolved(), F.col("nearest")))
    ).otherwise(F.max("farthest"))
    for max_depth in _doubling_spans():
        paths = checkpoint(_extend_paths(paths))
        if max_depth < _TYPICAL_DEPTH:
            continue
        requirements = checkpoint(
            paths.groupBy("object_name").agg(
                F.sort_array(F.collect_set("layer")).alias("layers"),
                status.alias("status"),
                F.when(status == OK, F.max("farthest")).alias("build_level"),
                last_change_depth.alias("last_news"),
            )
        )
        # If no object changed at the last depth, the traversal has converged: all unresolved paths are cyclic.
        if requirements.filter(F.col("last_news") == max_depth - 1).isEmpty():
            return requirements.drop("last_news")


def _is_unresolved() -> Column:
    return F.col("input_name").isNotNull()


def _doubling_spans() -> Iterator[int]:
    return (2**power for power in count(1))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with all known paths that start at its endpoint."""
    next_paths = paths.toDF(
        "input_name", "next_input", "next_layer", "next_nearest", "next_farthest"
    )
    lengths = [
        F.col(name) + F.coalesce(f"next_{name}", F.lit(0))
        for name in ("nearest", "farthest")
    ]
    extended = lookup_join(paths.filter(_is_unresolved()), next_paths, ["input_name"])
    return (
        paths.filter(~_is_unresolved())
        .union(extended.select("object_name", "next_input", "next_layer", *lengths))
        .groupBy("object_name", "input_name", "layer")
        .agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"))
    )


def get_transitive_dependencies(catalog: DataFrame) -> DataFrame:
    """Return ``view_name``, ``input_name`` and the shortest ``distance`` for each view's transitive dependencies.

    Any shortest path longer than those found so far starts with a shortest path of exactly the
    current maximum length, so only that frontier is extended.
    """
    paths = (
        get_direct_dependencies(catalog)
        .toDF("view_name", "input_name")
        .withColumn("distance", F.lit(1))
    )
    for max_depth in _doubling_spans():
        frontier = paths.filter(F.col("distance") == max_depth // 2)
        if frontier.isEmpty():
            return paths
        next_paths = paths.toDF("input_name", "next_input", "next_distance")
        extended = lookup_join(frontier, next_paths, ["input_name"], "inner").select(
            "view_name", "next_input", F.col("distance") + F.col("next_distance")
        )
        shortest = (
            paths.union(extended)
            .groupBy("view_name", "input_name")
            .agg(F.min("distance").alias("distance"))
        )
        paths = checkpoint(shortest)


def build_view_lineage(catalog: DataFrame) -> DataFrame:
    """Return :func:`get_transitive_dependencies` with each input's kind (``missing`` if unknown) and layer."""
    inputs = catalog.select(F.col("object_name").alias("input_name"), "kind", "layer")
    return lookup_join(
        get_transitive_dependencies(catalog), inputs, ["input_name"]
    ).select(
        "view_name",
        "input_name",
        "distance",
        F.coalesce("kind", F.lit("missing")).alias("input_kind"),
        F.col("layer").alias("input_layer"),
    )


def compute_table_impact(catalog: DataFrame, reads: DataFrame) -> DataFrame:
    """Count each table's downstream views, and the requests and principals that read the table or those views.

    Reads are pre-aggregated by object and principal before they fan out to the upstream tables.
    """
    tables = catalog.filter(F.col("kind") == "table").select(
        F.col("object_name").alias("table_name")
    )
    lineage = (
        get_transitive_dependencies(catalog)
        .select("input_name", "view_name")
        .toDF("table_name", "object_name")
    )
    self_edges = tables.withColumn("object_name", F.col("table_name"))
    upstream_tables = Lookup(
        self_edges.union(lookup_join(lineage, tables, ["table_name"], "left_semi"))
    )

    distinct_reads = reads.select("request_id", "object_name", "principal").distinct()
    read_counts = distinct_reads.groupBy("object_name", "principal").count()
    is_view = (F.col("object_name") != F.col("table_name")).alias("is_view")
    return (
        upstream_tables.join(read_counts, ["object_name"], "inner")
        .unionByName(
            upstream_tables.table.select("table_name", is_view),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            F.count_if("is_view").alias("num_views"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("num_requests"),
            F.count_distinct("principal").alias("num_principals"),
        )
    )
