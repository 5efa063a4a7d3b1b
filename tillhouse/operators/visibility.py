"""Compute row-level security visibility for all principals in a single table scan.

A cross join of rows and principals does not scale, so both sides are reduced first:

- rows that match the same predicates are aggregated into one *cell*;
- principals that are granted the same predicates form one *audience*.

Cells are not joined directly to audiences either. An audience's visible rows are split into disjoint *terms*:
the rows matching its broadest predicate, those matching the next but not the first, and so on. Many audiences
share a term, so cells are aggregated once per distinct term, and the term totals are then summed per audience.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.model import COARSE_COLUMNS
from tillhouse.operators.fact import with_total
from tillhouse.operators.policies import explode_grantees
from tillhouse.operators.predicates import (
    PredicateIndex,
    any_of,
    matches_predicate,
    matched_predicate_ids,
    collect_predicates,
    filter_valid_predicates,
)
from tillhouse.plans.joins import Lookup, lookup_join
from tillhouse.plans.scratch import checkpoint

# A term is the set of rows that match `predicate_id` and none of the excluded predicates in `rivals`.
_TERM_KEY = ("predicate_id", "rivals")


def get_predicate_schema(df: DataFrame) -> StructType:
    """Return the schema a policy may reference: the table's columns and the net total, excluding audit columns."""
    return StructType(
        [field for field in with_total(df).schema if not field.name.startswith("_")]
    )


def filter_visible_rows(
    df: DataFrame, policies: DataFrame, principal: str
) -> DataFrame:
    """Filter a batch or streaming table to the rows that its ``policies`` make visible to ``principal``.

    All of the principal's predicates are combined into a single filter, which Spark pushes down to the scan.
    """
    # Collapse other principals' policies into a single FALSE so the table is still known to have policies.
    granted = F.coalesce(
        F.when(F.array_contains("grantees", principal), F.col("filter_predicate")),
        F.lit("FALSE"),
    )
    predicates = collect_predicates(policies.select(granted.alias("filter_predicate")))
    schema = get_predicate_schema(df)
    if not predicates:
        return df
    return (
        with_total(df)
        .filter(
            any_of(filter_valid_predicates(df.sparkSession, predicates, schema), schema)
        )
        .select(df["*"])
    )


def get_principal_predicates(principals: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the ``principal`` and ``filter_predicate`` pairs that one table's ``policies`` grant to ``principals``.

    If there are no policies, every principal gets ``TRUE``.
    """
    if policies.isEmpty():
        return principals.select("principal", F.lit("TRUE").alias("filter_predicate"))
    grants = explode_grantees(policies.select("grantees", "filter_predicate"))
    return checkpoint(grants.join(principals, "principal", "left_semi"))


def with_audience(
    readers: DataFrame, principal_predicates: DataFrame, index: PredicateIndex
) -> DataFrame:
    """Add an ``audience`` column with the sorted IDs of the valid predicates granted to each reader."""
    by_principal = lookup_join(
        principal_predicates, index.table, ["filter_predicate"], "inner"
    ).groupBy("principal")
    audiences = by_principal.agg(
        F.sort_array(F.collect_set("predicate_id")).alias("audience")
    )
    empty_audience = F.array().cast("array<int>")
    return readers.join(audiences, "principal", "left").withColumn(
        "audience", F.coalesce("audience", empty_audience)
    )


def build_index_and_audiences(
    readers: DataFrame, policies: DataFrame, df: DataFrame
) -> tuple[PredicateIndex, DataFrame]:
    """Index only the predicates on ``df`` granted to ``readers``, and return the index and the readers' audiences."""
    principal_predicates = get_principal_predicates(readers, policies)
    index = PredicateIndex(principal_predicates, get_predicate_schema(df))
    return index, with_audience(readers, principal_predicates, index)


def _coarse_columns(df: DataFrame) -> list[str]:
    return [name for name in COARSE_COLUMNS if name in df.columns]


def _row_count() -> Column:
    return F.count("*").alias("row_count")


class Cells:
    """Additive measures of a table, pre-aggregated by report key and set of matching predicates."""

    def __init__(
        self, marked_df: DataFrame, index: PredicateIndex, keys: Sequence[str]
    ):
        """Aggregate ``marked_df`` by ``keys`` and ``marks``, treating all other columns as measures."""
        self.keys, self._index = list(keys), index
        measures = [
            field for field in marked_df.schema if field.name not in (*keys, "marks")
        ]
        self._sums = [
            F.sum(measure.name).cast(measure.dataType).alias(measure.name)
            for measure in measures
        ]
        aggregated_df = marked_df.groupBy(*keys, "marks").agg(*self._sums)
        self.table = checkpoint(
            aggregated_df.withColumn(
                "admitted_by", matched_predicate_ids(F.col("marks"))
            )
        )

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        index: PredicateIndex,
        keys: Sequence[str] = (),
        measures: Sequence[Column] = (),
    ) -> "Cells":
        """Build cells from a table's rows. The default measure is ``row_count``."""
        coarse_columns = [name for name in _coarse_columns(df) if name not in keys]
        marked_df = index.mark_and_measure(
            with_total(df), [*keys, *coarse_columns], measures or [_row_count()]
        )
        return cls(marked_df.drop(*coarse_columns), index, keys)

    @classmethod
    def of_objects(
        cls, df: DataFrame, index: PredicateIndex, objects: Mapping[str, Sequence[str]]
    ) -> "Cells":
        """Build cells with the ``row_count`` per ``object_name`` for a table and its aggregate views.

        ``objects`` maps each name to the view's grouping columns, or to an empty sequence for the table
        itself. A view row is visible if any source row in its group is visible.
        """
        object_dfs = []
        for name, keys in objects.items():
            if keys:
                marked_df = index.mark_groups(with_total(df), keys).withColumn(
                    "row_count", F.lit(1).cast("bigint")
                )
            else:
                marked_df = index.mark_and_measure(
                    with_total(df), _coarse_columns(df), [_row_count()]
                )
            object_dfs.append(
                marked_df.select(F.lit(name).alias("object_name"), "marks", "row_count")
            )
        return cls(reduce(DataFrame.union, object_dfs), index, ["object_name"])

    def per_predicate(self) -> DataFrame:
        """Sum the measures of the rows matching each ``predicate_id``, per key."""
        return self._by_predicate().groupBy("predicate_id", *self.keys).agg(*self._sums)

    def per_audience(self, viewers: DataFrame) -> DataFrame:
        """Sum the measures of the rows visible to each distinct ``audience`` in ``viewers``, per key."""
        terms = Lookup(self._disjoint_terms(viewers.select("audience").distinct()))
        distinct_terms = checkpoint(terms.table.select(*_TERM_KEY).distinct())
        term_totals = (
            _match_cells_to_terms(self._merged_for(distinct_terms), distinct_terms)
            .groupBy(*_TERM_KEY, *self.keys)
            .agg(*self._sums)
        )
        return (
            terms.join(term_totals, _TERM_KEY, "inner")
            .groupBy("audience", *self.keys)
            .agg(*self._sums)
        )

    def per_viewer(self, viewers: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``viewers`` to :meth:`per_audience`; ``how="left"`` keeps viewers with no visible rows.

        Report keys present in ``viewers`` are also join keys, so a viewer only gets the measures for its key values.
        """
        viewers = checkpoint(viewers)
        join_keys = ["audience", *(key for key in self.keys if key in viewers.columns)]
        return lookup_join(viewers, self.per_audience(viewers), join_keys, how).drop(
            "audience"
        )

    def with_viewer_counts(self, viewers: DataFrame) -> DataFrame:
        """Return the cells with ``num_readers``, the number of ``viewers`` that can see each cell."""
        cell_keys = [*self.keys, "marks"]
        terms = (
            self._disjoint_terms(viewers.groupBy("audience").count())
            .groupBy(*_TERM_KEY)
            .agg(F.sum("count").alias("n"))
        )
        reader_counts = (
            _match_cells_to_terms(self._dealt_out(), terms)
            .groupBy(*cell_keys)
            .agg(F.sum("n").alias("num_readers"))
        )
        return lookup_join(self.table, reader_counts, cell_keys, null_safe=True).fillna(
            {"num_readers": 0}
        )

    def essential_predicates(self, viewers: DataFrame) -> DataFrame:
        """Return each ``audience`` with every ``predicate_id`` that is its only match for at least one row."""
        members = self._members(viewers.select("audience").distinct())
        terms = checkpoint(
            self._terms(
                members,
                F.filter("members", lambda other: other["id"] != F.col("own.id")),
            )
        )
        non_empty_terms = (
            _match_cells_to_terms(
                self._dealt_out(), terms.select(*_TERM_KEY).distinct()
            )
            .select(*_TERM_KEY)
            .distinct()
        )
        return lookup_join(terms, non_empty_terms, _TERM_KEY, "left_semi").select(
            "audience", "predicate_id"
        )

    def _by_predicate(self) -> DataFrame:
        return self.table.withColumn("predicate_id", F.explode("admitted_by"))

    @cached_property
    def _extents(self) -> Lookup:
        """Cell count, overlapping predicates (``meets``) and supersets (``within``) of each predicate with a match."""
        extent = F.struct(
            F.count("*").alias("cells"),
            F.col("predicate_id").alias("id"),
            self._index.combined(F.bit_or).alias("meets"),
            self._index.combined(F.bit_and).alias("within"),
        )
        return Lookup(
            self._by_predicate().groupBy("predicate_id").agg(extent.alias("extent"))
        )

    def _members(self, distinct_audiences: DataFrame) -> DataFrame:
        """Add the extents of each audience's predicates as ``members``, sorted by descending cell count."""
        exploded_df = distinct_audiences.withColumn(
            "predicate_id", F.explode("audience")
        )
        by_audience = self._extents.join(
            exploded_df, ["predicate_id"], "inner"
        ).groupBy(*distinct_audiences.columns)
        return by_audience.agg(
            F.sort_array(F.collect_list("extent"), asc=False).alias("members")
        )

    def _disjoint_terms(self, distinct_audiences: DataFrame) -> DataFrame:
        """Split each audience's visible rows into disjoint terms, skipping predicates subsumed by a broader one."""

        def is_not_subsumed(member: Column, position: Column) -> Column:
            return ~F.exists(
                F.slice("members", 1, position),
                lambda broader: matches_predicate(member["within"], broader["id"]),
            )

        members = self._members(distinct_audiences).withColumn(
            "members", F.filter("members", is_not_subsumed)
        )
        return self._terms(members, F.slice("members", 1, F.col("place")))

    @staticmethod
    def _terms(members: DataFrame, other_members: Column) -> DataFrame:
        """Build one term per member, with the IDs of the overlapping ``other_members`` as its ``rivals``.

        ``other_members`` may reference the current member as ``own`` and its array index as ``place``.
        """
        overlapping = F.filter(
            other_members,
            lambda other: matches_predicate(F.col("own.meets"), other["id"]),
        )
        exploded_df = members.select("*", F.posexplode("members").alias("place", "own"))
        terms = exploded_df.withColumns(
            {"predicate_id": F.col("own.id"), "rivals": F.sort_array(overlapping["id"])}
        )
        return terms.drop("members", "place", "own")

    def _dealt_out(self) -> DataFrame:
        """Explode the cells by predicate, repartitioning first because the few cells may each join to many terms."""
        num_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.table.repartition(num_partitions).withColumn(
            "predicate_id", F.explode("admitted_by")
        )

    def _merged_for(self, terms: DataFrame) -> DataFrame:
        """For each predicate, merge the cells that match the same subset of the predicates its terms exclude."""
        exclusions = terms.select(
            "predicate_id", F.explode_outer("rivals").alias("rival")
        )
        exclusion_sets = exclusions.groupBy("predicate_id").agg(
            F.collect_set("rival").alias("telling")
        )
        return (
            lookup_join(self._by_predicate(), exclusion_sets, ["predicate_id"], "inner")
            .groupBy(
                "predicate_id",
                *self.keys,
                F.array_intersect("admitted_by", "telling").alias("admitted_by")
            )
            .agg(*self._sums)
        )


def _match_cells_to_terms(cells: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per term and cell in that term. ``cells`` must already be exploded by ``predicate_id``."""
    return lookup_join(cells, terms, ["predicate_id"], "inner").filter(
        ~F.arrays_overlap("rivals", "admitted_by")
    )
