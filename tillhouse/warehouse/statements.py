"""Find and rewrite references to warehouse objects in a SQL query using Spark's SQL parser."""

import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql_text import without_variables
from tillhouse.sources.inputs import empty_frame

# Leaf nodes of a parsed plan that read no stored data.
_CONSTANT_SOURCES = {
    "OneRowRelation",
    "LocalRelation",
    "UnresolvedInlineTable",
    "UnresolvedTableValuedFunction",
}
# The equivalent for an analysed plan, where CTE references are also leaf nodes.
_RESOLVED_CONSTANTS = {
    *_CONSTANT_SOURCES,
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_SIDE_EFFECT_NODES = {"ScriptTransformation", "InsertIntoStatement", "InsertIntoDir"}
# These functions call arbitrary JVM code or hide an identifier from the parser.
_UNSAFE_FUNCTION_PATTERN = re.compile(
    r"\b(?:reflect|try_reflect|java_method|identifier)`?\s*(?:\(|/\*|--)", re.IGNORECASE
)


class UnsupportedQuery(ValueError):
    """Raised when the SQL is not a single query that reads only ``layer.name`` objects."""


def _items(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk_plan(plan) -> Iterator:
    """Yield every node of a logical plan, including those in subqueries and CTEs."""
    yield plan
    for child in _items(plan.children()) + _items(plan.innerChildren()):
        yield from _walk_plan(child)


class Query:
    """A parsed SQL query that tracks the position of each ``layer.name`` reference."""

    def __init__(self, spark: SparkSession, sql: str):
        self._spark = spark
        self._sql = without_variables(sql).rstrip("; \t\r\n")
        if _UNSAFE_FUNCTION_PATTERN.search(self._sql):
            raise UnsupportedQuery(
                "the query calls a function that could bypass the access rules"
            )
        try:
            plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(self._sql)
        except PySparkException as error:
            raise UnsupportedQuery(f"not a single query: {error}") from error
        self._places: dict[tuple[int, int], str] = {}
        self._own_names: set[str] = set()
        for node in _walk_plan(plan):
            node_type = node.nodeName()
            if node_type == "UnresolvedRelation":
                self._note_relation(node)
            elif node_type == "UnresolvedWith":
                self._own_names.update(
                    cte.alias().lower() for cte in _items(node.innerChildren())
                )
            elif node_type in _SIDE_EFFECT_NODES or (
                node.children().isEmpty() and node_type not in _CONSTANT_SOURCES
            ):
                raise UnsupportedQuery(
                    f"the query uses an unsupported clause: {node_type}"
                )

    def _note_relation(self, node) -> None:
        parts = [part.lower() for part in _items(node.multipartIdentifier())]
        name = ".".join(parts)
        if len(parts) > 1:
            origin = node.origin()
            self._places[origin.startIndex().get(), origin.stopIndex().get() + 1] = name
        elif self._spark.catalog.tableExists("`" + name.replace("`", "``") + "`"):
            # An unqualified name may only refer to a CTE defined in the query.
            raise UnsupportedQuery(f"{name} is not a warehouse object")

    @property
    def object_names(self) -> list[str]:
        return sorted(set(self._places.values()))

    def renamed(self, rename_fn: Callable[[str], str]) -> str:
        """Return the SQL text with ``rename_fn`` applied to each object name."""
        sql = self._sql
        for (start, stop), name in sorted(self._places.items(), reverse=True):
            sql = sql[:start] + rename_fn(name) + sql[stop:]
        return sql

    def confirm_sources(self, source_dfs: Mapping[str, DataFrame]) -> None:
        """Validate that every clause of the query reads only from ``source_dfs``.

        Substitutes an empty DataFrame for each source and checks that the analysed plan reads no stored data.
        """
        dry_run_df = self.run_on(
            {
                name: empty_frame(self._spark, df.schema)
                for name, df in source_dfs.items()
            }
        )
        for node in _walk_plan(dry_run_df._jdf.queryExecution().analyzed()):
            if node.children().isEmpty() and node.nodeName() not in _RESOLVED_CONSTANTS:
                raise UnsupportedQuery(
                    "the query reads a table in a clause where it cannot be governed"
                )

    def shape_on(self, source_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Validate that the query reads only ``source_dfs`` and return an empty DataFrame with its result schema."""
        if unknown_names := set(self.object_names) - set(source_dfs):
            raise UnsupportedQuery(
                f"the query reads {', '.join(sorted(unknown_names))}"
            )
        self.confirm_sources(source_dfs)
        return empty_frame(self._spark, self.run_on(source_dfs).schema)

    def run_on(self, source_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Run the query with each referenced object bound to its DataFrame in ``source_dfs``."""
        names = self.object_names
        if not names:
            return self._spark.sql(self._sql)
        short_names = {name: name.rpartition(".")[2] for name in names}
        used_names = [*short_names.values(), *self._own_names]
        # Alias each table by its unqualified name where unambiguous, so `table.column` references still resolve.
        aliases = {
            name: f"`{short_names[name] if used_names.count(short_names[name]) == 1 else name}`"
            for name in names
        }
        ctes = ", ".join(
            f"{aliases[name]} AS (SELECT * FROM {{frame_{i}}})"
            for i, name in enumerate(names)
        )
        body = self.renamed(aliases.get).replace("{", "{{").replace("}", "}}")
        bindings = {f"frame_{i}": source_dfs[name] for i, name in enumerate(names)}
        return self._spark.sql(f"WITH {ctes} ({body} \n)", **bindings)
