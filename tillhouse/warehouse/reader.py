"""Read the warehouse with a principal's grants and row policies enforced.

This is governance for cooperating jobs, not a security boundary: anyone with access to the Spark
session or the underlying files can bypass it. Give untrusted consumers an extract instead.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import ALLOWED, DENIED, ERROR, PROJECT_SCOPE, get_layer
from tillhouse.operators.grants import allows_reading, allows_running_jobs
from tillhouse.operators.policies import get_table_policies
from tillhouse.operators.predicates import expecting_sql_errors
from tillhouse.operators.visibility import filter_visible_rows
from tillhouse.sources.inputs import literal_frame
from tillhouse.warehouse.statements import Query, UnsupportedQuery

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class AccessDenied(PermissionError):
    """Raised when a grant is missing or the object does not exist, without revealing which."""


class CircularView(RuntimeError):
    """Raised when a view depends on itself, directly or transitively."""


def try_read(action: Callable[[], Result]) -> tuple[str, Result | Exception]:
    """Run ``action`` and return its outcome (``allowed``, ``denied`` or ``error``) with the result or exception."""
    try:
        with expecting_sql_errors():
            return ALLOWED, action()
    except AccessDenied as error:
        return DENIED, error
    except (PySparkException, Py4JJavaError, UnsupportedQuery, CircularView) as error:
        return ERROR, error


class Reader:
    """Reads tables and views and runs ad hoc queries under one principal's grants and row policies.

    ``tables`` maps names to DataFrames and ``views`` maps names to SQL. Views are evaluated over their
    access-controlled inputs, so they also require grants on those inputs, and rows are filtered before
    aggregation. If ``catalog`` is given, it determines which objects exist and which layer they belong to;
    otherwise the layer is the first part of the name.

    Spark may push a caller's filter below the row policies, so a filter that fails on a hidden row can
    leak its values in the error message. A ``sealed`` reader prevents this, at the cost of partition
    pruning for the caller's filters.

    Grants and policies are looked up once. Create a new reader to pick up later changes.
    """

    def __init__(
        self,
        principal: str,
        tables: Mapping[str, DataFrame],
        views: Mapping[str, str],
        grants: DataFrame,
        policies: DataFrame,
        catalog: DataFrame | None = None,
        *,
        sealed: bool = False,
    ):
        self.principal = principal
        self.spark = grants.sparkSession
        self._tables, self._views = tables, views
        self._grants = grants
        self._policies = policies
        self._catalog = catalog
        self._sealed = sealed
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the visible rows of a table or view. Raises :class:`AccessDenied` if a grant is missing."""
        return self._read(name, ())

    def sql(self, sql_text: str) -> DataFrame:
        """Run a query over ``layer.name`` objects, resolving each through :meth:`table`."""
        self._require(PROJECT_SCOPE in self._scopes, "run queries")
        query = Query(self.spark, sql_text)
        source_dfs = {name: self.table(name) for name in query.object_names}
        query.confirm_sources(source_dfs)
        return query.run_on(source_dfs)

    def probe(self, sql_text: str) -> tuple[str, str | None]:
        """Fully execute a query and return its outcome (``allowed``, ``denied`` or ``error``) and any error message."""
        outcome, result = try_read(
            lambda: self.sql(sql_text).write.format("noop").mode("append").save()
        )
        return outcome, None if outcome == ALLOWED else str(result)

    @cached_property
    def _scopes(self) -> set[str]:
        grants_df = self._grants.filter(
            (F.col("principal") == self.principal)
            & (allows_running_jobs() | allows_reading())
        )
        return {grant.scope for grant in grants_df.select("scope").distinct().collect()}

    def _require(self, is_allowed: bool, action: str) -> None:
        if not is_allowed:
            raise AccessDenied(f"{self.principal} may not {action}")

    def _layer(self, name: str) -> str | None:
        if self._catalog is None:
            return get_layer(name)
        entry = (
            self._catalog.filter(F.col("object_name") == name).select("layer").first()
        )
        return entry and entry.layer

    def _read(self, name: str, view_stack: tuple[str, ...]) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, view_stack)
        return self._opened[name]

    def _open(self, name: str, view_stack: tuple[str, ...]) -> DataFrame:
        exists = name in self._tables or name in self._views
        readable_layers = self._scopes - {PROJECT_SCOPE}
        self._require(
            exists
            and PROJECT_SCOPE in self._scopes
            and self._layer(name) in readable_layers,
            f"read {name}",
        )
        if name in view_stack:
            raise CircularView(" reads ".join((*view_stack, name)))
        if name in self._views:
            view = Query(self.spark, self._views[name])
            return view.run_on(
                {
                    source: self._read(source, (*view_stack, name))
                    for source in view.object_names
                }
            )
        visible_df = filter_visible_rows(
            self._tables[name], get_table_policies(self._policies, name), self.principal
        )
        # A non-deterministic filter blocks predicate pushdown, even when it is always true.
        return (
            visible_df.filter(F.spark_partition_id() >= 0)
            if self._sealed
            else visible_df
        )


def read_as_each_principal(
    readers: Sequence[Reader],
    read_fn: Callable[[Reader], DataFrame],
    template_df: DataFrame | None = None,
) -> DataFrame:
    """Call ``read_fn`` for each reader and union the results, prepending ``principal`` and ``outcome`` columns.

    A ``denied`` or ``error`` outcome yields one row with null result columns and does not stop the other readers.
    If a label column's name collides with a result column, it is prefixed with underscores until it is unique.
    ``template_df`` supplies the result schema, so its columns are present even if no read is allowed.
    """

    def read_and_check_columns(reader: Reader) -> DataFrame:
        df = read_fn(reader)
        if len({name.lower() for name in df.columns}) < len(df.columns):
            raise UnsupportedQuery("two columns of the result have the same name")
        return df

    spark = readers[0].spark
    attempts = [try_read(partial(read_and_check_columns, reader)) for reader in readers]
    schema_dfs = [df for outcome, df in attempts if outcome == ALLOWED] + (
        [] if template_df is None else [template_df]
    )
    used_names = {name.lower() for df in schema_dfs for name in df.columns}
    label_columns = [
        _make_unique_name(used_names, name) for name in ("principal", "outcome")
    ]
    label_schema = ", ".join(f"{column} string" for column in label_columns)

    union_df = literal_frame(spark, [], label_schema)
    for reader, (outcome, result) in zip(readers, attempts):
        if outcome == ALLOWED:
            df = result.withColumns(
                dict(zip(label_columns, map(F.lit, (reader.principal, outcome))))
            )
        else:
            log.info("%s for %s: %s", outcome, reader.principal, result)
            df = literal_frame(spark, [(reader.principal, outcome)], label_schema)
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return (
        union_df
        if template_df is None
        else union_df.unionByName(template_df.limit(0), allowMissingColumns=True)
    )


def _make_unique_name(used_names: set[str], name: str) -> str:
    while name in used_names:
        name = f"_{name}"
    return name
