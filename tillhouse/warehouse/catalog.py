"""Manage a warehouse under one storage location and register its objects in the Spark catalog.

Storage is the source of truth, so a warehouse can be reopened from its location alone::

    <location>/<layer>/<table>/...        a stored table
    <location>/<layer>/<view>/definition  a view's SQL
    <location>/governance/...             grants and row policies
    <location>/reports/...                job reports and quarantined records

Each layer is a database. Each table version is registered as an external table, and a view with
the table's name is repointed to that version once it is complete. Plain Spark SQL can therefore read
``core.fact_sales`` with partition pruning, and downstream views pick up every reload.
"""

from __future__ import annotations

import logging
import re
import uuid
import zlib
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quote, quote_name
from tillhouse.model import (
    GRANT_SCHEMA,
    LAYERS,
    OBJECT_SCHEMA,
    POLICY_SCHEMA,
    get_layer,
)
from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.sources.bucketed_table import BUCKET_COLUMN
from tillhouse.sources.folders import Folder, Journal
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.stored_table import (
    LOAD_COLUMN,
    Layout,
    StoredTable,
    Version,
    parse_partition_value,
)
from tillhouse.warehouse.reader import Reader
from tillhouse.warehouse.statements import Query

log = logging.getLogger(__name__)

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


def generate_unique_prefix() -> str:
    """Generate a random database prefix to avoid collisions with other warehouses in the catalog."""
    return f"w{uuid.uuid4().hex[:12]}_"


class Warehouse:
    """Owner-level access to the tables, views, grants and policies under ``location``.

    Objects are always addressed as ``layer.name``. In the Spark catalog, each layer maps to the database
    ``<prefix><layer>``, so multiple warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._has_layers = False
        self._table_versions: dict[str, int] = {}
        self._view_texts: dict[str, str] = {}
        self._root = Folder(spark, location).qualified()
        self.location = self._root.path
        self.stored_grants = StoredTable(
            spark, f"{self.location}/governance/layer_grants", Layout()
        )
        self.stored_policies = StoredTable(
            spark, f"{self.location}/governance/row_policies", Layout()
        )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str | None = None, prefix: str = ""
    ) -> Warehouse:
        """Open the warehouse at ``location`` and register its published tables and views.

        If no location is given, create a temporary warehouse that lasts until the application ends.
        """
        if location is None:
            return cls(
                spark,
                create_scratch_folder(spark, "warehouse"),
                generate_unique_prefix(),
            )
        warehouse = cls(spark, location, prefix)
        warehouse.refresh()
        return warehouse

    def create_layers(self) -> None:
        """Create each layer's database if it does not exist. Called automatically on first use of an object."""
        if self._has_layers:
            return
        for layer in LAYERS:
            database = f"{self.prefix}{layer}"
            location = f"{self.location}/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote(location)}"
            )
            if (
                unquote(self.spark.catalog.getDatabase(database).locationUri)
                != location
            ):
                raise ValueError(
                    f"the database {database} is not at {location}; open this warehouse with a prefix"
                )
        self._has_layers = True

    def refresh(self) -> None:
        """Sync the catalog with published tables and views, e.g. after a crash or a load by another job."""
        for name in self._object_names():
            table = self.stored(name)
            if table.version_number() > self._table_versions.get(name, 0):
                self._register_table(name, table.published())
        pending_views = {
            name: sql
            for name, sql in self.views().items()
            if self._view_texts.get(name) != sql
        }
        while pending_views:
            self._register_view_and_inputs(next(iter(pending_views)), pending_views)

    def stored(self, name: str, layout: Layout | None = None) -> StoredTable:
        """Return the writable table ``layer.name``. Each version it publishes is registered in the catalog."""
        return StoredTable(
            self.spark,
            self._folder(name).path,
            layout,
            partial(self._register_table, name),
        )

    def report(self, name: str) -> StoredTable:
        """Return a table for job reports or quarantined records, stored outside the layers."""
        return StoredTable(self.spark, f"{self.location}/reports/{name}")

    def state(self, name: str, layout: Layout | None = None) -> StoredTable:
        """Return a table for job state, stored outside the layers."""
        return StoredTable(self.spark, f"{self.location}/state/{name}", layout)

    def replace_view(self, name: str, sql: str) -> None:
        """Create or replace a non-materialized view. Its SQL must reference objects as ``layer.name``."""
        definition = self._definition(name)
        self._register_view(name, sql)
        version_number, record = definition.latest()
        if record != {"sql": sql}:
            definition.publish(version_number + 1, {"sql": sql})

    def table(self, name: str) -> DataFrame:
        """Read a table or view as the owner, bypassing grants and row policies."""
        self.create_layers()
        self.refresh()
        return self.spark.table(self.qualified(name))

    def sql(self, sql_text: str) -> DataFrame:
        """Run a query over ``layer.name`` objects as the owner."""
        self.create_layers()
        self.refresh()
        return self.spark.sql(Query(self.spark, sql_text).renamed(self.qualified))

    def reader(self, principal: str, *, sealed: bool = False) -> Reader:
        """Return a reader that enforces the stored grants and row policies for ``principal``."""
        self.refresh()
        tables = {
            name: self.spark.table(self.qualified(name)) for name in self.table_names()
        }
        return Reader(
            principal,
            tables,
            self.views(),
            self.grants(),
            self.policies(),
            sealed=sealed,
        )

    def grants(self) -> DataFrame:
        return self.stored_grants.read_or_empty(GRANT_SCHEMA).drop(BUCKET_COLUMN)

    def policies(self) -> DataFrame:
        return self.stored_policies.read_or_empty(POLICY_SCHEMA).drop(BUCKET_COLUMN)

    def table_names(self) -> list[str]:
        """Return the names of tables that have a published version."""
        return [name for name in self._object_names() if self.stored(name).exists()]

    def views(self) -> dict[str, str]:
        """Return each view's SQL definition, keyed by view name."""
        records = {
            name: self._definition(name).latest()[1] for name in self._object_names()
        }
        return {name: record["sql"] for name, record in records.items() if record}

    def objects(self) -> DataFrame:
        """Return the warehouse's tables and views as the catalog DataFrame used for audits and lineage."""
        tables = [(name, get_layer(name), "table", []) for name in self.table_names()]
        dependencies = {
            name: Query(self.spark, sql).object_names
            for name, sql in self.views().items()
        }
        views = [
            (name, get_layer(name), "view", input_names)
            for name, input_names in dependencies.items()
        ]
        return literal_frame(self.spark, tables + views, OBJECT_SCHEMA)

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return one row per table with its row count, partition count and layout, all read from storage."""
        return reduce(DataFrame.union, map(self._describe, names))

    def qualified(self, name: str) -> str:
        """Return the qualified name of ``layer.name`` in the Spark catalog."""
        return "{}{}.`{}`".format(self.prefix, *_split(name))

    def _describe(self, name: str) -> DataFrame:
        table = self.stored(name)
        layout = table.published().layout
        return self.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("num_rows"),
            F.lit(layout.partition_by).cast("string").alias("partition_column"),
            F.lit(", ".join(layout.cluster_by)).alias("cluster_columns"),
            F.lit(len(table.partitions()) if layout.partition_by else None)
            .cast("bigint")
            .alias("num_partitions"),
        )

    def _folder(self, name: str) -> Folder:
        return self._root / "/".join(_split(name))

    def _definition(self, name: str) -> Journal:
        return Journal(self._folder(name) / "definition")

    def _object_names(self) -> list[str]:
        return [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in (self._root / layer).names()
            if _IDENTIFIER_PATTERN.fullmatch(name)
        ]

    def _register_view(self, name: str, sql: str) -> None:
        self.create_layers()
        qualified_sql = Query(self.spark, sql).renamed(self.qualified)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {qualified_sql}"
        )
        self._view_texts[name] = sql

    def _register_view_and_inputs(
        self, name: str, pending_views: dict[str, str]
    ) -> None:
        sql = pending_views.pop(name)
        for input_name in Query(self.spark, sql).object_names:
            if input_name in pending_views:
                self._register_view_and_inputs(input_name, pending_views)
        try:
            self._register_view(name, sql)
        except AnalysisException as error:
            # The warehouse must still open so that the owner can fix the invalid view.
            log.warning("the view %s no longer fits its inputs: %s", name, error)

    def _register_table(self, name: str, version: Version) -> None:
        self.create_layers()
        ext_table = self._register_files(name, version)
        columns = ", ".join(map(quote_name, version.schema.names))
        partition = quote(version.layout.partition_by or "")
        cluster = quote(",".join(version.layout.cluster_by))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES (partition_by = {partition}, cluster_by = {cluster}) AS SELECT {columns} FROM {ext_table}"
        )
        self._table_versions[name] = version.number
        # Keep the previous version registered for in-flight queries.
        self._forget_versions(name, before=version.number - 1)

    def _register_files(self, name: str, version: Version) -> str:
        """Register a version's folders as an external table, and return that table's name."""
        layer, table = _split(name)
        fingerprint = zlib.crc32(" ".join(version.folders).encode())
        ext_table = f"{self.prefix}{layer}._{table}_v{version.number}_{fingerprint:08x}"
        data_path = self.stored(name).data_path
        partition_column = version.layout.partition_by
        partition_keys = (
            f"{quote_name(partition_column)}, {LOAD_COLUMN}"
            if partition_column
            else LOAD_COLUMN
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ext_table} ({version.schema.toNullable().toDDL()}, {LOAD_COLUMN} STRING) "
            f"USING parquet PARTITIONED BY ({partition_keys}) LOCATION {quote(data_path)}"
        )
        if version.folders:
            clauses = " ".join(
                _build_partition_clause(data_path, folder, partition_column)
                for folder in version.folders
            )
            self.spark.sql(f"ALTER TABLE {ext_table} ADD IF NOT EXISTS {clauses}")
        return ext_table

    def _forget_versions(self, name: str, before: int) -> None:
        """Drop the catalog entries of old versions. They are external tables, so no data files are deleted."""
        layer, table = _split(name)
        for entry in self.spark.sql(
            f"SHOW TABLES IN {self.prefix}{layer} LIKE '_{table}_v*'"
        ).collect():
            version_match = re.fullmatch(
                rf"_{table}_v([0-9]+)_[0-9a-f]{{8}}", entry.tableName
            )
            if version_match and int(version_match.group(1)) < before:
                self.spark.sql(f"DROP TABLE {self.prefix}{layer}.{entry.tableName}")


def _split(name: str) -> tuple[str, str]:
    layer, _, short_name = name.partition(".")
    if layer not in LAYERS or not _IDENTIFIER_PATTERN.fullmatch(short_name):
        raise ValueError(
            f"{name!r} is not of the form layer.name, in lower case, with a layer out of {LAYERS}"
        )
    return layer, short_name


def _build_partition_clause(
    data_path: str, folder: str, partition_column: str | None
) -> str:
    spec = f"{LOAD_COLUMN} = {quote(parse_partition_value(folder.partition('/')[0]))}"
    if partition_column:
        value = parse_partition_value(folder)
        spec = f"{quote_name(partition_column)} = {'NULL' if value is None else quote(value)}, {spec}"
    return f"PARTITION ({spec}) LOCATION {quote(f'{data_path}/{folder}')}"
