"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, Spark writes
each load to a new directory, and a small manifest listing the active directories is committed
afterwards. A failed job therefore leaves the table unchanged, and a table can be overwritten by
a query that reads from it::

    <location>/data/_load=<id>/sale_date=2024-01-05/part-*.parquet
    <location>/versions/0000000007.json

No data is ever deleted; :meth:`StoredTable.retired_folders` lists the directories eligible for cleanup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import quote_name
from tillhouse.plans.groups import repartition_by_group
from tillhouse.plans.scans import small_rebalanced_tasks
from tillhouse.sources.folders import Folder, Journal, small_file_options
from tillhouse.sources.inputs import empty_frame

LOAD_COLUMN = "_load"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Notes = Mapping[str, int | str]


@dataclass(frozen=True)
class Layout:
    """Physical table layout: partitioned by ``partition_by``, with each file sorted by ``cluster_by``."""

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()


BY_DAY_AND_REGION = Layout("sale_date", ("region",))


@dataclass(frozen=True)
class Version:
    """A committed table version. ``notes`` holds metadata committed atomically with the data."""

    number: int
    schema: StructType
    layout: Layout
    folders: tuple[str, ...] = ()
    notes: Notes = field(default_factory=dict)


def parse_partition_value(folder: str) -> str | None:
    """Return the value in a partition directory's name as a string, or ``None`` for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> set[str | None]:
    """Collect the distinct partition values in ``df`` as strings. For dates, the date range bounds the result size."""
    values_df = (
        df.select(partition_col)
        .toDF("value")
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return {row.value for row in values_df.collect()}


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    ``layout`` applies when the table is created or overwritten; if omitted, the existing layout is kept.
    ``on_publish`` is called with each new version, which lets a catalog stay in sync with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout | None = None,
        on_publish: Callable[[Version], None] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.data_path = f"{self.location}/data"
        self._layout = layout
        self._on_publish = on_publish
        self._journal = Journal(Folder(spark, f"{self.location}/versions"))

    def version(self) -> Version | None:
        """Read the current version from storage, or return ``None`` if nothing has been committed."""
        number, manifest = self._journal.latest()
        if manifest is None:
            return None
        layout = Layout(manifest["partition_by"], tuple(manifest["cluster_by"]))
        return Version(
            number,
            StructType.fromJson(manifest["schema"]),
            layout,
            tuple(manifest["folders"]),
            manifest["notes"],
        )

    def published(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if there is none."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table is published at {self.location}")
        return version

    def version_number(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return self._journal.latest_number()

    def exists(self) -> bool:
        return self.version_number() > 0

    def notes(self) -> Notes:
        version = self.version()
        return version.notes if version else {}

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions as strings."""
        version = self.version()
        return (
            {parse_partition_value(folder) for folder in version.folders}
            if version
            else set()
        )

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        version = self.published()
        folders = version.folders
        if partitions is not None:
            selected_partitions = set(partitions)
            folders = [
                folder
                for folder in folders
                if parse_partition_value(folder) in selected_partitions
            ]
        if not folders:
            return empty_frame(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self.data_path
        )
        return reader.parquet(*self._paths(folders)).select(
            *map(quote_name, version.schema.names)
        )

    def read_or_empty(
        self, schema: StructType, partitions: Iterable[str | None] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(partitions) if self.exists() else empty_frame(self.spark, schema)
        )

    def files(self) -> DataFrame:
        """Return ``num_files`` and ``num_bytes`` per ``partition`` (as a string), using only the file listing."""
        folders = self.published().folders
        if folders:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files_df = reader.load(self._paths(folders))
        else:
            files_df = empty_frame(
                self.spark, StructType().add("path", "string").add("length", "long")
            )
        partition_value = F.nullif(
            F.regexp_extract("path", r"=([^/=]*)/[^/]*\z", 1), F.lit(NULL_PARTITION)
        )
        return files_df.groupBy(partition_value.alias("partition")).agg(
            F.count("*").alias("num_files"), F.sum("length").alias("num_bytes")
        )

    def replace(
        self, df: DataFrame, *, notes: Notes | None = None, shuffle: bool = True
    ) -> Version:
        """Overwrite the entire table with ``df``.

        Pass ``shuffle=False``, here and in the methods below, if the data is already grouped by partition.
        """
        base = self.version() or Version(0, df.schema, Layout())
        empty_base = Version(
            base.number, df.schema, self._layout or base.layout, (), base.notes
        )
        return self._add(empty_base, (), df, notes, shuffle)

    def append(
        self,
        df: DataFrame,
        *,
        notes: Notes | None = None,
        shuffle: bool = True,
        apart_by: str | None = None,
    ) -> Version:
        """Append ``df``, creating the table if it does not exist.

        ``apart_by`` names a column whose values must go to separate data files. The column itself is not stored.
        """
        base = self._base_for(df.drop(apart_by) if apart_by else df)
        return self._add(base, base.folders, df, notes, shuffle, apart_by)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str | None],
        *,
        notes: Notes | None = None,
        shuffle: bool = True,
    ) -> Version:
        """Truncate the given partitions and append ``df``. Existing files in other partitions are retained."""
        base = self._base_for(df)
        truncated = set(partitions)
        retained_folders = tuple(
            folder
            for folder in base.folders
            if parse_partition_value(folder) not in truncated
        )
        return self._add(base, retained_folders, df, notes, shuffle)

    def merge_partitions(
        self,
        retained_df: DataFrame,
        new_df: DataFrame,
        partitions: Iterable[str | None],
        *,
        notes: Notes | None = None,
        kept_in_place: bool = True,
    ) -> Version:
        """Overwrite the given partitions with ``retained_df`` and append ``new_df``, which may target any partition.

        Retained rows are rewritten without a shuffle. Pass ``kept_in_place=False`` if a join has repartitioned them.
        """
        if kept_in_place:
            new_df = new_df.hint(
                "rebalance", self._base_for(new_df).layout.partition_by
            )
        return self.replace_partitions(
            retained_df.unionByName(new_df),
            partitions,
            notes=notes,
            shuffle=not kept_in_place,
        )

    def retired_folders(self) -> list[str]:
        """List directories from overwritten or failed loads. They can be deleted once no reader or writer is active."""
        active_folders = set(self.published().folders)
        active_loads = {folder.partition("/")[0] for folder in active_folders}
        data_dir = Folder(self.spark, self.data_path)
        unreferenced = []
        for load_dir in data_dir.names():
            if load_dir not in active_loads:
                unreferenced.append(load_dir)
            elif load_dir not in active_folders:
                unreferenced += [
                    folder
                    for folder in self._partition_folders(load_dir)
                    if folder not in active_folders
                ]
        return self._paths(unreferenced)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.data_path}/{folder}" for folder in folders]

    def _partition_folders(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}"
            for name in Folder(self.spark, f"{self.data_path}/{load_dir}").names()
            if "=" in name
        ]

    def _base_for(self, df: DataFrame) -> Version:
        """Return the current version, or an empty one for a new table, after validating the schema of ``df``."""
        base = self.version() or Version(0, df.schema, self._layout or Layout())
        input_schema = df.select(
            *map(quote_name, base.schema.names)
        ).schema.simpleString()
        if input_schema != base.schema.simpleString():
            raise ValueError(
                f"{self.location} holds {base.schema.simpleString()}, not {input_schema}"
            )
        return base

    def _add(
        self,
        base: Version,
        retained_folders: Iterable[str],
        df: DataFrame,
        notes: Notes | None,
        shuffle: bool,
        apart_by: str | None = None,
    ) -> Version:
        folders = (*retained_folders, *self._write(df, base, shuffle, apart_by))
        version = Version(
            base.number + 1,
            base.schema,
            base.layout,
            folders,
            {**base.notes, **(notes or {})},
        )
        manifest = {
            "schema": version.schema.toNullable().jsonValue(),
            "partition_by": version.layout.partition_by,
            "cluster_by": version.layout.cluster_by,
            "folders": version.folders,
            "notes": version.notes,
        }
        self._journal.publish(version.number, manifest)
        if self._on_publish:
            self._on_publish(version)
        return version

    def _write(
        self, df: DataFrame, base: Version, shuffle: bool, apart_by: str | None
    ) -> list[str]:
        load_dir = f"{LOAD_COLUMN}=x{uuid.uuid4().hex[:20]}"
        layout = base.layout
        partition_cols, split_cols = (
            [name] if name else [] for name in (layout.partition_by, apart_by)
        )
        df = df.select(*map(quote_name, base.schema.names + split_cols))
        task_size_context = nullcontext()
        if apart_by:
            df = repartition_by_group(df, apart_by).drop(apart_by)
        elif partition_cols and shuffle:
            # Unlike repartition, rebalance sizes tasks by bytes, so a skewed partition is split across tasks.
            df = df.hint("rebalance", *map(quote_name, partition_cols))
            if layout.cluster_by:
                task_size_context = small_rebalanced_tasks(df.sparkSession)
        if layout.cluster_by:
            df = df.sortWithinPartitions(
                *map(quote_name, [*partition_cols, *layout.cluster_by])
            )
        options = small_file_options(self.spark) if apart_by else {}
        with task_size_context:
            df.write.options(**options).partitionBy(*partition_cols).parquet(
                f"{self.data_path}/{load_dir}"
            )
        return self._partition_folders(load_dir) if partition_cols else [load_dir]
