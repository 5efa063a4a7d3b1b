"""Stored tables that are hash-bucketed by key, so that updating a few keys rewrites only their buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.plans.joins import Lookup
from tillhouse.sources.stored_table import (
    Layout,
    Notes,
    StoredTable,
    collect_partition_values,
)

BUCKET_COLUMN = "bucket"
NUM_BUCKETS_KEY = "spark.tillhouse.table.buckets"
_DEFAULT_BUCKETS = 16


class BucketedTable:
    """A table at the location of ``table``, hash-bucketed by ``key``. Key comparisons are null-safe.

    The number of buckets is taken from ``spark.tillhouse.table.buckets`` when the table is first bucketed.
    """

    def __init__(self, table: StoredTable, key: Sequence[str]):
        self.table = StoredTable(table.spark, table.location, Layout(BUCKET_COLUMN))
        self.key = key
        configured_buckets = int(
            table.spark.conf.get(NUM_BUCKETS_KEY, str(_DEFAULT_BUCKETS))
        )
        self.notes = {"buckets": table.notes().get("buckets", configured_buckets)}

    def is_bucketed(self) -> bool:
        """Return whether the table exists and its latest version is bucketed."""
        version = self.table.version()
        return version is not None and version.layout.partition_by == BUCKET_COLUMN

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET_COLUMN)

    def replace(self, df: DataFrame, notes: Notes | None = None) -> None:
        self.table.replace(self.with_bucket(df), notes={**self.notes, **(notes or {})})

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(*self.key), F.lit(self.notes["buckets"]))
        )


class AffectedRows:
    """The rows of a bucketed table that match ``keys``. Only the buckets for those keys are read or written."""

    def __init__(self, target: BucketedTable, keys: Lookup, schema: StructType):
        self._target, self._keys = target, keys
        self._buckets = collect_partition_values(
            target.with_bucket(keys.table), BUCKET_COLUMN
        )
        self._stored = target.table.read_or_empty(schema, self._buckets).drop(
            BUCKET_COLUMN
        )

    def are_everywhere(self) -> bool:
        """Return whether the key set is too large to broadcast and touches every existing bucket."""
        return (
            not self._keys.fits_broadcast
            and self._buckets >= self._target.table.partitions()
        )

    def read(self) -> DataFrame:
        return self._keys.join(
            self._stored, self._target.key, "left_semi", null_safe=True
        )

    def replace(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Replace the affected rows with ``df``."""
        target = self._target
        target.table.merge_partitions(
            target.with_bucket(
                self._keys.join(self._stored, target.key, "left_anti", null_safe=True)
            ),
            target.with_bucket(df),
            self._buckets,
            notes={**target.notes, **(notes or {})},
            kept_in_place=self._keys.fits_broadcast,
        )
