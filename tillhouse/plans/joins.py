"""Join a large, possibly skewed input to a lookup table that also grows with the data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    VariantType,
)

from tillhouse.functions.sql_text import quote_name
from tillhouse.plans.bloom import BloomFilter
from tillhouse.plans.scratch import checkpoint

BROADCAST_BYTES_KEY = "spark.tillhouse.join.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.tillhouse.join.rowsPerTask"
_DEFAULTS = {BROADCAST_BYTES_KEY: 64 * 2**20, ROWS_PER_TASK_KEY: 2_000_000}

_MAX_SALTED_KEYS = 100_000
_SAMPLED_ROWS_PER_TASK = 2_000
# Broadcast hash table overhead per value and per row, excluding string and array contents.
_SLOT_BYTES = 32
_SIZE_METRIC = "lookup_bytes"


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows with the same key that one task should process."""
    return _get_int_setting(df, ROWS_PER_TASK_KEY)


class Lookup:
    """A lookup table that is materialized and measured once, then joined to any number of inputs.

    Catalyst cannot estimate the size of a filtered or aggregated table, so by default it shuffles the
    large input even when the table is tiny. This class broadcasts the table if its measured size is within
    the threshold. Otherwise it uses a sort-merge join, salting the input's hot keys to spread them across tasks.
    """

    def __init__(self, table: DataFrame):
        self.table, size_bytes = _materialize_with_size(table)
        self.fits_broadcast = size_bytes <= _get_int_setting(table, BROADCAST_BYTES_KEY)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        null_safe: bool = False,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        Detecting hot keys takes an extra pass over the join keys of ``df``. If those are expensive to compute,
        pass the upstream DataFrame they derive from as ``keys_from``.
        """
        join_keys, table = list(on), self.table
        # To avoid name collisions, temporary columns get more leading underscores than any column on either side.
        prefix = "_" * (
            1
            + max(
                len(name) - len(name.lstrip("_")) for name in df.columns + table.columns
            )
        )
        if not self.fits_broadcast:
            hot_keys = _find_hot_keys(keys_from or df, table, join_keys)
            if not hot_keys.isEmpty():
                df, table = _add_salt(df, table, join_keys, hot_keys, prefix)
                join_keys.append(f"{prefix}salt")
        key_aliases = {key: f"{prefix}their_{key}" for key in join_keys}
        table = table.withColumnsRenamed(key_aliases)
        conditions = [
            F.col(a).eqNullSafe(F.col(b)) if null_safe else F.col(a) == F.col(b)
            for a, b in key_aliases.items()
        ]
        table = F.broadcast(table) if self.fits_broadcast else table.hint("merge")
        return df.join(table, conditions, how).drop(
            f"{prefix}salt", *key_aliases.values()
        )


class SparseLookup:
    """A :class:`Lookup` with fixed join keys ``on``, for stored inputs in which most rows have no match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows
    that pass it are shuffled for the exact join. The input is then scanned more than once.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._exact, self._on = Lookup(table), on

    @cached_property
    def _filter(self) -> BloomFilter:
        keys_df = self._exact.table.select(*self._on)
        return BloomFilter(keys_df, _get_int_setting(keys_df, BROADCAST_BYTES_KEY))

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table, returning the same rows as :meth:`Lookup.join`."""
        if self._exact.fits_broadcast:
            return self._exact.join(df, self._on, how)
        unmatched_df, candidates_df = self._filter.split(df)
        joined_df = self._exact.join(candidates_df, self._on, how)
        return (
            joined_df
            if how in ("inner", "left_semi")
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )

    def unmatched(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows in two parts: those found without a shuffle, and the few that were shuffled."""
        if self._exact.fits_broadcast:
            return self.join(df, "left_anti"), df.limit(0)
        unshuffled_df, candidates_df = self._filter.split(df)
        return unshuffled_df, self._exact.join(candidates_df, self._on, "left_anti")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` with a single-use :class:`Lookup`."""
    return Lookup(table).join(df, on, how, null_safe=null_safe)


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the table if needed and return it with its size in bytes, estimated in the same pass."""
    value_sizes = [
        _estimate_value_bytes(F.col(quote_name(field.name)), field.dataType)
        for field in table.schema
    ]
    observed_df = table.observe(
        _SIZE_METRIC,
        F.sum(sum(value_sizes, F.lit(_SLOT_BYTES * (len(value_sizes) + 1)))),
    )
    execution = observed_df._jdf.queryExecution()
    if _is_materialized(table):
        execution.toRdd().count()
    else:
        table = checkpoint(observed_df)
    # Read the metric directly: an Observation waits for a listener event, which a busy application may drop.
    return table, execution.observedMetrics().apply(_SIZE_METRIC).get(0) or 0


def _is_materialized(table: DataFrame) -> bool:
    """Return whether the plan only projects or filters a checkpoint or local relation, so needs no checkpoint."""
    plan = table._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() in ("LogicalRDD", "LocalRelation")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, (StringType, BinaryType)):
        size_bytes = F.octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_bytes = 8 * F.array_size(value)
    elif isinstance(dtype, AtomicType) and not isinstance(dtype, VariantType):
        return 0
    else:
        size_bytes = 2 * F.octet_length(value.cast("string"))
    return F.coalesce(size_bytes.cast("bigint"), F.lit(0))


def _find_hot_keys(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the hashes of the hottest keys, each with a salt count based on its estimated join output size.

    Sampling and the cap on salted keys only affect load balancing: all other keys are joined unsalted.
    """
    max_task_rows = rows_per_task(df)
    key_hash = F.xxhash64(*join_keys).alias("key_hash")
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_task_rows)
    sample_counts = (
        df.select(key_hash).sample(fraction, seed=0).groupBy("key_hash").count()
    )
    match_counts = table.groupBy(key_hash).agg(F.count("*").alias("matches"))
    required_tasks = F.ceil(
        F.col("count") / fraction * F.coalesce("matches", F.lit(1)) / max_task_rows
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(
        sample_counts.join(match_counts, "key_hash", "left")
        .select(
            "key_hash",
            F.least(required_tasks, F.lit(num_partitions)).cast("int").alias("salts"),
        )
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .limit(_MAX_SALTED_KEYS)
    )


def deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` for each row that is stable across task retries.

    Hashing the row's values spreads rows within an input partition, and hashing the partition ID
    spreads exact duplicates from different partitions.
    """
    atomic_fields = [
        f
        for f in df.schema
        if isinstance(f.dataType, AtomicType)
        and not isinstance(f.dataType, VariantType)
    ]
    hash_columns = [quote_name(field.name) for field in atomic_fields]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), num_salts).cast(
        "int"
    )


def _add_salt(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    hot_keys: DataFrame,
    prefix: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join: input rows get one of their key's salts, and lookup rows are replicated for each."""
    hash_column = f"{prefix}key_hash"
    num_salts = F.col(f"{prefix}salts")
    hot_keys = F.broadcast(hot_keys.toDF(hash_column, f"{prefix}salts"))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys, F.xxhash64(*join_keys) == F.col(hash_column), "left"
        )
        return joined_df.withColumn(f"{prefix}salt", salt).drop(*hot_keys.columns)

    input_salt = F.when(
        num_salts.isNotNull(), deterministic_salt(df, num_salts)
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0)))
    )
    return with_salt(df, input_salt), with_salt(table, exploded_salts)
