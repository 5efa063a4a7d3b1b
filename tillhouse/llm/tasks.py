"""Helpers for running vectorized code in Spark tasks on Arrow slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.sources.folders import Folder

SLICE_SIZE = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on the executors.

    Arrow batches are limited to two slices unless the session already sets a size. At Spark's default of 64 MB,
    the JVM and Python copies of a text batch use more memory than processing it does.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [(_PACKAGE, resources.files(_PACKAGE))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    target = Folder(spark, create_scratch_folder(spark, "code")).qualified()
    zip_name = f"{_PACKAGE}-tasks.zip"
    target.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{target.path}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)


def to_valid_utf8(name: str) -> Column:
    """Convert a column to a valid UTF-8 string, as Arrow requires."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing columns with the same names."""
    temp_col = unique_column_name(df, "computed")
    # The generator acts as an optimizer barrier, so filter pushdown cannot duplicate the computation.
    df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``slice_size`` bytes or elements.

    Values are never split, so a slice may exceed the target size by one value.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(lengths + 1, dtype=np.int64) - lengths) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``input_col`` and add the returned arrays as the columns in ``schema``.

    Only ``input_col`` is serialized to Python. ``func`` is broadcast, so a bound method's model is sent to each
    worker once and its caches are reused across tasks.
    """
    prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch, slice_size):
                columns = zip(broadcast_func.value(values), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(column, field) for column, field in columns],
                    fields=fields,
                )
        # Release this task's unused memory, since the worker is reused for later tasks.
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, F.arrow_udf(process_batches, result_type)(input_col))


def _to_arrow_array(column: Any, field: pa.Field) -> pa.Array:
    return (
        column.cast(field.type)
        if isinstance(column, pa.Array)
        else pa.array(column, field.type)
    )
