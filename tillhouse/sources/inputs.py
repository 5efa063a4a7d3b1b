"""Read the warehouse's input tables and build small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import model

INPUT_SCHEMAS = {
    "staged_sales": model.SALE_SCHEMA,
    "csv_lines": model.LINE_SCHEMA,
    "sale_corrections": model.CORRECTION_SCHEMA,
    "service_accounts": model.ACCOUNT_SCHEMA,
    "layer_grants": model.GRANT_SCHEMA,
    "grant_requests": model.GRANT_REQUEST_SCHEMA,
    "catalog_objects": model.OBJECT_SCHEMA,
    "read_requests": model.READ_SCHEMA,
    "row_policies": model.POLICY_SCHEMA,
    "policy_changes": model.POLICY_CHANGE_SCHEMA,
    "submitted_queries": model.SUBMITTED_QUERY_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of ``df`` from its row count and row hashes, in a single scan."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64("*", *[F.col(name).isNull() for name in df.columns]).cast(
        "decimal(38, 0)"
    )
    return "{}_{}".format(*df.agg(F.count("*"), F.sum(row_hash)).collect()[0])


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the files read by a plain scan, based on the file listing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return literal_frame(spark, [], schema.toNullable())


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
